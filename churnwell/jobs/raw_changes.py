"""Change data capture job: find the keys inserted, updated or deleted in each raw snapshot since the previous load.

Records are never collected per key. They are counted per distinct record and, for updated keys, per field and value,
so a skewed key is distributed across tasks like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lag,
    least,
    lit,
    nullif,
    parse_json,
    sha2,
    sort_array,
    to_json,
    when,
)

from churnwell.functions.documents import as_object, as_string
from churnwell.operators.groups import join_aggregates, union_by_name
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import BOOLEAN, LONG, STRING, struct
from churnwell.session import create_local_df, materialize
from churnwell.sources import files, json_lines
from churnwell.sources.raw_zone import (
    SNAPSHOT_KEY,
    select_snapshot_lines,
    build_snapshot_manifest,
)
from churnwell.sources.tables import read_reports, write_reports

PREVIOUS = "previous_loaded_at_utc"

# ``comparison`` is a hash of a snapshot and the previous valid snapshot, so it changes when either does.
SNAPSHOT_REPORT = struct(
    source_name=STRING,
    loaded_at_utc=STRING,
    checksum=STRING,
    records=LONG,
    malformed_lines=LONG,
    keyless_records=LONG,
    left_out=BOOLEAN,
    previous_loaded_at_utc=STRING,
    comparison=STRING,
)

_SNAPSHOT = list(SNAPSHOT_KEY)
_CHANGE_KEY = [*SNAPSHOT_KEY, "record_key"]
_SIDES = ("records", "previous_records")


def record_changes(
    lines: DataFrame, primary_keys: Mapping[str, str], output: str
) -> DataFrame:
    """Maintain ``<output>/changes``, with one row per snapshot and key whose records differ from the previous load.

    Records are compared as JSON values. A snapshot with a malformed line is skipped, so the next one is compared with
    the last valid one. A record is included only if its primary key is a non-empty JSON string.
    ``<output>/snapshots`` reports which snapshots are ``left_out`` and how many ``keyless_records`` each has.

    Every run checksums all snapshots, but parses and diffs only the pairs affected by a new or changed snapshot.
    The report is written last, so an interrupted run is reprocessed. Returns the changes for the snapshots in ``lines``.
    """
    previous_report = materialize(
        read_reports(lines.sparkSession, f"{output}/snapshots", SNAPSHOT_REPORT)
    )
    checksum = sha2(
        concat_ws("/", "checksum", _primary_key_name(primary_keys)), 256
    ).alias("checksum")
    manifest = materialize(build_snapshot_manifest(lines).select(*_SNAPSHOT, checksum))
    unchanged = manifest.join(previous_report, manifest.columns).drop("checksum")

    def parse_records(snapshots: DataFrame) -> DataFrame:
        snapshot_keys = broadcast_if_small(materialize(snapshots.select(*_SNAPSHOT)))
        return _with_record_keys(
            select_snapshot_lines(lines).join(snapshot_keys, _SNAPSHOT, "left_semi"),
            primary_keys,
        )

    new_records = materialize(
        parse_records(manifest.join(unchanged, _SNAPSHOT, "left_anti"))
    )
    report = materialize(
        _with_comparisons(
            union_by_name([unchanged, _count_records(new_records)]).join(
                manifest, _SNAPSHOT
            )
        )
    )
    pending = report.join(previous_report, "comparison", "left_anti")
    roles = materialize(_assign_comparison_roles(pending.filter(~col("left_out"))))
    records = new_records.union(
        parse_records(unchanged.join(roles, _SNAPSHOT, "left_semi"))
    ).dropna(subset="record_key")
    tagged_records = records.join(broadcast_if_small(roles), _SNAPSHOT).select(
        "source_name", "record_key", "record", "role.*"
    )

    superseded = previous_report.join(pending, _SNAPSHOT, "left_semi").select(
        "comparison"
    )
    stored_changes = _write_changes(
        _diff_records(tagged_records), superseded, f"{output}/changes"
    )
    write_reports(report, f"{output}/snapshots")
    return stored_changes.join(
        broadcast_if_small(report.select("comparison")), "comparison", "left_semi"
    ).drop("comparison")


def _primary_key_name(primary_keys: Mapping[str, str]) -> Column:
    names = (
        when(col("source_name") == source, name)
        for source, name in primary_keys.items()
    )
    return coalesce(*names, lit(None).cast("string"))


def _with_record_keys(lines: DataFrame, primary_keys: Mapping[str, str]) -> DataFrame:
    """Parse each line into its primary key and a canonical JSON ``record``, so equal values compare equal."""
    key = as_string(as_object(col("document"))[_primary_key_name(primary_keys)])
    return json_lines.documents(lines, keep_blank=True).select(
        *_SNAPSHOT,
        json_lines.is_well_formed().alias("well_formed"),
        nullif(key, lit("")).alias("record_key"),
        to_json("document").alias("record"),
    )


def _count_records(records: DataFrame) -> DataFrame:
    keyless_count = count_if(col("well_formed") & col("record_key").isNull()).alias(
        "keyless_records"
    )
    return records.groupBy(*_SNAPSHOT).agg(
        *json_lines.line_count_aggregations(col("well_formed")), keyless_count
    )


def _with_comparisons(counts: DataFrame) -> DataFrame:
    snapshot = F.struct(*_SNAPSHOT, "checksum")
    load_window = Window.partitionBy("source_name", "left_out").orderBy("loaded_at_utc")
    previous = when(~col("left_out"), lag(snapshot).over(load_window))
    comparison_hash = sha2(to_json(array(snapshot, previous)), 256)
    flagged = counts.withColumn("left_out", col("malformed_lines") > 0)
    return flagged.withColumns(
        {PREVIOUS: previous["loaded_at_utc"], "comparison": comparison_hash}
    )


def _assign_comparison_roles(comparisons: DataFrame) -> DataFrame:
    """Return a row for both snapshots in each comparison, with a ``role`` marking it as current or previous."""

    def build_side(timestamp_col: str, *counts: int) -> DataFrame:
        weights = (lit(count).alias(name) for name, count in zip(_SIDES, counts))
        role = F.struct("comparison", "loaded_at_utc", PREVIOUS, *weights).alias("role")
        return comparisons.select(
            "source_name", role, col(timestamp_col).alias("loaded_at_utc")
        )

    return build_side("loaded_at_utc", 1, 0).union(build_side(PREVIOUS, 0, 1))


def _diff_records(records: DataFrame) -> DataFrame:
    group_cols = [*_CHANGE_KEY, PREVIOUS, "comparison"]
    versions = materialize(records.groupBy(*group_cols, "record").agg(*_sum_per_side()))
    current_count, previous_count = map(col, _SIDES)
    change_type = (
        when(previous_count == 0, "inserted")
        .when(current_count == 0, "deleted")
        .when(col("_replaced"), "updated")
    )
    diff_flags = bool_or(current_count != previous_count).alias(
        "_changed"
    ), _is_missing_on_one_side().alias("_replaced")
    changed_keys = (
        versions.groupBy(*group_cols)
        .agg(*_sum_per_side(), *diff_flags)
        .filter("_changed")
    )
    changes = materialize(
        changed_keys.select(
            *group_cols,
            change_type.otherwise("repeats_changed").alias("change_type"),
            *_SIDES,
        )
    )
    changed_fields = _find_changed_fields(
        versions, changes.filter(col("change_type") == "updated")
    )
    changes_with_fields = join_aggregates([changes, changed_fields], _CHANGE_KEY)
    return changes_with_fields.withColumn(
        "changed_fields", coalesce("changed_fields", array())
    )


def _write_changes(changes: DataFrame, superseded: DataFrame, path: str) -> DataFrame:
    """Write a partition per comparison, truncate those superseded by late-arriving files, and return the full table."""
    spark = changes.sparkSession
    files.mark_managed_output(spark, path)
    empty_df = create_local_df(spark, [], changes.drop("comparison").schema)
    for (comparison,) in superseded.toLocalIterator():
        empty_df.write.parquet(f"{path}/comparison={comparison}", mode="overwrite")
    changes.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="comparison"
    )
    return spark.read.schema(changes.schema).parquet(files.escape_glob(path))


def _find_changed_fields(versions: DataFrame, updated_keys: DataFrame) -> DataFrame:
    """For each updated key, list the fields where a value, or the field's absence, occurs in only one snapshot."""
    totals = updated_keys.select(
        *_CHANGE_KEY, *(col(side).alias(f"_all_{side}") for side in _SIDES)
    )
    exploded = versions.join(totals, _CHANGE_KEY).select(
        *totals.columns,
        *_SIDES,
        explode(as_object(parse_json("record"))).alias("field", "value"),
    )
    value_counts = exploded.groupBy(*totals.columns, "field", to_json("value")).agg(
        *_sum_per_side()
    )
    field_counts = value_counts.groupBy(*totals.columns, "field").agg(
        *_sum_per_side(), _is_missing_on_one_side().alias("_replaced")
    )
    missing_in_current, missing_in_previous = (
        col(side) < col(f"_all_{side}") for side in _SIDES
    )
    changed = field_counts.filter(
        col("_replaced") | (missing_in_current != missing_in_previous)
    )
    return changed.groupBy(*_CHANGE_KEY).agg(
        sort_array(collect_list("field")).alias("changed_fields")
    )


def _sum_per_side() -> list[Column]:
    return [F.sum(side).alias(side) for side in _SIDES]


def _is_missing_on_one_side() -> Column:
    return bool_or(least(*_SIDES) == 0)
