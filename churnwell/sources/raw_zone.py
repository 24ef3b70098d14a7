"""Read and validate raw zone snapshots: the JSON Lines files in each ``<source>/loaded_at=<timestamp>/`` directory.

Like ``json_lines``, this module operates on staged lines. Snapshots are written by ``landing``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lag,
    lit,
    size,
    sort_array,
    split_part,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StructType

from churnwell.functions.checksums import content_checksum
from churnwell.functions.documents import get_json_text
from churnwell.functions.parsing import is_blank, parse_as
from churnwell.operators.groups import join_aggregates
from churnwell.operators.quality import CUSTOMER_CHECKS, Check, run_checks
from churnwell.schemas import STRING
from churnwell.session import (
    collect_bounded,
    paginate_keys,
    run_in_parallel,
    materialize,
)
from churnwell.sources.json_lines import (
    documents,
    filter_by_filename,
    is_well_formed,
    line_count_aggregations,
)

SNAPSHOT_FILE_PATTERN = r"[^/]+/loaded_at=[^/]+/[^/]*[.]jsonl"
SNAPSHOT_KEY = ("source_name", "loaded_at_utc")

# Data quality checks a snapshot must pass before use, in addition to being well-formed.
SNAPSHOT_CHECKS = {"customers": CUSTOMER_CHECKS}


def select_snapshot_lines(
    lines_df: DataFrame,
    source: str | None = None,
    timestamps: Sequence[str] | None = None,
) -> DataFrame:
    """Select the lines of snapshot files, deriving ``source_name`` and ``loaded_at_utc`` from the path.

    Optionally filter to one ``source`` and to specific load ``timestamps`` within it. The filter is pushed down
    to the scan.
    """
    if source is not None:
        prefixes = (
            [f"{source}/"]
            if timestamps is None
            else [f"{source}/loaded_at={timestamp}/" for timestamp in timestamps]
        )
        matches_prefix = lit(False)
        for prefix in prefixes:
            matches_prefix |= col("source_file").startswith(prefix)
        lines_df = lines_df.filter(matches_prefix)
    source_dir, load_dir = (
        split_part("source_file", lit("/"), lit(depth)) for depth in (1, 2)
    )
    timestamp = substr(load_dir, lit(len("loaded_at=") + 1))
    return filter_by_filename(lines_df, SNAPSHOT_FILE_PATTERN).withColumns(
        {"source_name": source_dir, "loaded_at_utc": timestamp}
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse landed records into their source schema. As in a CSV export, empty fields are treated as null."""
    strings_df = documents(lines_df).select(
        *(get_json_text(col("document"), name).alias(name) for name in schema.names)
    )
    return strings_df.select(
        *(
            parse_as(col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def build_snapshot_manifest(lines_df: DataFrame) -> DataFrame:
    """Compute the file count, record count and order-independent checksum of each snapshot."""
    record = when(~is_blank(col("line_text")), col("line_text"))
    return (
        select_snapshot_lines(lines_df)
        .withColumn("record", record)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_distinct("source_file").alias("file_count"),
            count("record").alias("records"),
            content_checksum(col("record")).alias("checksum"),
        )
    )


def with_previous_load_diff(manifest_df: DataFrame) -> DataFrame:
    """Add columns comparing each manifest row with the previous load of the same source."""
    load_window = Window.partitionBy("source_name").orderBy("loaded_at_utc")
    return manifest_df.withColumns(
        {
            "previous_records": lag("records").over(load_window),
            "record_change": col("records") - lag("records").over(load_window),
            "content_changed": col("checksum") != lag("checksum").over(load_window),
        }
    )


def check_snapshots(
    snapshot_lines_df: DataFrame, checks: Sequence[Check] = ()
) -> DataFrame:
    """Validate each snapshot, returning ``records``, ``malformed_lines``, ``failed_checks`` and ``quarantined``.

    Checks run on document fields as strings, with empty fields treated as null. A snapshot containing only blank
    lines is considered empty and passes.
    """
    fields = dict.fromkeys(check.column for check in checks)
    parsed_df = documents(snapshot_lines_df, keep_blank=True).select(
        *SNAPSHOT_KEY,
        is_well_formed().alias("_well_formed"),
        *(
            parse_as(get_json_text(col("document"), name), STRING).alias(name)
            for name in fields
        ),
    )
    parsed_df = materialize(parsed_df) if checks else parsed_df
    validation_df = parsed_df.groupBy(*SNAPSHOT_KEY).agg(
        *line_count_aggregations(col("_well_formed"))
    )
    failed_checks = array().cast(
        "array<struct<check_name: string, column_name: string, violations: bigint>>"
    )
    if checks:
        failure = when(
            ~col("passed"), struct("check_name", "column_name", "violations")
        )
        results_df = run_checks(
            parsed_df.filter("_well_formed"), checks, SNAPSHOT_KEY, list_values=False
        )
        failures_df = results_df.groupBy(*SNAPSHOT_KEY).agg(
            sort_array(collect_list(failure)).alias("failed_checks")
        )
        validation_df = join_aggregates([validation_df, failures_df], SNAPSHOT_KEY)
        failed_checks = coalesce("failed_checks", failed_checks)
    return validation_df.withColumn("failed_checks", failed_checks).withColumn(
        "quarantined", (col("malformed_lines") > 0) | (size("failed_checks") > 0)
    )


def find_latest_valid_snapshots(
    lines_df: DataFrame,
    listing_df: DataFrame,
    sources: Sequence[str],
    checks: Mapping[str, Sequence[Check]] = SNAPSHOT_CHECKS,
    page_size: int = 4,
) -> dict[str, str | None]:
    """Return the load timestamp of each source's latest non-quarantined snapshot, or ``None`` if it has none.

    Snapshots are validated newest first, ``page_size`` at a time, to avoid parsing the full history. They are
    discovered from ``listing_df``, which can be any DataFrame containing every ``source_file``.
    """
    snapshots_df = materialize(
        select_snapshot_lines(listing_df.select("source_file").distinct())
        .select(*SNAPSHOT_KEY)
        .distinct()
    )

    def find_latest_valid_timestamp(source: str) -> str | None:
        source_snapshots_df = snapshots_df.filter(col("source_name") == source)
        for timestamps in paginate_keys(
            source_snapshots_df, "loaded_at_utc", page_size, descending=True
        ):
            validation_df = check_snapshots(
                select_snapshot_lines(lines_df, source, timestamps),
                checks.get(source, ()),
            )
            quarantined_rows = collect_bounded(
                validation_df.filter("quarantined").select("loaded_at_utc"),
                page_size,
                "snapshots",
            )
            if valid_timestamps := set(timestamps) - {
                row["loaded_at_utc"] for row in quarantined_rows
            }:
                return max(valid_timestamps)
        return None

    latest_timestamps = run_in_parallel(
        lines_df.sparkSession,
        [partial(find_latest_valid_timestamp, source) for source in sources],
    )
    return dict(zip(sources, latest_timestamps))
