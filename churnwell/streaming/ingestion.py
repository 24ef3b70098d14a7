"""Streaming jobs for raw data ingestion: the audit load and daily data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    nullif,
)

from churnwell.functions.documents import as_string, get_json_field
from churnwell.functions.times import day_of, utc_now
from churnwell.jobs.raw_audit import AUDIT_ROW_SCHEMA, RawAuditTable, build_audit_rows
from churnwell.operators.groups import null_safe_join, union_by_name
from churnwell.operators.quality import AcceptedValues, NumericRange
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import (
    BOOLEAN,
    CUSTOMER_ID_COL,
    DATE,
    EVENT_TYPES,
    LONG,
    STRING,
    struct,
)
from churnwell.session import paginate_keys, materialize
from churnwell.sources import json_lines
from churnwell.sources.batches import BatchLog, KeyedTable
from churnwell.streaming.history import PartitionedHistory
from churnwell.streaming.live import (
    LiveTable,
    apply_counter_deltas,
    computed_once,
    start,
)

RETRIED_FILES_AT_ONCE = 10_000

VIOLATION_COLUMNS = (
    "missing_keys",
    "duplicate_ids",
    "unexpected_types",
    "negative_values",
)
DAILY_QUALITY_SCHEMA = struct(
    event_day=DATE,
    total_rows=LONG,
    **dict.fromkeys(VIOLATION_COLUMNS, LONG),
    passed=BOOLEAN,
)
DAILY_EVENT_ID_SCHEMA = struct(event_day=DATE, event_id=STRING)


def load_raw_files(
    audit_table: RawAuditTable,
    raw_root: str,
    trigger_interval: str | None = None,
    pattern: str = json_lines.JSONL_FILE_PATTERN,
) -> LiveTable:
    """Load each file under ``raw_root`` into the audit table once, without reopening files already loaded.

    Rejected files are retried on every start. The returned table lists them until they are fixed or removed
    from the raw zone.
    """

    def get_unresolved_rejections() -> DataFrame:
        rejected_df = materialize(audit_table.rejected_files())
        if rejected_df.isEmpty():
            return rejected_df
        listing_df = json_lines.list_staged_files(audit_table.spark, raw_root)
        return materialize(rejected_df.join(listing_df, "source_file", "left_semi"))

    for rejected_files in paginate_keys(
        get_unresolved_rejections(), "source_file", RETRIED_FILES_AT_ONCE
    ):
        is_rejected = col("source_file").isin(rejected_files)
        audit_table.load(
            json_lines.read_staged_lines(audit_table.spark, raw_root).filter(
                is_rejected
            ),
            utc_now(),
            pattern,
        )
    lines_df = json_lines.filter_by_filename(
        json_lines.stream_staged_lines(audit_table.spark, raw_root), pattern
    )
    query = start(
        lines_df,
        lambda batch_df, _: audit_table.load(batch_df, utc_now(), pattern),
        audit_table.root,
        trigger_interval,
    )
    return LiveTable(query, get_unresolved_rejections)


def load_raw_lines(
    lines_df: DataFrame,
    root: str,
    trigger_interval: str | None = None,
    pattern: str = json_lines.JSONL_FILE_PATTERN,
) -> LiveTable:
    """Append valid staged lines to ``<root>/documents`` and malformed ones to ``<root>/rejected_lines``.

    A file can span multiple micro-batches, so lines are rejected individually. The returned table contains
    load statistics for each file.
    """
    audit_log = BatchLog(lines_df.sparkSession, f"{root}/documents", AUDIT_ROW_SCHEMA)
    rejected_log = BatchLog(
        lines_df.sparkSession, f"{root}/rejected_lines", lines_df.schema
    )

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        with computed_once(json_lines.documents(batch_df)) as parsed_df:
            audit_log.append(
                build_audit_rows(
                    parsed_df.filter(col("document").isNotNull()), utc_now()
                ),
                batch_name,
            )
            rejected_log.append(parsed_df.filter(col("document").isNull()), batch_name)

    def build_load_summary() -> DataFrame:
        customer_id = nullif(
            as_string(get_json_field(col("raw"), CUSTOMER_ID_COL)), lit("")
        )
        loaded_df = audit_log.read().select(
            "source_file", "loaded_at", customer_id.alias(CUSTOMER_ID_COL)
        )
        return (
            union_by_name([loaded_df, rejected_log.read().select("source_file")])
            .groupBy("source_file")
            .agg(
                count("loaded_at").alias("loaded_records"),
                count_if(col("loaded_at").isNull()).alias("rejected_lines"),
                count_distinct(CUSTOMER_ID_COL).alias("distinct_customers"),
            )
        )

    return LiveTable(
        start(
            json_lines.filter_by_filename(lines_df, pattern),
            load_batch,
            root,
            trigger_interval,
        ),
        build_load_summary,
    )


def maintain_event_quality(
    events_df: DataFrame, root: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain counts of missing keys, duplicate IDs, unexpected types and negative values per event day.

    ``duplicate_ids`` counts every row with an ID, then subtracts one for each ID's first occurrence on that day.
    """
    spark = events_df.sparkSession
    quality_table = KeyedTable(
        spark, f"{root}/table", DAILY_QUALITY_SCHEMA, ["event_day"]
    )
    event_day = col("event_day")
    has_id = col("event_id").isNotNull()
    id_history = PartitionedHistory(
        spark, f"{root}/event_ids", DAILY_EVENT_ID_SCHEMA, event_day
    )

    def update_quality_counts(batch_df: DataFrame, batch_name: str) -> None:
        incoming_ids_df = id_history.add(
            batch_df.filter(has_id), batch_name, distinct=True
        )
        counts_df = batch_df.groupBy(event_day).agg(
            count("*").alias("total_rows"),
            count_if(~has_id | col(CUSTOMER_ID_COL).isNull()).alias("missing_keys"),
            count_if(has_id).alias("duplicate_ids"),
            count_if(AcceptedValues("event_type", EVENT_TYPES).broken(batch_df)).alias(
                "unexpected_types"
            ),
            count_if(NumericRange("event_value", minimum=0).broken(batch_df)).alias(
                "negative_values"
            ),
        )
        deltas = [
            counts_df,
            _compute_duplicate_corrections(
                incoming_ids_df, id_history.near(incoming_ids_df, batch_name)
            ),
        ]
        totals_df = apply_counter_deltas(
            quality_table, batch_name, deltas, ["total_rows", *VIOLATION_COLUMNS]
        )
        quality_table.replace(
            totals_df.withColumn("passed", greatest(*VIOLATION_COLUMNS) == 0),
            batch_name,
        )

    events_with_day_df = events_df.withColumn("event_day", day_of("event_timestamp"))
    return LiveTable(
        start(events_with_day_df, update_quality_counts, root, trigger_interval),
        quality_table.read,
    )


def _compute_duplicate_corrections(
    incoming_ids_df: DataFrame, previous_ids_df: DataFrame | None
) -> DataFrame:
    """Return ``duplicate_ids`` deltas that sum to -1 for each new ID and to 0 for each previously seen ID."""
    corrections = [incoming_ids_df.withColumn("duplicate_ids", lit(-1))]
    if previous_ids_df is not None:
        duplicates_df = null_safe_join(
            previous_ids_df,
            broadcast_if_small(incoming_ids_df),
            DAILY_EVENT_ID_SCHEMA.names,
            "left_semi",
        ).distinct()
        corrections.append(duplicates_df.withColumn("duplicate_ids", lit(1)))
    return union_by_name(corrections)
