"""Monitoring jobs: write the current health report and maintain a history with one report per snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, to_variant_object, translate

from churnwell.config import DEFAULT_MONITORING, MonitoringSettings
from churnwell.functions.times import timestamp_literal
from churnwell.operators.health import (
    HEALTH_REPORT_SCHEMA,
    health_report,
    build_snapshot_reports,
)
from churnwell.operators.snapshots import SnapshotSeries
from churnwell.schemas import (
    NUMERIC_INPUTS,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
    STRING,
    TIMESTAMP,
    VARIANT,
    struct,
)
from churnwell.sources.batches import BatchLog
from churnwell.sources.tables import read_parquet, read_reports, write_reports

REPORT_HISTORY_SCHEMA = struct(
    report_id=STRING, feature_created_at=TIMESTAMP, report=VARIANT, created_at=TIMESTAMP
)


def run_monitoring(
    spark: SparkSession,
    reference_path: str,
    current_path: str,
    output: str,
    reference_accuracy: float | None,
    current_accuracy: float | None,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Read two scored snapshots from Parquet and pass them to ``write_health_report``."""
    paths = reference_path, current_path
    reference, current = (
        read_parquet(spark, path, [*NUMERIC_INPUTS, SCORE_COL]) for path in paths
    )
    return write_health_report(
        reference, current, output, reference_accuracy, current_accuracy, settings
    )


def write_health_report(
    reference: DataFrame,
    current: DataFrame,
    output: str,
    reference_accuracy: float | None,
    current_accuracy: float | None,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Compare two scored snapshots, write the report as one JSON document, and return the stored report."""
    write_reports(
        health_report(
            reference, current, reference_accuracy, current_accuracy, settings
        ),
        output,
    )
    return read_reports(reference.sparkSession, output, HEALTH_REPORT_SCHEMA)


def extend_report_history(
    series: SnapshotSeries,
    labels: DataFrame,
    history_root: str,
    created_at: datetime,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Backfill missing reports for every snapshot except the earliest, and return all stored reports."""
    history = BatchLog(labels.sparkSession, history_root, REPORT_HISTORY_SCHEMA)
    reported_times = set(SnapshotSeries(history.read()).times)
    if pending_times := [
        time for time in series.times[1:] if time not in reported_times
    ]:
        new_reports = build_snapshot_reports(
            series, labels, pending_times, settings
        ).select(
            concat(
                lit("health-"),
                translate(col(SNAPSHOT_TIME_COL).cast("string"), " -:", "T"),
            ).alias("report_id"),
            SNAPSHOT_TIME_COL,
            to_variant_object(F.struct(*HEALTH_REPORT_SCHEMA.names)).alias("report"),
            timestamp_literal(created_at).alias("created_at"),
        )
        history.append(new_reports, history.next_batch())
    typed_reports = history.read().withColumn(
        "report", col("report").cast(HEALTH_REPORT_SCHEMA)
    )
    return typed_reports.select(
        "report_id", SNAPSHOT_TIME_COL, "created_at", "report.*"
    )
