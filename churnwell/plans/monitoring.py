"""Queries that monitor the health of the production model and trigger retraining."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnwell.config import (
    DEFAULT_MONITORING,
    DEFAULT_TRAINING,
    MonitoringSettings,
    TrainingSettings,
)
from churnwell.jobs.daily import DailyRun
from churnwell.jobs.features import customers_with_target
from churnwell.jobs.monitoring import extend_report_history, write_health_report
from churnwell.jobs.retraining import retrain_if_needed
from churnwell.ml.registry import ModelRegistry
from churnwell.operators import health, served_scores
from churnwell.plans import ACCURACIES, AS_OF
from churnwell.plans.drift import load_snapshot_series
from churnwell.plans.features import training_frame
from churnwell.plans.scoring import load_registered_model
from churnwell.schemas import SNAPSHOT_TIME_COL, SOURCE_SCHEMAS
from churnwell.session import new_run_dir
from churnwell.sources.tables import read_table, read_tables


def model_health_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    accuracies: tuple[float | None, float | None] = ACCURACIES,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Write a health report comparing the latest snapshot with the baseline, and return it as one flattened row."""
    report = _write_latest_health_report(spark, data_dir, output, accuracies, settings)
    return health.flatten_reports(report).drop("reference_accuracy", "current_accuracy")


def drift_report_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the health report and return its dashboard view: one row per feature, with the retraining decision."""
    return health.explode_feature_drift(
        _write_latest_health_report(spark, data_dir, output)
    )


def health_report_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Maintain a health report for every snapshot, with accuracy measured from the delayed labels."""
    series = load_snapshot_series(spark, data_dir)
    labels = read_table(spark, data_dir, "observed_labels")
    reports = extend_report_history(
        series, labels, output or new_run_dir(spark, "report_history"), as_of
    )
    return health.flatten_reports(reports, [SNAPSHOT_TIME_COL]).select(
        SNAPSHOT_TIME_COL,
        "current_records",
        "reference_accuracy",
        "current_accuracy",
        "degraded",
        "drifted_features",
        "shifted",
        "should_retrain",
        "reasons",
    )


def retraining_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Backtest when the retraining policy would have triggered, resetting the baseline after each retraining."""
    labels = read_table(spark, data_dir, "observed_labels")
    return health.backtest_policy(
        load_snapshot_series(spark, data_dir), labels, settings
    )


def daily_prediction_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model's daily mean score with the baseline from its first four weeks."""
    return served_scores.daily_shift(read_table(spark, data_dir, "prediction_logs"))


def approx_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of scored and flagged customers, per week and overall."""
    return served_scores.estimate_weekly_reach(
        read_table(spark, data_dir, "prediction_logs")
    )


def retrain_when_triggered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    follow_registry: bool = False,
) -> DataFrame:
    """Train a challenger if the health report triggers retraining, and register it if it outperforms the champion.

    The champion is version 7 of ``model_terms`` or, with ``follow_registry``, the most recently promoted challenger.
    """
    registry = ModelRegistry(spark, output or new_run_dir(spark, "registry"))
    max_version_df = read_table(spark, data_dir, "model_terms").agg(
        F.max(col("model_version").try_cast("int"))
    )
    return retrain_if_needed(
        _write_latest_health_report(spark, data_dir, f"{registry.root}/health_report"),
        training_frame(spark, data_dir, as_of),
        load_registered_model(spark, data_dir),
        registry,
        as_of,
        after_version=max_version_df.first()[0] or 0,
        follow_registry=follow_registry,
    )


def daily_churn_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    accuracies: tuple[float | None, float | None] = ACCURACIES,
    monitoring: MonitoringSettings = DEFAULT_MONITORING,
    training: TrainingSettings = DEFAULT_TRAINING,
    follow_registry: bool = False,
) -> DataFrame:
    """Run the daily pipeline, from ingestion to the retraining decision, and return one row per stage."""
    customers = customers_with_target(spark, data_dir, training.target)
    other_sources = read_tables(spark, data_dir, "subscriptions", "product_events")
    return DailyRun(
        spark,
        output or new_run_dir(spark, "daily"),
        as_of,
        sources=dict(zip(SOURCE_SCHEMAS, [customers, *other_sources])),
        scored_snapshots=read_table(spark, data_dir, "scored_snapshots"),
        fallback_model=load_registered_model(spark, data_dir),
        reference_accuracy=accuracies[0],
        current_accuracy=accuracies[1],
        initial_features=read_table(spark, data_dir, "offline_features"),
        training=training,
        monitoring=monitoring,
        follow_registry=follow_registry,
    ).run()


def _write_latest_health_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    accuracies: tuple[float | None, float | None] = ACCURACIES,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    series = load_snapshot_series(spark, data_dir)
    output = output or new_run_dir(spark, "health_report")
    return write_health_report(
        series.earliest, series.latest, output, *accuracies, settings
    )
