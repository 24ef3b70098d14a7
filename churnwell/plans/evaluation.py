"""Queries that evaluate served predictions against delayed ground-truth labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, first

from churnwell.config import DEFAULT_MONITORING, MonitoringSettings
from churnwell.functions.scores import predicted_class
from churnwell.functions.signals import accuracy_drop
from churnwell.functions.times import month_of, week_of
from churnwell.ml.comparison import shadow_comparison
from churnwell.operators import evaluation, labels
from churnwell.operators.groups import melt, filter_unique_keys
from churnwell.operators.retention import compute_monthly_impact
from churnwell.operators.skew import find_hot_keys, salted_left_join
from churnwell.plans import AS_OF, CHALLENGER_VERSION, CHAMPION_VERSION
from churnwell.plans.scoring import load_registered_model
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    MODEL_KEY_COLS,
    MODEL_METRICS,
    PREDICTION_COL,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
)
from churnwell.sources.tables import read_table, read_tables

SEGMENT_COLUMNS = ("plan_type", "region", "company_size")


def delayed_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each logged prediction to the first label observed within the following 30 days."""
    prediction = predicted_class(col(SCORE_COL)).alias(PREDICTION_COL)
    joined = labels.with_labels(*_read_predictions_and_labels(spark, data_dir))
    return joined.select(
        "request_id",
        CUSTOMER_ID_COL,
        SCORE_COL,
        prediction,
        *MODEL_KEY_COLS,
        "scored_at",
        LABEL_COL,
        labels.OBSERVED_AT_COL,
    )


def label_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute label coverage per scoring day, which indicates how reliable that day's accuracy is."""
    return labels.compute_label_coverage(
        *_read_predictions_and_labels(spark, data_dir), as_of
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics, exact ROC AUC and retention metrics for each served model."""
    return evaluation.build_scorecard(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY_COLS
    )


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over all served predictions by plan, by region and by company size.

    Customers that are missing from the CRM or duplicated in it are assigned to the null segment.
    """
    predictions, observed_labels = _read_predictions_and_labels(spark, data_dir)
    customers = read_table(spark, data_dir, "crm_customers").select(
        CUSTOMER_ID_COL, *SEGMENT_COLUMNS
    )
    hot_keys = find_hot_keys(CUSTOMER_ID_COL, predictions, observed_labels)
    labelled = labels.get_labelled_predictions(predictions, observed_labels, hot_keys)
    enriched = salted_left_join(
        labelled,
        CUSTOMER_ID_COL,
        filter_unique_keys(customers, CUSTOMER_ID_COL),
        hot=hot_keys,
    )
    segment_keys = ("segment_column", "segment_value")
    segmented = melt(
        enriched,
        [SCORE_COL, LABEL_COL],
        {name: col(name) for name in SEGMENT_COLUMNS},
        *segment_keys,
    )
    flagged_count = (
        col("customers_flagged_for_retention").cast("long").alias("flagged_rows")
    )
    return evaluation.build_scorecard(segmented, segment_keys).select(
        *segment_keys, "labelled_rows", flagged_count, *MODEL_METRICS
    )


def shadow_evaluation(
    spark: SparkSession,
    data_dir: str,
    champion: str = CHAMPION_VERSION,
    challenger: str = CHALLENGER_VERSION,
) -> DataFrame:
    """Compare the champion and challenger versions on the same labelled feature rows before promotion."""
    snapshots, observed_labels = read_tables(
        spark, data_dir, "scored_snapshots", "observed_labels"
    )
    examples = labels.with_labels(snapshots, observed_labels, SNAPSHOT_TIME_COL).filter(
        col(LABEL_COL).isNotNull()
    )
    models = (
        load_registered_model(spark, data_dir, version)
        for version in (champion, challenger)
    )
    return shadow_comparison(*models, examples)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision curves for each served model, with one point per distinct score."""
    return evaluation.roc_curve(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY_COLS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each served model's monthly ROC AUC to within 0.005, without sorting the scores."""
    monthly = _load_labelled_predictions(spark, data_dir).withColumn(
        "month_start", month_of("scored_at")
    )
    return evaluation.approximate_roc_auc(monthly, [*MODEL_KEY_COLS, "month_start"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates for each served model across ten equal-width score bins."""
    return evaluation.compute_calibration(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY_COLS
    )


def retention_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's outreach, captured churners and spend at thresholds from 5 to 95 percent."""
    return evaluation.sweep_thresholds(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY_COLS
    )


def monthly_business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute captured and missed churners, their revenue and the outreach cost for each month."""
    return compute_monthly_impact(
        *_read_predictions_and_labels(spark, data_dir),
        read_table(spark, data_dir, "crm_customers"),
    )


def accuracy_degradation(
    spark: SparkSession,
    data_dir: str,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Compare each served model's weekly accuracy with its first-week baseline."""
    weekly = (
        _load_labelled_predictions(spark, data_dir)
        .groupBy(*MODEL_KEY_COLS, week_of("scored_at").alias("week_start"))
        .agg(count("*").alias("labelled_rows"), evaluation.accuracy().alias("accuracy"))
    )
    reference_accuracy = first("accuracy").over(
        Window.partitionBy(*MODEL_KEY_COLS).orderBy("week_start")
    )
    return weekly.select(
        *MODEL_KEY_COLS,
        "week_start",
        "labelled_rows",
        *accuracy_drop(reference_accuracy, col("accuracy"), settings),
    )


def _read_predictions_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "prediction_logs", "observed_labels")


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.get_labelled_predictions(
        *_read_predictions_and_labels(spark, data_dir)
    )
