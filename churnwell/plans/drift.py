"""Feature and score drift queries that use the earliest scored snapshot as the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from churnwell.functions.scores import is_probability
from churnwell.functions.times import week_of
from churnwell.operators.drift import (
    DEFAULT_BINNING,
    Baseline,
    BinningSettings,
    compute_drift_by_bin,
    compute_categorical_drift,
)
from churnwell.operators.health import compute_drift_history
from churnwell.operators.input_statistics import unpivot_numeric_features
from churnwell.operators.quantiles import approximate_quantiles
from churnwell.operators.requests import (
    explode_request_records,
    with_validation_outcome,
)
from churnwell.operators.served_scores import filter_valid_scores
from churnwell.operators.snapshots import SnapshotSeries
from churnwell.schemas import (
    MODEL_KEY_COLS,
    NUMERIC_INPUTS,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
)
from churnwell.session import new_run_dir, spread
from churnwell.sources.tables import publish, read_table


def load_snapshot_series(spark: SparkSession, data_dir: str) -> SnapshotSeries:
    """Load the ``scored_snapshots`` table as a time series."""
    return SnapshotSeries(read_table(spark, data_dir, "scored_snapshots"))


def drift_baseline_bins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the baseline profile so that later checks need not rescan the baseline, and return its bins."""
    profile = Baseline.fit(load_snapshot_series(spark, data_dir).earliest).profile
    return Baseline.from_profile(
        publish(profile, output or new_run_dir(spark, "baseline_profile"))
    ).bins()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric input's population stability index (PSI) between the baseline and the latest snapshot."""
    drift = _compare_latest_to_baseline(spark, data_dir)
    return drift.select(
        "feature", "baseline_values", "current_values", "out_of_range", "psi", "drifted"
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and latest snapshot histograms to show each bin's contribution to feature drift."""
    return compute_drift_by_bin(_compare_latest_to_baseline(spark, data_dir))


def segment_feature_drift(
    spark: SparkSession, data_dir: str, segment: str = "plan_type"
) -> DataFrame:
    """Compute feature drift per segment using per-segment bins, revealing drift that the overall PSI can mask."""
    drift = _compare_latest_to_baseline(
        spark, data_dir, BinningSettings(segments=[segment])
    )
    return drift.select(
        segment, "feature", "baseline_values", "current_values", "psi", "drifted"
    )


def categorical_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift for the three categorical inputs and count current values not seen in the baseline."""
    series = load_snapshot_series(spark, data_dir)
    return compute_categorical_drift(series.earliest, series.latest)


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift using bins from a quantile sketch, for baselines too large to sort."""
    drift = _compare_latest_to_baseline(
        spark, data_dir, BinningSettings(approximate=True, decimals=None)
    ).dropna(subset="psi")
    return drift.select(
        "feature", "baseline_values", "current_values", "quantiles", "psi", "drifted"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of each snapshot's numeric inputs in a single pass. Decile 5 is the median."""
    values = unpivot_numeric_features(
        read_table(spark, data_dir, "scored_snapshots"), [SNAPSHOT_TIME_COL]
    )
    quantiles = approximate_quantiles(values, [SNAPSHOT_TIME_COL, "feature"], parts=10)
    deciles = quantiles.select(
        "*", posexplode("quantiles").alias("decile", "quantile_value")
    )
    return deciles.select(
        SNAPSHOT_TIME_COL, "feature", "decile", "value_count", "quantile_value"
    )


def feature_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift per snapshot against both the baseline and the previous snapshot."""
    return compute_drift_history(load_snapshot_series(spark, data_dir))


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift between the baseline and deduplicated scoring requests."""
    records = explode_request_records(
        with_validation_outcome(spread(read_table(spark, data_dir, "scoring_requests")))
    )
    distinct_records = records.select(
        "request_id", "record_no", *NUMERIC_INPUTS
    ).distinct()
    drift = Baseline.fit(load_snapshot_series(spark, data_dir).earliest).compare(
        distinct_records
    )
    return drift.select("feature", "current_values", "psi", "drifted")


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift in each served model's score distribution, which can shift even if the mean is stable."""
    baseline_snapshot = load_snapshot_series(spark, data_dir).earliest
    baseline = Baseline.fit(
        baseline_snapshot.filter(is_probability(col(SCORE_COL))),
        BinningSettings(features=[SCORE_COL]),
    )
    served_scores = filter_valid_scores(read_table(spark, data_dir, "prediction_logs"))
    drift = baseline.compare(
        served_scores.withColumn("week_start", week_of("scored_at")),
        [*MODEL_KEY_COLS, "week_start"],
    )
    return drift.select(
        *MODEL_KEY_COLS,
        "week_start",
        col("current_values").alias("predictions"),
        "psi",
        "drifted",
    )


def _compare_latest_to_baseline(
    spark: SparkSession, data_dir: str, binning: BinningSettings = DEFAULT_BINNING
) -> DataFrame:
    series = load_snapshot_series(spark, data_dir)
    return Baseline.fit(series.earliest, binning).compare(series.latest)
