"""Streaming queries that process all available data in a standard table and return their output table.

Rerunning a query with the same ``output`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnwell.functions.scores import mean_score
from churnwell.functions.times import timestamp_literal
from churnwell.operators.drift import Baseline
from churnwell.plans import CHAMPION_VERSION
from churnwell.plans.drift import load_snapshot_series
from churnwell.plans.feature_store import open_feature_store
from churnwell.plans.scoring import load_registered_model
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
)
from churnwell.session import new_run_dir
from churnwell.sources.feature_store import ONLINE
from churnwell.sources.tables import publish_if_absent, stream_table
from churnwell.streaming import features, ingestion, monitoring, serving
from churnwell.streaming.live import create_streaming_session


def stream_raw_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each staged line into the audit table exactly once and return load statistics per file."""
    lines = stream_table(spark, data_dir, "staged_lines")
    return ingestion.load_raw_lines(
        lines, output or new_run_dir(spark, "raw_load")
    ).when_done()


def stream_event_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running data quality counts per event day."""
    events = stream_table(spark, data_dir, "product_events")
    return ingestion.maintain_event_quality(
        events, output or new_run_dir(spark, "event_quality")
    ).when_done()


def stream_engagement_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each customer's event counts, active days, and support ticket and payment failure rates."""
    events = stream_table(create_streaming_session(spark), data_dir, "product_events")
    return features.maintain_engagement(
        events, output or new_run_dir(spark, "engagement")
    ).when_done()


def stream_latest_subscription(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest subscription per customer, handling out-of-order records."""
    subscriptions = stream_table(
        create_streaming_session(spark), data_dir, "subscriptions"
    )
    return features.maintain_latest_subscriptions(
        subscriptions, output or new_run_dir(spark, "subscriptions")
    ).when_done()


def stream_online_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the online feature table from ``offline_features``, then upsert only newer rows."""
    store = open_feature_store(spark, data_dir, output, ONLINE)
    return features.upsert_online_features(
        stream_table(spark, data_dir, "scored_snapshots"), store
    ).when_done()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = CHAMPION_VERSION,
) -> DataFrame:
    """Validate prediction requests as they arrive, score their records once, and return the logged scores."""
    requests = stream_table(
        create_streaming_session(spark), data_dir, "scoring_requests"
    )
    model = load_registered_model(spark, data_dir, version)
    prediction_log = serving.score_requests(
        requests, model, output or new_run_dir(spark, "serving")
    ).when_done()
    return prediction_log.select(
        "request_id",
        "record_no",
        CUSTOMER_ID_COL,
        SCORE_COL,
        PREDICTION_COL,
        "model_version",
        "scored_at",
    )


def stream_daily_prediction_shift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each day's mean served score with the baseline snapshot's mean, updating as late rows arrive.

    The baseline mean is recomputed on every start to include late-arriving baseline rows.
    """
    (baseline_mean,) = (
        load_snapshot_series(spark, data_dir)
        .earliest.agg(mean_score(col(SCORE_COL)))
        .first()
    )
    predictions = stream_table(
        create_streaming_session(spark, few_keys=True), data_dir, "prediction_logs"
    )
    return monitoring.maintain_daily_score_shift(
        predictions, baseline_mean, output or new_run_dir(spark, "daily_shift")
    ).when_done()


def stream_delayed_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily confusion matrix counts and accuracy as predictions and delayed labels arrive."""
    predictions, labels = (
        stream_table(spark, data_dir, name)
        for name in ("prediction_logs", "observed_labels")
    )
    return monitoring.maintain_delayed_accuracy(
        predictions, labels, output or new_run_dir(spark, "accuracy")
    ).when_done()


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute feature drift for snapshots after the baseline, using bins fitted on the first run."""
    output_dir = output or new_run_dir(spark, "feature_drift")
    series = load_snapshot_series(spark, data_dir)
    profile = publish_if_absent(
        spark, lambda: Baseline.fit(series.earliest).profile, f"{output_dir}/baseline"
    )
    snapshots = stream_table(
        create_streaming_session(spark, few_keys=True), data_dir, "scored_snapshots"
    )
    later_snapshots = snapshots.filter(
        col(SNAPSHOT_TIME_COL) > timestamp_literal(series.earliest_time)
    )
    return monitoring.maintain_feature_drift(
        later_snapshots, Baseline.from_profile(profile), output_dir
    ).when_done()
