"""Streaming queries that maintain the monitoring metrics: score shift, feature drift and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from churnwell.config import DEFAULT_MONITORING, LABEL_HORIZON_DAYS, MonitoringSettings
from churnwell.functions.scores import classification_metrics
from churnwell.functions.signals import prediction_shift
from churnwell.functions.times import day_of
from churnwell.operators.drift import Baseline
from churnwell.operators.evaluation import CONFUSION_CELLS, confusion_counts
from churnwell.operators.features import labelled
from churnwell.operators.groups import union_by_name
from churnwell.operators.labels import (
    OBSERVED_AT_COL,
    get_labelled_predictions,
    filter_valid_predictions,
)
from churnwell.operators.served_scores import filter_valid_scores
from churnwell.operators.skew import HotKeys, find_hot_keys, salted_left_join
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    DATE,
    DOUBLE,
    INT,
    LABEL_COL,
    LONG,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
    STRING,
    TIMESTAMP,
    struct,
)
from churnwell.sources.batches import KeyedTable
from churnwell.streaming.history import PartitionedHistory
from churnwell.streaming.live import (
    LiveTable,
    apply_counter_deltas,
    materialize_aggregation,
    start,
)

# Each event is either a prediction (churn_probability is set) or a label (churned is set).
PREDICTION_OR_LABEL_SCHEMA = struct(
    customer_id=STRING, happened_at=TIMESTAMP, churn_probability=DOUBLE, churned=INT
)
DAILY_ACCURACY_SCHEMA = struct(
    scored_day=DATE, **dict.fromkeys(CONFUSION_CELLS, LONG), accuracy=DOUBLE
)


def maintain_daily_score_shift(
    predictions: DataFrame,
    reference_mean: float | None,
    root: str,
    trigger_interval: str | None = None,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> LiveTable:
    """Maintain the daily mean score. Late-arriving rows update the day they were scored on.

    The shift from ``reference_mean`` is computed at read time, so it also covers days that predate the reference.
    """
    daily_scores = (
        filter_valid_scores(predictions)
        .groupBy(day_of("scored_at").alias("scored_day"))
        .agg(count("*").alias("predictions"), avg(SCORE_COL).alias("mean_score"))
    )
    daily_table = materialize_aggregation(
        daily_scores, ["scored_day"], root, trigger_interval
    )
    shift_cols = prediction_shift(
        lit(reference_mean).cast("double"), col("mean_score"), settings
    )
    return LiveTable(
        daily_table.query,
        lambda: daily_table.read().select("scored_day", "predictions", *shift_cols),
    )


def maintain_feature_drift(
    scored_df: DataFrame,
    baseline: Baseline,
    root: str,
    trigger_interval: str | None = None,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> LiveTable:
    """Maintain per-snapshot drift against a fixed baseline. The state is one histogram per snapshot and feature."""

    def compute_drift(updated_histograms: DataFrame) -> DataFrame:
        drift = baseline.judge(updated_histograms, settings.psi_threshold)
        return drift.select(
            SNAPSHOT_TIME_COL, "feature", "current_values", "psi", "drifted"
        )

    histograms = baseline.histograms(scored_df, [SNAPSHOT_TIME_COL])
    return materialize_aggregation(
        histograms,
        [SNAPSHOT_TIME_COL, "feature"],
        root,
        trigger_interval,
        compute_drift,
    )


def maintain_delayed_accuracy(
    predictions: DataFrame,
    labels: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain daily confusion counts from predictions and delayed labels that may arrive out of order.

    A late label can supersede an earlier match, which a stream-stream join cannot retract. Events are therefore
    logged, and each micro-batch subtracts its customers' previous contribution within the label horizon and adds
    their recomputed contribution. Other customers and days are unaffected.
    """
    spark = predictions.sparkSession
    event_history = PartitionedHistory(
        spark, f"{root}/arrivals", PREDICTION_OR_LABEL_SCHEMA, day_of("happened_at")
    )
    daily_table = KeyedTable(
        spark, f"{root}/table", DAILY_ACCURACY_SCHEMA, ["scored_day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_events = event_history.add(batch_df, batch_id)
        deltas = _compute_confusion_deltas(
            new_events, event_history.near(new_events, batch_id, LABEL_HORIZON_DAYS)
        )
        accuracy = classification_metrics(*map(col, CONFUSION_CELLS))["accuracy"]
        daily_table.replace(
            apply_counter_deltas(
                daily_table, batch_id, deltas, CONFUSION_CELLS
            ).withColumn("accuracy", accuracy),
            batch_id,
        )

    events = union_by_name(
        [
            filter_valid_predictions(predictions).select(
                CUSTOMER_ID_COL, col("scored_at").alias("happened_at"), SCORE_COL
            ),
            labelled(labels)
            .select(
                CUSTOMER_ID_COL, col(OBSERVED_AT_COL).alias("happened_at"), LABEL_COL
            )
            .dropna(),
        ]
    )
    return LiveTable(
        start(events, process_batch, root, trigger_interval), daily_table.read
    )


def _compute_confusion_deltas(
    new_events: DataFrame, prior_events: DataFrame | None
) -> list[DataFrame]:
    """Return the daily confusion counts including the new events, and the negated counts excluding them.

    Only prior events for the same customers within the label horizon are recounted. An old prediction whose label
    falls outside that window contributes equally to both counts, so it cancels out.
    """
    if prior_events is None:
        return [
            _compute_signed_daily_counts(
                new_events, 1, find_hot_keys(CUSTOMER_ID_COL, new_events)
            )
        ]
    hot_keys = find_hot_keys(CUSTOMER_ID_COL, new_events, prior_events)
    affected_customers = (
        new_events.select(CUSTOMER_ID_COL).distinct().withColumn("_touched", lit(True))
    )
    affected_events = (
        salted_left_join(
            prior_events, CUSTOMER_ID_COL, affected_customers, hot=hot_keys
        )
        .filter("_touched")
        .select(*PREDICTION_OR_LABEL_SCHEMA.names)
    )
    return [
        _compute_signed_daily_counts(affected_events.union(new_events), 1, hot_keys),
        _compute_signed_daily_counts(affected_events, -1, hot_keys),
    ]


def _compute_signed_daily_counts(
    events: DataFrame, sign: int, hot_keys: HotKeys
) -> DataFrame:
    predictions = events.select(
        CUSTOMER_ID_COL, col("happened_at").alias("scored_at"), SCORE_COL
    )
    labels = events.select(
        CUSTOMER_ID_COL, col("happened_at").alias(OBSERVED_AT_COL), LABEL_COL
    )
    labelled_predictions = get_labelled_predictions(predictions, labels, hot_keys)
    counts = labelled_predictions.groupBy(day_of("scored_at").alias("scored_day")).agg(
        *confusion_counts()
    )
    return counts.withColumns({cell: col(cell) * sign for cell in CONFUSION_CELLS})
