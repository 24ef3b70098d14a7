"""As-of joins between delayed labels and the predictions and features that preceded them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from churnwell.config import LABEL_HORIZON_DAYS
from churnwell.functions.scores import is_probability
from churnwell.functions.times import timestamp_literal, day_of, days
from churnwell.operators.asof import asof_join_backward, asof_join_forward
from churnwell.operators.features import labelled
from churnwell.operators.skew import HotKeys
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    MODEL_INPUTS,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
)

OBSERVED_AT_COL = "label_observed_at"


def with_labels(
    df: DataFrame,
    labels_df: DataFrame,
    time_col: str = "scored_at",
    horizon_days: int = LABEL_HORIZON_DAYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the customer's first 0/1 label observed after ``time_col`` and within the horizon, or nulls if none.

    If labels with the same timestamp conflict, the churn label takes precedence.
    """
    valid_labels_df = labelled(labels_df).select(
        CUSTOMER_ID_COL, LABEL_COL, OBSERVED_AT_COL
    )
    joined_df = asof_join_forward(
        df,
        valid_labels_df,
        CUSTOMER_ID_COL,
        time_col,
        OBSERVED_AT_COL,
        days(horizon_days),
        hot,
    )
    return joined_df.select(*df.columns, LABEL_COL, OBSERVED_AT_COL)


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the predictions that have a customer id, a scoring timestamp and a valid probability."""
    return predictions_df.filter(
        col(CUSTOMER_ID_COL).isNotNull()
        & col("scored_at").isNotNull()
        & is_probability(col(SCORE_COL))
    )


def get_labelled_predictions(
    predictions_df: DataFrame, labels_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join valid predictions to their labels, dropping unlabelled predictions."""
    return with_labels(
        filter_valid_predictions(predictions_df), labels_df, hot=hot
    ).filter(col(LABEL_COL).isNotNull())


def compute_label_coverage(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    as_of: datetime,
    horizon_days: int = LABEL_HORIZON_DAYS,
) -> DataFrame:
    """Count labelled, pending (within the horizon) and overdue (past the horizon) predictions per scoring day."""
    timestamped_df = predictions_df.filter(col("scored_at").isNotNull()).select(
        CUSTOMER_ID_COL, "scored_at"
    )
    is_unlabelled = col(LABEL_COL).isNull()
    within_horizon = col("scored_at") + days(horizon_days) > timestamp_literal(as_of)
    daily_counts_df = (
        with_labels(timestamped_df, labels_df, horizon_days=horizon_days)
        .groupBy(day_of("scored_at").alias("scored_day"))
        .agg(
            count("*").alias("predictions"),
            count(LABEL_COL).alias("labelled"),
            count_if(is_unlabelled & within_horizon).alias("pending"),
            count_if(is_unlabelled & ~within_horizon).alias("overdue"),
        )
    )
    return daily_counts_df.withColumn("coverage", col("labelled") / col("predictions"))


def with_point_in_time_features(
    labels_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Join each label to the latest feature row available at its observation time, to prevent data leakage."""
    features_df = history_df.select(CUSTOMER_ID_COL, SNAPSHOT_TIME_COL, *MODEL_INPUTS)
    return asof_join_backward(
        labels_df, features_df, CUSTOMER_ID_COL, OBSERVED_AT_COL, SNAPSHOT_TIME_COL
    )
