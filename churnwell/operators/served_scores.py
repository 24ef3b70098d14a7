"""Prediction log monitoring that does not require ground-truth labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from churnwell.config import DECISION_THRESHOLD, DEFAULT_MONITORING, MonitoringSettings
from churnwell.functions.scores import is_probability
from churnwell.functions.signals import prediction_shift
from churnwell.functions.times import day_of, week_of
from churnwell.operators.groups import union_by_name
from churnwell.operators.labels import filter_valid_predictions
from churnwell.schemas import CUSTOMER_ID_COL, MODEL_KEY_COLS, SCORE_COL

# Each HyperLogLog sketch has 2 ** 14 registers, which gives a standard error of 0.8%.
SKETCH_BITS = 14


def filter_valid_scores(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a timestamp and a valid probability score. A customer ID is not required."""
    return predictions.filter(
        col("scored_at").isNotNull() & is_probability(col(SCORE_COL))
    )


def daily_shift(
    predictions: DataFrame,
    reference_days: int = 28,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> DataFrame:
    """Compare each model's mean score over its first ``reference_days`` days with its mean on each later day."""
    daily_totals = (
        filter_valid_scores(predictions)
        .groupBy(*MODEL_KEY_COLS, day_of("scored_at").alias("scored_day"))
        .agg(count("*").alias("predictions"), F.sum(SCORE_COL).alias("_total"))
    )
    model_window = Window.partitionBy(*MODEL_KEY_COLS)
    is_reference_day = col("_early")

    def sum_over_reference_period(column: str) -> Column:
        return F.sum(when(is_reference_day, col(column))).over(model_window)

    shift_cols = prediction_shift(
        col("_reference"), col("_total") / col("predictions"), settings
    )
    return (
        daily_totals.withColumn(
            "_early",
            datediff("scored_day", F.min("scored_day").over(model_window))
            < reference_days,
        )
        .withColumn(
            "_reference",
            sum_over_reference_period("_total")
            / sum_over_reference_period("predictions"),
        )
        .filter(~is_reference_day)
        .select(*MODEL_KEY_COLS, "scored_day", "predictions", *shift_cols)
    )


def estimate_weekly_reach(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Estimate distinct scored and flagged customers per week, plus an overall row with a null ``week_start``.

    The overall row merges the weekly HyperLogLog sketches, so the log is read once and no IDs are shuffled.
    """
    customer_hash = xxhash64(CUSTOMER_ID_COL)
    sketch_inputs = {
        "scored_customers": customer_hash,
        "flagged_customers": when(col(SCORE_COL) >= threshold, customer_hash),
    }
    weekly_sketches = (
        filter_valid_predictions(predictions)
        .groupBy(week_of("scored_at").alias("week_start"))
        .agg(
            count("*").alias("predictions"),
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    overall_sketches = weekly_sketches.agg(
        coalesce(F.sum("predictions"), lit(0)).alias("predictions"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return union_by_name([weekly_sketches, overall_sketches]).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )
