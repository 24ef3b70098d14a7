"""Retention outreach lists and business impact metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from churnwell.config import DECISION_THRESHOLD, OFFER_COST
from churnwell.functions.numbers import finite_or_null
from churnwell.functions.scores import business_metrics
from churnwell.functions.times import month_of
from churnwell.operators.groups import max_row_per_key, filter_unique_keys
from churnwell.operators.labels import filter_valid_predictions, with_labels
from churnwell.operators.ordering import with_row_number
from churnwell.operators.skew import find_hot_keys
from churnwell.schemas import CUSTOMER_ID_COL, LABEL_COL, REVENUE_COL, SCORE_COL


def get_latest_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid score per customer and ``by`` group, breaking ties by highest score."""
    scores = filter_valid_predictions(predictions).select(
        CUSTOMER_ID_COL, *by, SCORE_COL, "scored_at"
    )
    return max_row_per_key(scores, [CUSTOMER_ID_COL, *by], ["scored_at", SCORE_COL])


def build_outreach_list(
    predictions: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    offer_cost: float = OFFER_COST,
) -> DataFrame:
    """Return customers whose latest score meets ``threshold``, ranked by churn risk, with cumulative offer spend."""
    flagged_df = get_latest_scores(predictions).filter(col(SCORE_COL) >= threshold)
    ranked_df = with_row_number(
        flagged_df, "outreach_rank", [desc(SCORE_COL), CUSTOMER_ID_COL]
    )
    return ranked_df.withColumn(
        "cumulative_spend", col("outreach_rank") * float(offer_cost)
    )


def compute_monthly_impact(
    predictions: DataFrame,
    labels: DataFrame,
    customers: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    offer_cost: float = OFFER_COST,
) -> DataFrame:
    """Compute monthly retention metrics and the revenue of captured and missed churners.

    Each customer is counted once per month, using their latest score in that month.
    """
    monthly_scores = get_latest_scores(
        predictions.withColumn("month_start", month_of("scored_at")), ["month_start"]
    )
    labeled_scores = with_labels(
        monthly_scores, labels, hot=find_hot_keys(CUSTOMER_ID_COL, labels)
    ).filter(col(LABEL_COL).isNotNull())
    revenue = filter_unique_keys(
        customers.select(CUSTOMER_ID_COL, REVENUE_COL), CUSTOMER_ID_COL
    )

    def sum_revenue(condition: Column) -> Column:
        return coalesce(
            F.sum(when(condition, finite_or_null(col(REVENUE_COL)))), lit(0.0)
        )

    is_flagged = col(SCORE_COL) >= threshold
    has_churned = col(LABEL_COL) == 1
    is_captured = is_flagged & has_churned
    is_missed = ~is_flagged & has_churned
    metrics = {
        "customers": count("*"),
        **business_metrics(
            count_if(is_captured),
            count_if(is_flagged & ~has_churned),
            count_if(is_missed),
            offer_cost,
        ),
        "captured_revenue": sum_revenue(is_captured),
        "missed_revenue": sum_revenue(is_missed),
    }
    return (
        labeled_scores.join(revenue, CUSTOMER_ID_COL, "left")
        .groupBy("month_start")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
