"""Column expressions for churn probabilities, class predictions and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, try_divide, when

from churnwell.config import DECISION_THRESHOLD, OFFER_COST
from churnwell.functions.numbers import per_unit


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. Return false for NaN."""
    return score.between(0.0, 1.0)


def predicted_class(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null if the score is not a valid probability."""
    return when(is_probability(score), (score >= threshold).cast("int"))


def mean_score(score: Column) -> Column:
    """Compute the mean score, ignoring invalid probabilities."""
    return avg(when(is_probability(score), score))


def classification_metrics(
    tp: Column, fp: Column, fn: Column, tn: Column
) -> dict[str, Column]:
    """Compute accuracy, plus churn-class precision, recall and F1 (0 if undefined), from confusion matrix counts."""
    return {
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
        "precision": per_unit(tp, tp + fp),
        "recall": per_unit(tp, tp + fn),
        "f1": per_unit(2 * tp, 2 * tp + fp + fn),
    }


def business_metrics(
    tp: Column, fp: Column, fn: Column, offer_cost: float = OFFER_COST
) -> dict[str, Column]:
    """Compute retention campaign coverage and cost, assuming every flagged customer receives an offer."""
    return {
        "customers_flagged_for_retention": (tp + fp).cast("double"),
        "true_churners_captured": tp.cast("double"),
        "false_positive_outreach": fp.cast("double"),
        "missed_churners": fn.cast("double"),
        "estimated_retention_spend": (tp + fp) * float(offer_cost),
    }
