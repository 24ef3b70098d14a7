"""Monitoring signals (feature drift, accuracy drop, prediction shift) and the retraining policy that combines them.

A signal fires when its unrounded value is at or above its threshold. A signal that cannot be computed does not fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    log,
    size,
    transform,
    when,
    zip_with,
)

from churnwell.config import DEFAULT_MONITORING, MonitoringSettings
from churnwell.functions.numbers import array_sum, per_unit

# Lower bound on bin proportions, to avoid log(0) for empty bins.
MIN_BIN_PROPORTION = 1e-6

# Reasons reported in a retraining decision.
TOO_FEW_RECORDS = "minimum scored record threshold not met"
FEATURE_DRIFT = "feature drift detected: "
ACCURACY_DEGRADATION = "accuracy degradation detected"
PREDICTION_SHIFT = "prediction distribution shift detected"


def meets_threshold(value: Column, threshold: float) -> Column:
    """Check whether the value is at or above the threshold. Return false for null."""
    return coalesce(value >= threshold, lit(False))


def clipped_proportion(
    count: Column, total: Column, min_proportion: float = MIN_BIN_PROPORTION
) -> Column:
    """Return a bin's proportion of the sample, clipped below at ``min_proportion`` without renormalising."""
    return greatest(per_unit(count, total), lit(min_proportion))


def bin_proportions(
    counts: Column, min_proportion: float = MIN_BIN_PROPORTION
) -> Column:
    """Convert histogram bin counts to clipped proportions."""
    return transform(
        counts,
        lambda count: clipped_proportion(count, array_sum(counts), min_proportion),
    )


def stability_term(baseline_share: Column, current_share: Column) -> Column:
    """Compute one bin's contribution to the population stability index."""
    return (current_share - baseline_share) * log(current_share / baseline_share)


def population_stability_index(
    baseline_shares: Column, current_shares: Column
) -> Column:
    """Compute the population stability index (PSI) from two samples' proportions over the same bins."""
    return array_sum(zip_with(baseline_shares, current_shares, stability_term))


def prediction_shift(
    reference_mean: Column,
    current_mean: Column,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> list[Column]:
    """Return columns for both mean scores, their absolute difference and the ``shifted`` flag."""
    absolute_shift = F.abs(current_mean - reference_mean)
    return [
        reference_mean.alias("reference_mean"),
        current_mean.alias("current_mean"),
        absolute_shift.alias("absolute_shift"),
        meets_threshold(absolute_shift, settings.prediction_shift_threshold).alias(
            "shifted"
        ),
    ]


def accuracy_drop(
    reference_accuracy: Column,
    current_accuracy: Column,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> list[Column]:
    """Return columns for both accuracies, the drop (negative for an improvement) and the ``degraded`` flag."""
    drop = reference_accuracy - current_accuracy
    return [
        reference_accuracy.alias("reference_accuracy"),
        current_accuracy.alias("current_accuracy"),
        drop.alias("absolute_drop"),
        meets_threshold(drop, settings.accuracy_drop_threshold).alias("degraded"),
    ]


def retraining_decision(
    record_count: Column,
    drifted_features: Column,
    degraded: Column,
    shifted: Column,
    settings: MonitoringSettings = DEFAULT_MONITORING,
) -> list[Column]:
    """Return the decision and its reasons: retrain if any enabled signal fires and the minimum record count is met."""
    triggers = (
        (
            settings.trigger_on_drift,
            size(drifted_features) > 0,
            concat(lit(FEATURE_DRIFT), array_join(drifted_features, ", ")),
        ),
        (settings.trigger_on_accuracy_drop, degraded, lit(ACCURACY_DEGRADATION)),
        (settings.trigger_on_prediction_shift, shifted, lit(PREDICTION_SHIFT)),
    )
    reasons = array_compact(
        array(*(when(fired & enabled, reason) for enabled, fired, reason in triggers))
    )
    has_min_records = record_count >= settings.min_scored_records
    return [
        (has_min_records & (size(reasons) > 0)).alias("should_retrain"),
        when(has_min_records, reasons)
        .otherwise(array(lit(TOO_FEW_RECORDS)))
        .alias("reasons"),
    ]
