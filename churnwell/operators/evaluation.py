"""Evaluation metrics for churn scores against observed labels.

The input has a ``churn_probability`` and a ``churned`` label of 0 or 1. Every operator first aggregates it to
counts per score or per bin, so tied and duplicate scores add no cost after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

from churnwell.config import DECISION_THRESHOLD, OFFER_COST
from churnwell.functions.scores import (
    business_metrics,
    classification_metrics,
    predicted_class,
)
from churnwell.operators.groups import null_safe_join
from churnwell.operators.ordering import (
    RANGE_BUCKET_COL,
    with_range_bucket,
    with_running_aggregates,
)
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import LABEL_COL, SCORE_COL
from churnwell.session import materialize, get_shuffle_partitions

CONFUSION_CELLS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)

AUC_TOLERANCE = 0.005
BINS_PER_LOG_ODDS = 256


def confusion_counts(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    predicted_churn = col(SCORE_COL) >= threshold
    churned = col(LABEL_COL) == 1
    conditions = (
        predicted_churn & churned,
        predicted_churn & ~churned,
        ~predicted_churn & churned,
        ~predicted_churn & ~churned,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions)
    ]


def accuracy(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return an aggregate expression for accuracy over rows that have both a label and a probability."""
    return avg(
        (predicted_class(col(SCORE_COL), threshold) == col(LABEL_COL)).cast("int")
    )


def build_scorecard(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    offer_cost: float = OFFER_COST,
    extra_count_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``labelled_rows``, classification metrics, exact ROC AUC and retention metrics per group.

    ``extra_count_cols`` lists boolean columns whose true values are counted in the same pass.
    """
    counts_df = scored_df.groupBy(*by, SCORE_COL).agg(
        *_class_counts(), *(count_if(name).alias(name) for name in extra_count_cols)
    )
    predicted_churn = (col(SCORE_COL) >= threshold).cast("int")
    classified_df = counts_df.withColumns(
        {
            "_tp": col("positives") * predicted_churn,
            "_fp": col("negatives") * predicted_churn,
        }
    )
    totals_df = _area_under_curve(classified_df, by, ["_tp", "_fp", *extra_count_cols])

    tp, fp = col("_tp"), col("_fp")
    fn = col("positives") - tp
    tn = col("negatives") - fp
    metrics = {
        "labelled_rows": col("positives") + col("negatives"),
        **classification_metrics(tp, fp, fn, tn),
        "roc_auc": col("roc_auc"),
        **business_metrics(tp, fp, fn, offer_cost),
    }
    return totals_df.select(
        *by,
        *(metric.alias(name) for name, metric in metrics.items()),
        *extra_count_cols,
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC per group: the fraction of positive-negative pairs where the positive scores higher.

    Ties count as half, and the AUC is null if only one class is present. The pairs are never materialized.
    """
    return _area_under_curve(
        scored_df.groupBy(*by, SCORE_COL).agg(*_class_counts()), by
    )


def approximate_roc_auc(
    scored_df: DataFrame, by: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance`` using a histogram of up to about 20,000 bins per group.

    Only pairs in the same bin can be misranked, which bounds the error. Falls back to the exact computation
    for the rare group whose scores are too tightly clustered to meet the tolerance.
    """
    score = col(SCORE_COL)
    log_odds = log((score + 1e-16) / (1 - score + 1e-16))
    histogram_df = scored_df.groupBy(
        *by, floor(log_odds * BINS_PER_LOG_ODDS).alias("_bin")
    ).agg(*_class_counts(), (F.min(score) < F.max(score)).cast("int").alias("_mixed"))
    error_bounds_df = histogram_df.withColumns(
        {"_wins": _pair_count() / 2, "_doubt": _pair_count() / 2 * col("_mixed")}
    )
    estimates_df = materialize(_merge_blocks(error_bounds_df, by, "_bin", ["_doubt"]))

    within_tolerance = col("_doubt") <= _pair_count() * tolerance
    approx_df = _with_auc(estimates_df.filter(within_tolerance)).drop("_doubt")
    fallback_groups_df = estimates_df.filter(~within_tolerance).select(*by)
    if fallback_groups_df.isEmpty():
        return approx_df
    return approx_df.unionByName(
        roc_auc(
            null_safe_join(
                scored_df, broadcast_if_small(fallback_groups_df), by, "left_semi"
            ),
            by,
        )
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision curve points per group, using each distinct score as a threshold."""
    counts_df = scored_df.groupBy(*by, SCORE_COL).agg(*_class_counts())
    running_df = with_running_aggregates(
        counts_df, {"positives": F.sum, "negatives": F.sum}, [desc(SCORE_COL)], by
    )
    tp = col("positives_so_far")
    fp = col("negatives_so_far")
    return running_df.select(
        *by,
        col(SCORE_COL).alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "positives_overall").alias("true_positive_rate"),
        try_divide(fp, "negatives_overall").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def sweep_thresholds(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold_percents: Sequence[int] = range(5, 100, 5),
    offer_cost: float = OFFER_COST,
) -> DataFrame:
    """Compute retention metrics per group at each threshold, given as a percentage.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded per threshold.
    """
    max_threshold_met = coalesce(
        *(
            when(col(SCORE_COL) >= percent / 100, percent)
            for percent in sorted(threshold_percents, reverse=True)
        )
    )
    counts_df = scored_df.groupBy(
        *by, coalesce(max_threshold_met, lit(-1)).alias("_reached")
    ).agg(*_class_counts())
    predicted_churn = (col("_reached") >= col("threshold_percent")).cast("int")
    tp = F.sum(col("positives") * predicted_churn)
    fp = F.sum(col("negatives") * predicted_churn)
    metrics = business_metrics(tp, fp, F.sum("positives") - tp, offer_cost)
    return (
        counts_df.withColumn(
            "threshold_percent", explode(lit(list(threshold_percents)))
        )
        .groupBy(*by, "threshold_percent")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def compute_calibration(
    scored_df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed churn rate and Brier score per group and score bin.

    Class-balanced models overestimate churn risk. ROC AUC does not reveal this, but budgets must account for it.
    """
    score = col(SCORE_COL)
    churned = col(LABEL_COL)
    return scored_df.groupBy(
        *by,
        least(floor(score * num_bins) + 1, lit(num_bins)).cast("int").alias("bin_no"),
    ).agg(
        count("*").alias("labelled_rows"),
        avg(score).alias("mean_score"),
        avg(churned).alias("churn_rate"),
        avg((score - churned) * (score - churned)).alias("brier_score"),
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL_COL) == 1).alias("positives"),
        count_if(col(LABEL_COL) == 0).alias("negatives"),
    ]


def _pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def _area_under_curve(
    counts_df: DataFrame, by: Sequence[str], extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC by merging per-score counts within each range bucket, then across buckets."""
    bucketed_df = with_range_bucket(counts_df, [SCORE_COL], by).repartitionById(
        get_shuffle_partitions(counts_df.sparkSession), RANGE_BUCKET_COL
    )
    bucket_totals_df = _merge_blocks(
        bucketed_df.withColumn("_wins", _pair_count() / 2),
        [RANGE_BUCKET_COL, *by],
        SCORE_COL,
        extra_sum_cols,
    )
    return _with_auc(
        _merge_blocks(bucket_totals_df, by, RANGE_BUCKET_COL, extra_sum_cols)
    )


def _merge_blocks(
    blocks_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    extra_sum_cols: Sequence[str],
) -> DataFrame:
    """Merge score blocks in ascending order, counting each positive as concordant with all lower-block negatives."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = coalesce(
        F.sum("negatives").over(preceding_window), lit(0)
    ).cast("double")
    concordant_df = blocks_df.withColumn(
        "_wins", col("_wins") + col("positives") * preceding_negatives
    )
    sum_cols = ("positives", "negatives", "_wins", *extra_sum_cols)
    return concordant_df.groupBy(*by).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols)
    )


def _with_auc(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("roc_auc", try_divide("_wins", _pair_count())).drop(
        "_wins"
    )
