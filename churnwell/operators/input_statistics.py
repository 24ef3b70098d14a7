"""Per-group statistics for fitting imputation, scaling and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, sqrt, struct, when

from churnwell.functions.numbers import finite_or_null
from churnwell.operators.groups import null_safe_join, melt
from churnwell.operators.ordering import with_running_aggregates
from churnwell.operators.quantiles import quantiles_from_counts
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from churnwell.session import materialize


def unpivot_numeric_features(
    df: DataFrame, by: Sequence[str] = (), feature_cols: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Unpivot numeric features into ``feature`` and ``value`` columns, replacing non-finite values with null."""
    unpivoted_df = melt(
        df, by, {name: col(name).cast("double") for name in feature_cols}
    )
    return unpivoted_df.withColumn("value", finite_or_null(col("value")))


def compute_numeric_statistics(
    df: DataFrame, by: Sequence[str] = (), feature_cols: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Compute the exact median, and the mean and scale after median imputation, per group and feature.

    The scale is the population standard deviation, or 1 for a constant feature. The input is scanned once to
    build value counts. Moments are centered on the median, so imputed values contribute zero. The median is
    within one standard deviation of the mean, which avoids catastrophic cancellation.
    """
    keys = [*by, "feature"]
    row_count = col("count")
    is_missing = col("value").isNull()
    counts_df = materialize(
        unpivot_numeric_features(df, by, feature_cols).groupBy(*keys, "value").count()
    )
    quantiles_df = quantiles_from_counts(counts_df.filter(~is_missing), keys, parts=2)
    medians_df = quantiles_df.select(*keys, col("quantiles")[1].alias("median_value"))
    # Without grouping columns there is only one row per feature, so broadcasting is always safe.
    medians_df = (
        broadcast_if_small(materialize(medians_df)) if by else broadcast(medians_df)
    )

    offset = col("value") - col("median_value")
    mean_offset = F.sum(row_count * offset) / F.sum(row_count)
    variance = (
        F.sum(row_count * offset * offset) / F.sum(row_count)
        - mean_offset * mean_offset
    )
    return (
        null_safe_join(counts_df, medians_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(when(is_missing, 0).otherwise(row_count)).alias("present_count"),
            F.sum(when(is_missing, row_count).otherwise(0)).alias("missing_count"),
            F.max("median_value").alias("median_value"),
            (F.max("median_value") + mean_offset).alias("mean_value"),
            when(variance == 0, 1.0).otherwise(sqrt(variance)).alias("scale_value"),
        )
    )


def build_category_vocabulary(
    df: DataFrame,
    by: Sequence[str] = (),
    feature_cols: Sequence[str] = CATEGORICAL_INPUTS,
) -> DataFrame:
    """Compute each category's one-hot index, frequency and mode flag, per group and feature.

    Missing values are imputed with the mode. Ties are broken by ascending category value.
    """
    keys = [*by, "feature"]
    has_category = col("category").isNotNull()
    counts_df = (
        melt(
            df,
            by,
            {name: col(name).cast("string") for name in feature_cols},
            value="category",
        )
        .groupBy(*keys, "category")
        .agg(count("*").alias("observed_rows"))
        .withColumns(
            {
                "_indicators": has_category.cast("long"),
                "_gaps": when(has_category, 0).otherwise(col("observed_rows")),
                "_mode": when(
                    has_category,
                    struct((-col("observed_rows")).alias("rarity"), "category"),
                ),
            }
        )
    )
    ranked_df = with_running_aggregates(
        counts_df,
        {"_indicators": F.sum, "_gaps": F.sum, "_mode": F.min},
        ["category"],
        keys,
    )
    is_mode = col("category") == col("_mode_overall.category")
    return ranked_df.filter(has_category).select(
        *keys,
        "category",
        col("_indicators_so_far").cast("int").alias("indicator_no"),
        "observed_rows",
        (col("observed_rows") + when(is_mode, col("_gaps_overall")).otherwise(0)).alias(
            "imputed_rows"
        ),
        is_mode.alias("is_mode"),
    )
