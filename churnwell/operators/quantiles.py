"""Exact and approximate evenly spaced quantiles of a ``value`` column per group.

Both variants ignore nulls and return ``by``, ``value_count`` and ``quantiles``: an array of ``parts + 1`` numbers
from the minimum to the maximum. Groups with only null values are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
)

from churnwell.operators.ordering import with_running_aggregates

SKETCH_ACCURACY = 10_000


def exact_quantiles(values: DataFrame, by: Sequence[str], parts: int) -> DataFrame:
    """Compute linearly interpolated quantiles, with quantile ``k`` at position ``k * (count - 1) / parts``.

    Spark's ``percentile`` collects a group's distinct values in a single task. This function ranks them in
    parallel and collects only the two values adjacent to each position.
    """
    return quantiles_from_counts(
        values.filter(col("value").isNotNull()).groupBy(*by, "value").count(), by, parts
    )


def quantiles_from_counts(
    value_counts: DataFrame, by: Sequence[str], parts: int
) -> DataFrame:
    """Compute ``exact_quantiles`` from each group's distinct, non-null values and their ``count``."""
    # A value spans ranks (count_so_far - count) to (count_so_far - 1). It is needed for interpolation if the
    # last quantile position below count_so_far is greater than the value's first rank minus one.
    last_rank = greatest(col("count_overall") - 1, lit(1))
    is_neighbour = (col("count_so_far") * parts - 1) % last_rank < (
        col("count") + 1
    ) * parts
    neighbours = with_running_aggregates(
        value_counts, {"count": F.sum}, ["value"], by, where=is_neighbour
    )
    neighbours_by_group = neighbours.groupBy(*by).agg(
        F.max("count_overall").alias("value_count"),
        collect_list(struct("count_so_far", "value")).alias("_neighbours"),
    )

    def get_value_at_rank(rank: Column) -> Column:
        return array_min(
            F.filter("_neighbours", lambda entry: entry["count_so_far"] > rank)
        )["value"]

    def interpolate_quantile(k: Column) -> Column:
        scaled_position = k * (col("value_count") - 1)
        rank = call_function("div", scaled_position, lit(parts))
        remainder = scaled_position % parts
        lower = get_value_at_rank(rank)
        return when(remainder == 0, lower).otherwise(
            lower + (get_value_at_rank(rank + 1) - lower) * (remainder / parts)
        )

    quantiles = transform(sequence(lit(0), lit(parts)), interpolate_quantile)
    return neighbours_by_group.select(*by, "value_count", quantiles.alias("quantiles"))


def approximate_quantiles(
    values: DataFrame, by: Sequence[str], parts: int, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate quantiles in a single pass using a mergeable sketch.

    The maximum rank error is about ``count / accuracy``. The count, minimum and maximum are exact.
    """
    inner_quantiles = percentile_approx(
        "value", [k / parts for k in range(1, parts)], accuracy
    )
    return (
        values.filter(col("value").isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            concat(array(F.min("value")), inner_quantiles, array(F.max("value"))).alias(
                "quantiles"
            ),
        )
    )
