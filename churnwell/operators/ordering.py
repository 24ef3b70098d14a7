"""Running aggregates and row numbers over groups of any size.

A window processes each group in a single task, which fails for large groups such as all scores of a model or
one of two classes. These operators range-partition the rows into buckets of roughly equal size. Each bucket is
processed independently, seeded with the aggregate of the preceding buckets, so the only group-wide window runs
over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    exists,
    first,
    lit,
    spark_partition_id,
)

from churnwell.operators.groups import union_by_name
from churnwell.session import materialize

RANGE_BUCKET_COL = "_slice"
_CARRY_IN_COL = "_opening"
_GLOBAL_GROUP_COL = "_one_group"

Aggregates = Mapping[str, Callable[[str], Column]]
Ordering = Sequence[Column | str]


def with_range_bucket(
    df: DataFrame, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add a range bucket id that increases with ``by`` and ``order_by``.

    Tied rows share a bucket, so the sort key should be unique. Bucket boundaries are sampled and can change
    between evaluations; materialize the result before reusing it.
    """
    return df.repartitionByRange(*by, *order_by).withColumn(
        RANGE_BUCKET_COL, spark_partition_id()
    )


def with_running_aggregates(
    df: DataFrame,
    aggregates: Aggregates,
    order_by: Ordering,
    by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Add ``<column>_so_far``, aggregated through the current row, and ``<column>_overall``, over the whole group.

    ``aggregates`` maps each column to a function that can merge partial results: ``F.sum``, ``F.min`` or ``F.max``.
    ``where`` filters rows by position. If it matches any row in a bucket, it must also match that bucket's
    summary row, because non-matching buckets are pruned before the second shuffle and sort.
    """
    # Add a constant grouping column to avoid Spark's unpartitioned window warning on the bucket summaries.
    bucketed_df = materialize(
        with_range_bucket(df, order_by, by).withColumn(_GLOBAL_GROUP_COL, lit(True))
    )
    by = by or [_GLOBAL_GROUP_COL]
    if bucketed_df.rdd.getNumPartitions() > 1:
        running_df = _aggregate_across_buckets(
            bucketed_df, aggregates, order_by, by, where
        )
    else:
        running_df = _aggregate_single_window(bucketed_df, aggregates, order_by, by)
    agg_cols = [
        f"{name}_{suffix}" for suffix in ("so_far", "overall") for name in aggregates
    ]
    return (running_df if where is None else running_df.filter(where)).select(
        *df.columns, *agg_cols
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``bigint`` row number within each group."""
    return _with_running_count(df, order_by, by).select(
        *df.columns, col("_rows_so_far").alias(output_col)
    )


def filter_by_row_number(
    df: DataFrame,
    row_numbers: Column,
    output_col: str,
    order_by: Ordering,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows as in ``with_row_number`` and keep those in the ``row_numbers`` array, which may vary by group."""
    running_count = col("_rows_so_far")
    is_requested = exists(
        row_numbers,
        lambda row_number: row_number.between(
            running_count - col("_rows") + 1, running_count
        ),
    )
    return _with_running_count(df, order_by, by, is_requested).select(
        *df.columns, running_count.alias(output_col)
    )


def _with_running_count(
    df: DataFrame, order_by: Ordering, by: Sequence[str], where: Column | None = None
) -> DataFrame:
    return with_running_aggregates(
        df.withColumn("_rows", lit(1).cast("long")),
        {"_rows": F.sum},
        order_by,
        by,
        where,
    )


def _aggregate_single_window(
    df: DataFrame, aggregates: Aggregates, order_by: Ordering, by: Sequence[str]
) -> DataFrame:
    """Aggregate with a standard window. Only for small inputs: a single bucket, or one row per bucket."""
    window = Window.partitionBy(*by).orderBy(*order_by)
    frame_ends = {
        "before": -1,
        "so_far": Window.currentRow,
        "overall": Window.unboundedFollowing,
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": agg_func(name).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for suffix, frame_end in frame_ends.items()
            for name, agg_func in aggregates.items()
        }
    )


def _aggregate_across_buckets(
    bucketed_df: DataFrame,
    aggregates: Aggregates,
    order_by: Ordering,
    by: Sequence[str],
    where: Column | None,
) -> DataFrame:
    """Compute running aggregates per bucket and group, prepending a carry-in row that summarizes earlier buckets."""
    num_partitions = bucketed_df.rdd.getNumPartitions()
    summaries_df = bucketed_df.groupBy(RANGE_BUCKET_COL, *by).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
    summaries_df = _aggregate_single_window(
        summaries_df, aggregates, [RANGE_BUCKET_COL], by
    )
    carry_in_df = summaries_df.select(
        RANGE_BUCKET_COL,
        *by,
        lit(True).alias(_CARRY_IN_COL),
        *(col(f"{name}_before").alias(name) for name in aggregates),
        *(f"{name}_overall" for name in aggregates),
    )
    union_df = union_by_name([bucketed_df, carry_in_df])
    if where is not None:
        # Safe to broadcast: at most one bucket id per partition.
        matching_buckets_df = (
            summaries_df.filter(where)
            .select(col(RANGE_BUCKET_COL).alias("_needed"))
            .distinct()
        )
        union_df = union_df.join(
            broadcast(matching_buckets_df),
            col(RANGE_BUCKET_COL) == col("_needed"),
            "left_semi",
        )

    running_window = (
        Window.partitionBy(RANGE_BUCKET_COL, *by)
        .orderBy(asc_nulls_last(_CARRY_IN_COL), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_df = union_df.repartitionById(num_partitions, RANGE_BUCKET_COL).withColumns(
        {
            **{
                f"{name}_so_far": agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            },
            **{
                f"{name}_overall": first(f"{name}_overall").over(running_window)
                for name in aggregates
            },
        }
    )
    return running_df.filter(col(_CARRY_IN_COL).isNull())
