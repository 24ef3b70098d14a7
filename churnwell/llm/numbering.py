"""Consecutive global row numbers, using only DataFrame functions and a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from churnwell.session import materialize

# monotonically_increasing_id() stores the row's offset within its partition in the low bits, below the partition ID.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers, sorted by ``order_by``, as the new column ``output_col``.

    Returns the numbered DataFrame and its row count. Ties are numbered in arbitrary order and distributed across tasks
    by source partition. The sorted rows are materialized before counting, so the numbering is stable if an executor is
    lost. Only one count per partition is collected to the driver.
    """
    partitioned = df.withColumn(output_col, spark_partition_id()).repartitionByRange(
        *order_by, output_col
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    # Use a single literal; array() would add one expression per partition to the query plan.
    offset = from_json(lit(str(offsets)), "array<long>")[partition_id]
    return (
        indexed.withColumn(output_col, offset + col(output_col) % 2**_ROW_OFFSET_BITS),
        offsets[-1],
    )
