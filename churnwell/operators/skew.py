"""Helpers for skewed joins: hot key detection, salting and size-based broadcasting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from churnwell.session import get_shuffle_partitions

# Keys with fewer rows are not worth skew handling. A key at this threshold still has about 50 sampled rows.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.005

MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 1_024
MAX_BROADCAST_BYTES = 32 * 2**20

_SALT_COL = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys whose rows must be spread across tasks. Null can be a hot key.

    These only select between equivalent query plans, so a wrong estimate affects performance, not correctness.
    """

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains(self, key: str) -> Column:
        """Return whether a row's key is hot. The result is never null."""
        return xxhash64(key).isin(*self.hashes)


NO_HOT_KEYS = HotKeys()


def find_hot_keys(key: str, *dfs: DataFrame) -> HotKeys:
    """Sample the key column to estimate which keys would fill at least half a shuffle partition."""
    sampled_keys = reduce(DataFrame.union, (df.select(key) for df in dfs)).sample(
        SAMPLE_FRACTION, seed=0
    )
    counts = sampled_keys.select(xxhash64(key).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count"), "hash").take(MAX_HOT_KEYS + 1))
    sample_size = top_counts.pop(None, 0)
    min_count = max(
        HOT_KEY_ROWS * SAMPLE_FRACTION,
        sample_size / get_shuffle_partitions(sampled_keys.sparkSession) / 2,
    )
    return HotKeys(
        tuple(
            key_hash
            for key_hash, row_count in top_counts.items()
            if row_count >= min_count
        )
    )


def salted_left_join(
    df: DataFrame, key: str, *lookup_dfs: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left-join lookup tables with at most one row per key onto ``df``, salting the hot keys.

    Adaptive query execution (AQE) cannot split a skewed join whose other side comes directly from an aggregation,
    as these lookup tables do. The salt is derived from the input partition ID, so it is stable across task retries.
    """
    hot = find_hot_keys(key, df) if hot is None else hot
    if not hot:
        return reduce(
            lambda acc, lookup_df: acc.join(lookup_df, key, "left"), lookup_dfs, df
        )
    num_buckets = when(hot.contains(key), NUM_SALT_BUCKETS).otherwise(1)
    joined_df = df.withColumn(_SALT_COL, spark_partition_id() % num_buckets)
    for lookup_df in lookup_dfs:
        replicated_df = lookup_df.withColumn(
            _SALT_COL, explode(sequence(lit(0), num_buckets - 1))
        )
        joined_df = joined_df.join(replicated_df, [key, _SALT_COL], "left")
    return joined_df.drop(_SALT_COL)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or materialized DataFrame if its measured size is at most ``max_bytes``.

    Larger DataFrames fall back to a shuffle join, where AQE splits skewed partitions.
    """
    return broadcast(df) if measure_size_bytes(df) <= max_bytes else df


def measure_size_bytes(df: DataFrame) -> int:
    """Return the JSON-serialized size of ``df`` in bytes, scanning the data rather than using optimizer estimates."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
