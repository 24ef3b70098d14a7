"""Helpers for deduplicating by key and for joining, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    Uses an aggregation, so each task shuffles one row per key regardless of how many it reads.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return max_rows_df.select(*keys, "_row.*").select(*df.columns)


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    non_key_aggs = [any_value(name).alias(name) for name in df.columns if name != key]
    counts_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("_rows"), *non_key_aggs)
    )
    return counts_df.filter(col("_rows") == 1).select(*df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` merged with ``source_df``, replacing rows with matching keys and inserting new ones."""
    return null_safe_join(
        target_df, source_df.select(*keys), keys, "left_anti"
    ).unionByName(source_df)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics, and keep one copy of each key."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregates(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates into one row per group. Inputs must have one row per group and disjoint value columns."""
    union_df = union_by_name(dfs)
    value_cols = [name for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(
        *(any_value(name, True).alias(name) for name in value_cols)
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    var_name: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and ``value_exprs`` entry, so a single aggregation can cover all entries."""
    wide_df = df.select(
        *id_cols,
        *(expr.alias(f"_{index}") for index, expr in enumerate(value_exprs.values())),
    )
    value_cols = [
        col(f"_{index}").alias(name) for index, name in enumerate(value_exprs)
    ]
    return wide_df.unpivot(list(id_cols), value_cols, var_name, value)
