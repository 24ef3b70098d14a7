"""Deterministically shuffle rows into evenly sized shards using only DataFrame functions.

A keyed Feistel network permutes the global row numbers. The mapping between a row number and its shard and slot is
computed arithmetically in either direction, without sorting by a random key or storing a permutation table. The
construction is from Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from churnwell.errors import ConfigurationError
from churnwell.llm.frames import row_hash, unique_column_name
from churnwell.llm.numbering import number_rows
from churnwell.sources.tables import publish

SEED = 42


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of the integers in ``[0, size)``.

    The Feistel domain is ``size`` rounded up to a perfect square. Out-of-range values are re-encrypted until they are
    in range (cycle walking). The walk is bounded by the number of out-of-range values, so it always terminates.
    """

    size: int
    seed: int = SEED
    steps: int = 8

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, self._encrypt)

    def inverse(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""
        return self._walk(position, self._decrypt)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, index: Column, cipher: Callable[[Column], Column]) -> Column:
        def cycle_walk(value: Column) -> Column:
            iterations = array_repeat(
                lit(True),
                when(value < self.size, 0).otherwise(self._side**2 - self.size),
            )
            return aggregate(
                iterations,
                value,
                lambda acc, _: when(acc < self.size, acc).otherwise(cipher(acc)),
            )

        return transform(array(cipher(index.cast("long"))), cycle_walk)[0]

    def _encrypt(self, index: Column) -> Column:
        def apply_round(value: Column, round_key: Column) -> Column:
            left = _integer_divide(value, self._side)
            right = value % self._side
            return right * self._side + pmod(
                left + self._scramble(right, round_key), self._side
            )

        return aggregate(sequence(lit(1), lit(self.steps)), index, apply_round)

    def _decrypt(self, index: Column) -> Column:
        def invert_round(value: Column, round_key: Column) -> Column:
            left = _integer_divide(value, self._side)
            right = value % self._side
            return (
                pmod(right - self._scramble(left, round_key), self._side) * self._side
                + left
            )

        return aggregate(sequence(lit(self.steps), lit(1)), index, invert_round)

    def _scramble(self, half_block: Column, round_key: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_key, half_block), self._side
        )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, a consecutive zero-based index within each shard.

    Shard sizes differ by at most one row. Rows are numbered by ``key_cols`` (nulls first), with a hash of the whole row
    as a tiebreaker, so the result depends on the data and the seed but not on input order or partitioning.
    Duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ConfigurationError("n_shards must be at least 1")
    position_col = unique_column_name(df, "position")
    numbered_df, row_count = number_rows(df, [*key_cols, row_hash(df)], position_col)
    position = col(position_col)
    return (
        numbered_df.withColumn(
            position_col, Permutation(row_count, seed).forward(position)
        )
        .withColumns(
            {
                "shard": (position % n_shards).cast("int"),
                "slot": _integer_divide(position, n_shards),
            }
        )
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Publish the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot.

    Large shards are written by multiple tasks.
    """
    return publish(
        sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        ),
        path,
        ["shard"],
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
