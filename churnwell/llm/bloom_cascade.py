"""Exact set membership within a known universe of keys, using a Bloom filter cascade.

The first level holds the set's members. The second holds the first level's false positives from the universe, the
third holds the members that are false positives of the second, and so on until a level has no false positives. A key
is a member if it passes an odd number of levels. See Larisch et al., "CRLite" (2017).

Keys are 16-byte digests. Every level is built by Spark; only its bit array is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, sha2, substring, unhex

from churnwell.llm import frames
from churnwell.llm.hashing import mix

# Every level after the first has a false positive rate of 1 in 2**4.
_LATER_LEVEL_PROBES = 4


def digest(value: Column) -> Column:
    """Hash a string to a 16-byte key (truncated SHA-256)."""
    return unhex(substring(sha2(value, 256), 1, 32))


@dataclass(frozen=True)
class BloomFilter:
    level: int
    probes: int
    n_words: int
    words: np.ndarray | None = None

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, level: int, probes: int
    ) -> BloomFilter:
        """Build a filter with about half its bits set, giving a false positive rate of 1 in ``2**probes``."""
        empty_filter = cls(level, probes, _required_words(n_keys, probes))

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros(empty_filter.n_words, np.int64)
            for batch in batches:
                for word_index, bit_mask in empty_filter._bits(
                    _split_digests(batch["key"])
                ):
                    np.bitwise_or.at(words, word_index, bit_mask)
            yield pa.record_batch(
                {"word": np.flatnonzero(words), "bits": words[words != 0]}
            )

        partial = frames.map_batches(keys, set_bits, "word long, bits long")
        merged = partial.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(empty_filter.n_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return replace(empty_filter, words=words)

    def passes(self, digest_halves: np.ndarray) -> np.ndarray:
        matches = np.ones(len(digest_halves), bool)
        for word_index, bit_mask in self._bits(digest_halves):
            matches &= self.words[word_index] & bit_mask != 0
        return matches

    def sift(self, keys: DataFrame) -> DataFrame:
        """Return the keys that the filter might contain."""
        broadcast_filter = keys.sparkSession.sparkContext.broadcast(self)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.filter(
                    broadcast_filter.value.passes(_split_digests(batch["key"]))
                )
                for batch in batches
            )

        return frames.map_batches(keys, filter_batches, "key binary")

    def _bits(
        self, digest_halves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        state = mix(digest_halves[:, 0] + np.uint64(self.level))
        for _ in range(self.probes):
            state = mix(state + digest_halves[:, 1])
            yield ((state >> 6) % self.n_words).view(np.int64), 1 << (state & 63).view(
                np.int64
            )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Membership tests are exact only for the keys it was built over."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade from two DataFrames, each with a single ``key`` column that may contain duplicates.

        ``universe_size`` affects the cascade's size but not its correctness. The universe is scanned once, and only
        the few of its keys that pass the first level are shuffled.
        """
        included = frames.materialize_and_clean_shuffle(members.distinct())
        excluded = universe
        levels = []
        while n_keys := included.count():
            probes = (
                _LATER_LEVEL_PROBES
                if levels
                else _first_level_probes(n_keys, universe_size)
            )
            bloom = BloomFilter.build(included, n_keys, len(levels), probes)
            false_positives = (
                bloom.sift(excluded)
                if levels
                else bloom.sift(excluded).distinct().subtract(included)
            )
            included, excluded = (
                frames.materialize_and_clean_shuffle(false_positives),
                included,
            )
            levels.append(bloom)
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        digest_halves = _split_digests(keys)
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for bloom in self.levels:
            active_indices = active_indices[bloom.passes(digest_halves[active_indices])]
            is_member[active_indices] = bloom.level % 2 == 0
        return is_member

    @property
    def n_bytes(self) -> int:
        return sum(bloom.words.nbytes for bloom in self.levels)


def estimate_cascade_bytes(n_members: int, universe_size: int) -> int:
    """Estimate a cascade's size in bytes, which is linear in the member count and logarithmic in the universe size.

    The first level yields no more false positives than there are members, and later levels shrink geometrically.
    """
    return 8 * _required_words(
        n_members,
        _first_level_probes(n_members, universe_size) + 2 * _LATER_LEVEL_PROBES,
    )


def _first_level_probes(n_members: int, universe_size: int) -> int:
    return max((universe_size // max(n_members, 1)).bit_length(), _LATER_LEVEL_PROBES)


def _required_words(n_keys: int, probes: int) -> int:
    return math.ceil(n_keys * probes / math.log(2) / 64)


def _split_digests(keys: pa.Array) -> np.ndarray:
    """Split each digest into two unsigned 64-bit integers."""
    if not len(keys):
        return np.empty((0, 2), np.uint64)
    fixed_width = keys.cast(pa.binary(16))
    return np.frombuffer(
        fixed_width.buffers()[1], "<u8", 2 * len(fixed_width), 16 * fixed_width.offset
    ).reshape(-1, 2)
