"""Elias-Fano encoding of a non-decreasing sequence, with random access through ``select``.

For n values up to u, the low ``log2(u / n)`` bits of each are stored verbatim. Value i also sets bit
``high part + i`` of a bit vector, so its high part is the position of the i-th set bit minus i. This takes about
``2 + log2(u / n)`` bits per value. A 32-bit cumulative popcount per 512-bit block speeds up finding the i-th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_WORDS = 8
# Header fields: value count, low bits per value, and block count of the high bit vector.
_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**32 unsigned 64-bit ``values``."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        max_value = int(values[-1]) if count else 0
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)

        low_bits = np.zeros(_low_word_count(count, width) * 64, np.uint8)
        for bit in range(width):
            low_bits[bit : count * width : width] = values >> bit & 1
        high_bits = np.zeros(
            (((max_value >> width) + count) // (64 * _BLOCK_WORDS) + 1)
            * 64
            * _BLOCK_WORDS,
            np.uint8,
        )
        high_bits[(values >> width).astype(np.int64) + np.arange(count)] = 1

        low, high = (
            np.packbits(bits, bitorder="little").view("<u8")
            for bits in (low_bits, high_bits)
        )
        high = high.reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(high).sum(axis=1)
        return cls(
            count, width, low, high, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    @classmethod
    def read(cls, source: BinaryIO) -> EliasFano:
        """Deserialize a sequence written by ``to_bytes`` without reading past its end."""
        count, width, n_blocks = _HEADER.unpack(source.read(_HEADER.size))
        low = np.frombuffer(source.read(8 * _low_word_count(count, width)), "<u8")
        high = np.frombuffer(source.read(8 * n_blocks * _BLOCK_WORDS), "<u8").reshape(
            n_blocks, _BLOCK_WORDS
        )
        return cls(
            count, width, low, high, np.frombuffer(source.read(4 * n_blocks), "<u4")
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        word, bit = np.divmod(ranks * self.low_width, 64)
        bit = bit.astype(np.uint64)
        low = (
            self.low[word] >> bit | self.low[word + 1] << (63 - bit) << 1
        ) & np.uint64(2**self.low_width - 1)
        return (self._set_bits(ranks) - ranks).astype(np.uint64) << self.low_width | low

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks: find the block, then the word, then binary search the word."""
        block = self.ones_before.searchsorted(ranks, "right") - 1
        skip = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(self.high[block]).astype(np.int64)
        is_preceding = popcounts.cumsum(axis=1) <= skip[:, None]
        word = is_preceding.sum(axis=1)
        skip = skip - (popcounts * is_preceding).sum(axis=1)

        bits = self.high[block, word]
        position = (block * _BLOCK_WORDS + word) * 64
        for half in (32, 16, 8, 4, 2, 1):
            n_lower = np.bitwise_count(bits & np.uint64(2**half - 1))
            in_upper = skip >= n_lower
            bits = np.where(in_upper, bits >> half, bits)
            skip = skip - in_upper * n_lower
            position = position + in_upper * half
        return position


def _low_word_count(count: int, width: int) -> int:
    """Return the word count for the low bits, padded so any value can be read from two adjacent words."""
    return count * width // 64 + 2
