"""Multi-pattern byte string search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

The text is split into lanes with one cursor each, so NumPy can advance thousands of cursors in one vectorized step.
Patterns generated from the same template hash to the same bucket, so oversized buckets are sorted for binary search.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

from churnwell.llm.hashing import block_hashes, sliding_uint64
from churnwell.llm.suffix_array import common_prefix_length

# The shortest pattern limits every shift, so each length class gets its own tables. These are the lower bounds.
_LENGTH_CLASSES = (1, 6, 12, 24, 48)
_MAX_PREFIX_LENGTH = 64
_LANE_BYTES = 1_024
_MAX_SCAN_BUCKET_SIZE = 16


class PatternSet:
    """A searchable set of non-empty patterns, given as slices of one byte string."""

    def __init__(self, source: bytes, starts: np.ndarray, stops: np.ndarray) -> None:
        self.source = source
        self.starts = starts
        self.stops = stops
        blocks = sliding_uint64(source)
        lengths = stops - starts
        classes = np.digitize(lengths, _LENGTH_CLASSES)
        self.tables = [
            _SearchTables(
                blocks,
                np.flatnonzero(classes == class_id),
                starts,
                int(lengths[classes == class_id].min()),
            )
            for class_id in np.unique(classes)
        ]
        self.longest_crowded = 0
        for tables in self.tables:
            for bucket in tables.crowded_buckets():
                bucket[:] = sorted(bucket.tolist(), key=self._spelling)
                self.longest_crowded = max(
                    self.longest_crowded, int(lengths[bucket].max())
                )

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield (position, pattern index) for every match, including overlapping matches, in no particular order."""
        blocks = sliding_uint64(text)
        for tables in self.tables:
            for positions in tables.stops(blocks):
                for position, bucket in tables.buckets(blocks, positions):
                    is_oversized = len(bucket) > _MAX_SCAN_BUCKET_SIZE
                    for pattern_id in (
                        self._narrowed(bucket, text, position)
                        if is_oversized
                        else bucket.tolist()
                    ):
                        if text.startswith(self._spelling(pattern_id), position):
                            yield position, pattern_id

    def _narrowed(
        self, bucket: np.ndarray, text: bytes, position: int
    ) -> Iterator[int]:
        """Binary-search a sorted bucket for a small superset of the patterns that match at ``position``.

        Any pattern that is a prefix of the remaining text is also a prefix of the last pattern sorting at or before it.
        """
        lookahead = text[position : position + self.longest_crowded]
        stop = len(bucket)
        while (
            stop := bisect_right(bucket, lookahead, 0, stop, key=self._spelling) - 1
        ) >= 0:
            yield int(bucket[stop])
            lookahead = lookahead[
                : common_prefix_length(lookahead, self._spelling(bucket[stop]))
            ]

    def _spelling(self, pattern_id: int) -> bytes:
        return self.source[self.starts[pattern_id] : self.stops[pattern_id]]


class _SearchTables:
    """Shift table and hash buckets for a group of patterns, built from their prefixes of ``head`` bytes."""

    def __init__(
        self,
        blocks: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        min_length: int,
    ) -> None:
        self.head = min(min_length, _MAX_PREFIX_LENGTH)
        self.block = min(8, self.head // 2 + 1)
        self.last_block = self.head - self.block
        self.bits = int(
            np.clip((4 * len(pattern_ids) * self.head).bit_length(), 12, 25)
        )
        starts = starts[pattern_ids]

        # A safe shift aligns the block at the end of the window with its rightmost occurrence in any pattern prefix.
        self.shifts = np.full(2**self.bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(blocks[starts + offset])] = self.last_block - offset

        keys = self._keys(blocks, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order].astype(np.int32)

    def stops(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each scan step, the candidate positions that the shift table cannot rule out."""
        n_positions = len(blocks) - self.head + 1
        cursors = np.arange(0, n_positions, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, n_positions)
        while len(cursors):
            shifts = self.shifts[self._slots(blocks[cursors + self.last_block])]
            yield cursors[shifts == 0]
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]

    def buckets(
        self, blocks: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the candidate patterns per position: those whose first and last block hashes match the window's."""
        keys = self._keys(blocks, positions)
        starts = self.keys.searchsorted(keys, "left")
        stops = self.keys.searchsorted(keys, "right")
        non_empty = starts < stops
        for position, start, stop in zip(
            positions[non_empty].tolist(), starts[non_empty], stops[non_empty]
        ):
            yield position, self.patterns[start:stop]

    def crowded_buckets(self) -> Iterator[np.ndarray]:
        """Return the buckets that are too large for a linear scan, as views that can be sorted in place."""
        _, starts, sizes = np.unique(self.keys, return_index=True, return_counts=True)
        is_oversized = sizes > _MAX_SCAN_BUCKET_SIZE
        return (
            self.patterns[start : start + size]
            for start, size in zip(starts[is_oversized], sizes[is_oversized])
        )

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (block_hashes(blocks, self.block) >> (64 - self.bits)).view(np.int64)

    def _keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys from the hash of each prefix's last block (its bucket), then the hash of its first."""
        return self._slots(blocks[starts + self.last_block]) << self.bits | self._slots(
            blocks[starts]
        )
