"""Build one partition of an enhanced suffix array and find its maximal repeats with a stack-based scan.

The scan is the bottom-up traversal of the longest common prefix (LCP) interval tree from Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel used when there is no preceding byte, or the suffixes in an interval have different preceding bytes.
LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A text slice and the end offset of the seed it shares with the other segments in its bucket."""

    text: bytes
    seed_end: int


class Suffix(NamedTuple):
    text: bytes
    segment: int
    start: int
    preceding: int = LEFT_DIVERSE


class LcpInterval(NamedTuple):
    """A maximal range ``[first, stop)`` of suffixes whose longest common prefix is exactly ``depth`` bytes."""

    depth: int
    first: int
    stop: int
    preceding: int


class EnhancedSuffixArray:
    """Sorted suffixes with their preceding bytes, and an LCP array comparing each suffix with the next."""

    def __init__(self, suffixes: Iterable[Suffix]) -> None:
        self.suffixes = sorted(suffixes)
        self.lcp = [
            common_prefix_length(left.text, right.text)
            for left, right in pairwise(self.suffixes)
        ] + [0]

    def intervals(self, min_depth: int) -> Iterator[LcpInterval]:
        """Yield the LCP intervals with a depth of at least ``min_depth``, in post-order."""
        stack = [(0, 0, LEFT_DIVERSE)]
        for first, (suffix, next_lcp) in enumerate(zip(self.suffixes, self.lcp)):
            stop, preceding = first + 1, suffix.preceding
            while stack and next_lcp <= stack[-1][0]:
                depth, first, interval_preceding = stack.pop()
                preceding = (
                    preceding if interval_preceding == preceding else LEFT_DIVERSE
                )
                if depth > next_lcp and depth >= min_depth:
                    yield LcpInterval(depth, first, stop, preceding)
            stack.append((next_lcp, first, preceding))

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, list[Suffix]]]:
        """Yield the length and all occurrences of each repeat that cannot be extended without losing an occurrence.

        Every LCP interval is right-maximal, so only left diversity needs to be checked.
        """
        for interval in self.intervals(min_length):
            if interval.preceding == LEFT_DIVERSE:
                yield interval.depth, self.suffixes[interval.first : interval.stop]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def find_repeats_around_seed(
    segments: Sequence[Segment], seed_length: int, min_length: int
) -> Iterator[tuple[int, list[Suffix]]]:
    """Yield the maximal repeats in ``segments`` that contain the seed.

    Each repeat starts where a group of segments diverges when read backwards from the seed. Only suffixes at those
    offsets are sorted, and each divergence point forms a suffix array partition that shares no repeats with the others.
    """
    reversed_array = EnhancedSuffixArray(
        Suffix(text[:seed_end][::-1], index, seed_end)
        for index, (text, seed_end) in enumerate(segments)
    )
    for interval in reversed_array.intervals(seed_length):
        suffixes = []
        for reversed_suffix in reversed_array.suffixes[interval.first : interval.stop]:
            text, start = (
                segments[reversed_suffix.segment].text,
                reversed_suffix.start - interval.depth,
            )
            if len(text) - start >= min_length:
                suffixes.append(
                    Suffix(
                        text[start:],
                        reversed_suffix.segment,
                        start,
                        text[start - 1] if start else LEFT_DIVERSE,
                    )
                )
        yield from EnhancedSuffixArray(suffixes).maximal_repeats(min_length)
