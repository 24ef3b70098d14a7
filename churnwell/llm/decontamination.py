"""Detect benchmark contamination in documents by running a Wu-Manber search in each task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    unhex,
)
from xxhash import xxh3_128_digest

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.words import WordStream
from churnwell.llm.wu_manber import PatternSet
from churnwell.operators.groups import union_by_name
from churnwell.operators.ordering import with_running_aggregates
from churnwell.operators.skew import broadcast_if_small
from churnwell.session import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BENCHMARK_BYTES = 8 * 2**20

# Fixed per-item overhead, so the size limit also bounds benchmarks with many tiny items.
_ITEM_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    text: str = "text",
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document word is
    a hit if any matching window covers it. Adds ``n_words``, ``hit_words`` (zero-based positions), ``item_ids`` (sorted
    as strings) and ``contaminated`` (true if there are hits and they cover at least ``min_hit_percent`` of the words).

    All input rows and other columns are preserved. A null text has no words and so is never contaminated.

    Items without words match nothing. Rows sharing an item id count as one item; items with a null id produce hits
    but are not listed. The benchmark is broadcast in partitions of about ``max_benchmark_bytes``, with one pass over
    the documents for each. A single partition needs no shuffle. Additional passes materialize only their hits, which
    are joined back to the documents once.
    """
    if window_words < 1 or max_benchmark_bytes < 1:
        raise ConfigurationError(
            "window_words and max_benchmark_bytes must be at least 1"
        )
    first, *remaining = _partition_benchmark(
        benchmark, window_words, max_benchmark_bytes
    )
    result = frames.with_struct_fields(
        docs, _search_windows(_broadcast_windows(first, window_words), text)
    )
    if remaining:
        join_key = frames.unique_column_name(result, "digest")
        hits_col = frames.unique_column_name(result, "more")
        extra_hits = union_by_name(
            [
                _find_matching_texts(docs, _broadcast_windows(part, window_words), text)
                for part in remaining
            ]
        )
        hits_by_digest = frames.materialize_and_clean_shuffle(
            extra_hits.groupBy(col("digest").alias(join_key)).agg(
                collect_list("hits").alias(hits_col)
            )
        )
        merged_columns = {
            field: coalesce(
                sort_array(array_union(field, flatten(col(hits_col)[field]))), field
            )
            for field in ("hit_words", "item_ids")
        }
        result = result.withColumn(join_key, _digest(text)).join(
            broadcast_if_small(hits_by_digest), join_key, "left"
        )
        result = result.withColumns(merged_columns).drop(join_key, hits_col)

    n_hits = F.size("hit_words").cast("long")
    contaminated = (n_hits > 0) & (100 * n_hits >= min_hit_percent * col("n_words"))
    return result.withColumn("contaminated", contaminated)


def _partition_benchmark(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> list[DataFrame]:
    """Split the benchmark into one or more partitions of about ``max_bytes`` (at most twice that plus one window)."""
    items = benchmark.select(
        col("item_id").cast("string"), frames.utf8("text").alias("text")
    )
    size = (
        octet_length("text").cast("long")
        + coalesce(octet_length("item_id"), lit(0))
        + _ITEM_BYTES
    )
    if (items.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        return [items]
    is_oversized = octet_length("text") > max_bytes
    items = items.filter(~is_oversized).union(
        _split_items(items.filter(is_oversized), window_words, max_bytes)
    )
    cumulative = with_running_aggregates(
        items.distinct().withColumn("size", size), {"size": F.sum}, items.columns
    )
    partitioned = materialize(
        cumulative.withColumn(
            "part", floor((col("size_so_far") - col("size")) / max_bytes)
        )
    )
    part_ids = sorted(
        row.part for row in partitioned.select("part").distinct().collect()
    )
    return [
        partitioned.filter(col("part") == part_id).select(*items.columns)
        for part_id in part_ids
    ]


def _split_items(items: DataFrame, window_words: int, max_bytes: int) -> DataFrame:
    """Split items into overlapping chunks that preserve the original set of windows."""

    def split_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for item_id, text in frames.iter_rows(batches, step=1):
            stream = WordStream([text])
            width = min(stream.counts[0], window_words)
            starts = stream.gaps[: stream.counts[0] - width + 1]
            for first, stop in pairwise(
                [*np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)), len(starts)]
            ):
                yield item_id, stream.data[
                    starts[first] : stream.gaps[stop - 1 + width]
                ]

    return frames.map_to_rows(
        items, split_rows, "item_id string, text binary", batch_rows=1
    )


def _broadcast_windows(part: DataFrame, window_words: int) -> Broadcast[_WindowIndex]:
    items = part.toArrow()
    window_index = _WindowIndex(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window_words
    )
    return part.sparkSession.sparkContext.broadcast(window_index)


def _find_matching_texts(
    docs: DataFrame, window_index: Broadcast[_WindowIndex], text: str
) -> DataFrame:
    """Materialize the ``hits`` of each distinct matching text, keyed by ``digest``, then unpersist the broadcast."""
    with_hits = docs.select(frames.utf8(text).alias("text")).withColumn(
        "hits", _search_windows(window_index, "text")
    )
    matches = with_hits.filter(F.size("hits.hit_words") > 0).select(
        _digest("text").alias("digest"), "hits"
    )
    materialized = frames.materialize_and_clean_shuffle(matches.distinct())
    window_index.unpersist()
    return materialized


def _digest(text: str) -> Column:
    return unhex(sha2(frames.utf8(text), 256))


def _search_windows(window_index: Broadcast[_WindowIndex], text: str) -> Column:
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return frames.map_text_chunks(
        lambda texts: window_index.value.search(texts), text, schema
    )


class _WindowIndex:
    """Search index over the distinct windows of benchmark items. Each pattern starts and ends with a space, so it
    matches only whole words."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ) -> None:
        stream = WordStream(texts)
        widths = np.minimum(stream.counts, window_words)
        n_windows = np.where(widths > 0, stream.counts - widths + 1, 0)
        item_idx = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
        start_words = (
            np.arange(len(item_idx))
            + (stream.firsts - (np.cumsum(n_windows) - n_windows))[item_idx]
        )
        starts = stream.gaps[start_words]
        stops = stream.gaps[start_words + widths[item_idx]] + 1

        digests = np.fromiter(
            (
                xxh3_128_digest(stream.data[start:stop])
                for start, stop in zip(starts, stops)
            ),
            "S16",
        )
        _, unique_idx, pattern_ids = np.unique(
            digests, return_index=True, return_inverse=True
        )
        self.patterns = PatternSet(
            stream.data,
            starts[unique_idx].astype(np.int32),
            stops[unique_idx].astype(np.int32),
        )
        self.widths = widths[item_idx[unique_idx]].astype(np.int32)

        self.item_ids = np.array(sorted(set(item_ids) - {None}), object)
        rank_by_id = {item_id: rank for rank, item_id in enumerate(self.item_ids)}
        item_ranks = np.array(
            [rank_by_id.get(item_id, -1) for item_id in item_ids], np.int32
        )[item_idx]
        item_ranks, pattern_ids = (
            item_ranks[item_ranks >= 0],
            pattern_ids[item_ranks >= 0],
        )
        pattern_counts = np.bincount(pattern_ids, minlength=len(unique_idx))
        self.owners = item_ranks[np.argsort(pattern_ids)]
        self.owner_offsets = np.cumulative_sum(
            pattern_counts, dtype=np.int32, include_initial=True
        )

    def search(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """Yield the word count, hit word positions and matching item ids for each text."""
        stream = WordStream(texts)
        match_ends = np.zeros(len(stream.gaps), np.int64)
        patterns_by_text: dict[int, set[int]] = defaultdict(set)
        for matches in batched(self.patterns.find(stream.data), frames.OUTPUT_ROWS):
            positions, pattern_ids = np.array(matches).T
            start_words = stream.gaps.searchsorted(positions)
            np.maximum.at(
                match_ends, start_words, start_words + self.widths[pattern_ids]
            )
            for text_idx, pattern_id in zip(
                (stream.firsts.searchsorted(start_words, "right") - 1).tolist(),
                pattern_ids.tolist(),
            ):
                patterns_by_text[text_idx].add(pattern_id)

        for text_idx, (first, count) in enumerate(
            zip(stream.firsts.tolist(), stream.counts.tolist())
        ):
            if text_idx in patterns_by_text:
                hit_mask = np.maximum.accumulate(
                    match_ends[first : first + count]
                ) > np.arange(first, first + count)
                yield count, np.flatnonzero(hit_mask).astype(np.int32), self._owners(
                    patterns_by_text[text_idx]
                )
            else:
                yield count, [], []

    def _owners(self, pattern_ids: set[int]) -> list[str]:
        item_ranks = [
            self.owners[self.owner_offsets[i] : self.owner_offsets[i + 1]]
            for i in pattern_ids
        ]
        return self.item_ids[np.unique(np.concatenate(item_ranks))].tolist()
