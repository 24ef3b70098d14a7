"""Detect near-duplicate documents using SimHash (Charikar, 2002) with exact, tiled comparison.

Fingerprints are sorted by popcount and split into tiles. Pairwise Hamming distances between two tiles are computed
with XOR and bit count. Tile pairs whose popcounts differ by more than the radius cannot match and are skipped.

To keep the cost proportional to corpus size, sets of more than ``max_bucket`` distinct fingerprints are partitioned
first: their unmasked bits are split into ``radius + 1`` blocks, and any two fingerprints within the radius match on at
least one block (Manku, Jain and Das Sarma, 2007). Oversized buckets are split again. No matches are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.components import find_connected_components
from churnwell.llm.words import split_into_chunks
from churnwell.operators.skew import broadcast_if_small

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42
MAX_BUCKET_SIZE = 8_192
TILE_SIZE = 256

_PANEL_SIZE = 16 * TILE_SIZE


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts without words have fingerprint 0,
    which is matched like any other. ``component_id`` is null only if all IDs in the component are null. Returns one row
    per row of ``docs``, including duplicates. Only the ID and text columns are read.
    """
    fingerprints, members, representatives = _cluster_documents(
        docs, shingle_words, radius, text, doc_id, max_bucket
    )
    return (
        fingerprints.join(members.drop("doc"), "fingerprint")
        .join(representatives, "root")
        .select(
            col("doc.id").alias(doc_id),
            "fingerprint",
            col("leader.id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from ``find_near_duplicate_groups``, breaking ties by hash."""
    _, _, representatives = _cluster_documents(
        docs, shingle_words, radius, text, doc_id, max_bucket
    )
    key_col = frames.unique_column_name(docs, "doc")
    rank_col = frames.unique_column_name(docs, "copy")
    keyed_docs = docs.withColumn(key_col, frames.document_key(doc_id, text))
    ranked_docs = keyed_docs.withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy(key_col).orderBy(frames.row_hash(docs, text))
        ),
    )
    deduplicated_docs = ranked_docs.filter(col(rank_col) == 1).join(
        representatives.select(col("leader").alias(key_col)), key_col, "left_semi"
    )
    return deduplicated_docs.drop(key_col, rank_col)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def iter_candidate_tile_pairs(
    popcounts: np.ndarray, radius: int, tile: int = TILE_SIZE
) -> Iterator[tuple[slice, slice]]:
    """Yield the tile pairs that may contain a match. ``popcounts`` must be sorted in ascending order."""
    for left_start in range(0, len(popcounts), tile):
        max_popcount = int(popcounts[left_start : left_start + tile][-1])
        for right_start in range(left_start, len(popcounts), tile):
            if popcounts[right_start] > max_popcount + radius:
                break
            yield slice(left_start, left_start + tile), slice(
                right_start, right_start + tile
            )


def find_spanning_edges(
    fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as the graph of all pairs within ``radius``."""
    fingerprints = np.unique(fingerprints).view(np.uint64)
    fingerprints = fingerprints[
        np.argsort(np.bitwise_count(fingerprints), kind="stable")
    ]
    labels = np.arange(len(fingerprints))
    for left_tile, right_tile in iter_candidate_tile_pairs(
        np.bitwise_count(fingerprints), radius
    ):
        within_radius = (
            np.bitwise_count(fingerprints[left_tile, None] ^ fingerprints[right_tile])
            <= radius
        )
        if within_radius.any():
            rows, columns = within_radius.nonzero()
            labels = _union_sets(
                labels, rows + left_tile.start, columns + right_tile.start
            )
    fingerprints = fingerprints.view(np.int64)
    component_min = fingerprints.copy()
    np.minimum.at(component_min, labels, fingerprints)
    is_non_root = component_min[labels] != fingerprints
    return fingerprints[is_non_root], component_min[labels[is_non_root]]


def _union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using vectorized union-find. Each set is labeled by its smallest index."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles chunk by chunk, including those that cross chunk boundaries."""
    words, has_full_shingle = [], False
    for chunk in split_into_chunks(text):
        words += chunk.lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_full_shingle = words[len(words) - size + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    text: str,
    doc_id: str,
    max_bucket: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each distinct fingerprint's component, and each component's representative."""
    if shingle_words < 1 or radius < 0 or max_bucket < 2**radius:
        raise ConfigurationError(
            "need shingle_words >= 1, radius >= 0 and max_bucket >= 2**radius"
        )
    fingerprint_expr = frames.map_texts(
        partial(fingerprint, shingle_words=shingle_words), text, "long"
    )
    fingerprints = frames.materialize_and_clean_shuffle(
        docs.select(
            frames.document_key(doc_id, text).alias("doc"),
            fingerprint_expr.alias("fingerprint"),
        )
    )
    min_doc = min_by("doc", struct(col("doc.id").isNull(), "doc"))
    distinct_fingerprints = frames.materialize_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(min_doc.alias("doc"))
    )

    roots = find_connected_components(
        _find_edges(
            _assign_buckets(
                distinct_fingerprints.select("fingerprint"), radius, max_bucket
            ),
            radius,
        )
    )
    members = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = frames.materialize_and_clean_shuffle(
        members.withColumn("root", coalesce("root", "fingerprint"))
    )
    return (
        fingerprints,
        members,
        frames.materialize_and_clean_shuffle(
            members.groupBy("root").agg(min_doc.alias("leader"))
        ),
    )


def _assign_buckets(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Assign distinct fingerprints to bounded-size buckets so that any pair within ``radius`` shares a bucket.

    Fingerprints in a bucket match on its ``mask`` bits. Each split leaves fewer unmasked bits, so the loop terminates.
    """
    bucket_key = struct(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    )
    pending = fingerprints.withColumn("mask", lit(0).cast("long")).withColumn(
        "bucket", bucket_key
    )
    completed = []
    while True:
        oversized_buckets = frames.materialize_and_clean_shuffle(
            pending.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending).select(
                xxhash64("bucket").alias("key"), "fingerprint"
            )
        oversized_buckets = broadcast_if_small(oversized_buckets)
        completed.append(pending.join(oversized_buckets, "bucket", "left_anti"))
        split_masks = broadcast_if_small(
            frames.materialize_and_clean_shuffle(
                oversized_buckets.select(
                    "bucket", _extend_masks(radius + 1).alias("masks")
                )
            )
        )
        reassigned = pending.join(split_masks, "bucket").select(
            "fingerprint", explode("masks").alias("mask")
        )
        pending = frames.materialize_and_clean_shuffle(
            reassigned.distinct()
        ).withColumn("bucket", bucket_key)


def _extend_masks(n_blocks: int) -> Column:
    """Split a bucket's unmasked bits into ``n_blocks`` blocks and return one extended mask per block."""
    mask = col("bucket.mask")
    bits = array(*(shiftleft(lit(1).cast("long"), position) for position in range(64)))
    unmasked_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return transform(
        sequence(lit(0), lit(n_blocks - 1)),
        lambda block: aggregate(
            F.filter(unmasked_bits, lambda _, index: index % n_blocks == block),
            mask,
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _find_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Find edges between fingerprints, batching whole buckets together so each comparison fills several tiles."""

    def batch_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[int]]:
        fingerprints: list[int] = []
        for _, bucket in groupby(frames.iter_rows(batches, _PANEL_SIZE), itemgetter(0)):
            fingerprints.extend(map(itemgetter(1), bucket))
            if len(fingerprints) >= _PANEL_SIZE:
                yield fingerprints
                fingerprints = []
        yield fingerprints

    def compare_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints in batch_buckets(batches):
            yield pa.record_batch(
                list(find_spanning_edges(np.array(fingerprints, np.int64), radius)),
                ["one", "other"],
            )

    return frames.map_batches(
        buckets.repartition("key").sortWithinPartitions("key"),
        compare_fingerprints,
        "one long, other long",
    )
