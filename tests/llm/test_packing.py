"""Tests for packing: length buckets against brute-force search, and token id round trips through batches."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwell.llm import queries
from churnwell.llm.packing import (
    BatchingSettings,
    find_optimal_boundaries,
    pack_documents,
    build_padded_batches,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_df,
    documents,
    reference_token_ids,
    generate_text,
    read_texts,
)
from tests.stops import simulate_executor_loss


def assert_valid_packing(rows, batching: BatchingSettings) -> None:
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in rows), batching.n_buckets
    )
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(bound for bound in boundaries if bound >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for (_, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batching.token_budget
        )
        partial_batch_counts[length] += (
            len(slots) + 1
        ) * length <= batching.token_budget
    assert max(partial_batch_counts.values(), default=0) <= 1


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 1_000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            count * min(bound for bound in boundaries if bound >= length)
            for length, count in histogram.items()
        )

    actual = find_optimal_boundaries(histogram, n_buckets)
    candidates = (
        (*inner, max(histogram))
        for size in range(n_buckets)
        for inner in combinations(histogram, size)
    )
    assert len(actual) <= n_buckets and count_padded_tokens(actual) == min(
        map(count_padded_tokens, candidates)
    )


def test_query_packs_every_token_exactly_once(spark, corpus_dir):
    rows = queries.length_bucket_packing(spark, corpus_dir).collect()
    assert_valid_packing(rows, BatchingSettings())
    expected = [
        (doc_id, chunk_index, len(chunk), crc32(chunk.tobytes()))
        for doc_id, text in read_texts(corpus_dir).items()
        for ids in [np.array(reference_token_ids(text.decode()), "<u2")]
        for chunk_index, chunk in enumerate(
            np.split(ids, range(4_096, len(ids), 4_096))
        )
    ]
    assert_rows(
        [(row.doc_id, row.piece, row.n_tokens, row.ids_crc32) for row in rows], expected
    )


def test_batches_are_unaffected_by_partitioning_or_executor_loss(spark, as_if_large):
    docs = documents(spark, (generate_text(seed, seed % 40) for seed in range(300)))
    batching = BatchingSettings(64, 256, 3)
    packed_df = pack_documents(docs, batching)
    simulate_executor_loss(spark)
    rows = packed_df.collect()
    assert_valid_packing(rows, batching)
    assert_rows(pack_documents(docs.repartition(3), batching), rows)


def test_padded_batches_preserve_all_edge_case_rows(spark):
    docs = make_edge_case_df(spark, "twice over", "piece", "bucket", "id", "sequence")
    batches = build_padded_batches(
        pack_documents(docs, BatchingSettings(512, 1_024, 2)), pad_id=-1
    ).collect()
    sequences = [
        sequence
        for batch in batches
        for sequence in zip(batch.doc_ids, batch.lengths, batch.input_ids)
    ]
    assert all(len(set(map(len, batch.input_ids))) == 1 for batch in batches)
    assert all(set(ids[length:]) <= {-1} for _, length, ids in sequences)
    expected = [
        (row.doc_id, reference_token_ids(row.text or "")) for row in docs.collect()
    ]
    assert_rows([(doc_id, ids[:length]) for doc_id, length, ids in sequences], expected)
