"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from churnwell.llm import queries
from churnwell.llm.components import find_connected_components
from churnwell.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    iter_candidate_tile_pairs,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_df, documents, generate_text, read_texts
from tests.made_up import make_df
from tests.stops import simulate_executor_loss


def reference_simhash(text: bytes) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_simhash_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return smallest_reachable(fingerprints, pairs)


def test_simhash_query_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts(corpus_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_simhash_components(fingerprints).items()
    ]
    assert_rows(queries.simhash_near_dedup(spark, corpus_dir), expected)


def test_groups_are_exact_with_bucket_splitting_and_executor_loss(spark, as_if_large):
    texts = [
        f"{generate_text(seed % 3, 150)} {generate_text(seed, 1 + seed % 4, 'bb')}"
        for seed in range(400)
    ]
    expected = brute_force_simhash_components(
        {doc_id: reference_simhash(text.encode()) for doc_id, text in enumerate(texts)}
    )
    assert 3 < len(set(expected.values())) < 300
    groups = find_near_duplicate_groups(documents(spark, texts), max_bucket=32)
    simulate_executor_loss(spark)
    assert_rows(groups.drop("fingerprint"), expected.items())


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_spanning_edges_match_brute_force_components(radius):
    rng = Random(radius)
    fingerprints = {0, 7, 2**64 - 1, 2**64 - 8}
    for _ in range(200):
        value = rng.getrandbits(64)
        for _ in range(7):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    src, dst = find_spanning_edges(
        np.array(list(fingerprints), np.uint64).view(np.int64), radius
    )
    actual = smallest_reachable(
        fingerprints, zip(src.view(np.uint64).tolist(), dst.view(np.uint64).tolist())
    )
    assert actual == brute_force_simhash_components(
        {value: value for value in fingerprints}, radius
    )


def test_skips_tile_pairs_when_popcount_gap_exceeds_radius():
    pairs = iter_candidate_tile_pairs(np.array([1, 2, 5, 6, 10, 11]), radius=3, tile=2)
    assert [(left.start, right.start) for left, right in pairs] == [
        (0, 0),
        (0, 2),
        (2, 2),
        (4, 4),
    ]


def test_long_chains_and_large_stars_converge_to_min_node(spark):
    shuffled = Random(0).sample(range(100), 100)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(200, 300)),
        *((900, n) for n in range(400, 900)),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    roots = find_connected_components(
        make_df(spark, [*edges, (5, 5), edges[0]], "one long, other long")
    )
    assert_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_keeps_one_row_per_group_with_duplicate_rows_null_ids_and_column_collisions(
    spark,
):
    docs = make_edge_case_df(
        spark, generate_text(3, 100), "_doc", "_copy", "root", "fingerprint"
    )
    assert_rows(drop_near_duplicates(docs), set(docs.collect()))
    assert_rows(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        [(1, 1)] * 3 + [(None, None)] * 2,
    )


def test_duplicate_rows_are_pruned_before_shuffle(spark, as_if_large, capsys):
    duplicates = spark.range(3_000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'ka lo mi' || left('', id) AS text"
    )
    deduplicated = drop_near_duplicates(duplicates)
    deduplicated.explain()
    pre_shuffle_plan = (
        capsys.readouterr().out.partition("Range (")[0].rpartition("Exchange")[2]
    )
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert_rows(deduplicated, [(1, "ka lo mi")])
