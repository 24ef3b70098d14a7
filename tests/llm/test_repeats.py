"""Tests for repeated-substring detection and removal against brute-force references."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwell.llm import queries
from churnwell.llm.repeats import maximal_repeats, remove_repeats
from churnwell.llm.suffix_array import LEFT_DIVERSE, EnhancedSuffixArray, Suffix
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_df,
    documents,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.stops import simulate_executor_loss


def brute_force_remove_repeats(
    texts: list[bytes], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    windows = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, doc_windows in zip(texts, windows):
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                bytes(compress(text, ~removed)),
            )
        )
    return results


def brute_force_repeated_word_counts(texts: list[bytes], length: int) -> list[int]:
    """Count the words in each text covered by an n-gram of ``length`` words that repeats in the corpus."""
    tokenized = (tuple(text.split()) for text in texts)
    ngrams = [
        [
            hash(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    starts = (
        [start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    )
    return [
        len({i for start in doc_starts for i in range(start, start + length)})
        for doc_starts in starts
    ]


def brute_force_maximal_repeats(
    text: bytes, min_length: int
) -> set[tuple[int, frozenset[int]]]:
    occurrences = defaultdict(set)
    for start in range(len(text)):
        for stop in range(start + min_length, len(text) + 1):
            occurrences[text[start:stop]].add(start)
    return {
        (len(repeat), frozenset(starts))
        for repeat, starts in occurrences.items()
        if len({text[:start][-1:] for start in starts}) > 1
        and len({text[start + len(repeat) :][:1] for start in starts}) > 1
    }


def generate_near_duplicates(seed: int, n_copies: int, size: int) -> list[str]:
    """Generate suffixes of one random string over a three-letter alphabet, each with a few substitutions."""
    rng = Random(seed)
    original = rng.choices("abc", k=size)
    mutated = (
        [rng.choice("abcd") if rng.random() < 0.03 else char for char in original]
        for _ in range(n_copies)
    )
    return ["".join(chars[rng.randrange(size // 2) :]) for chars in mutated]


def collect_repeat_groups(repeats_df) -> dict[frozenset, int]:
    occurrences, stats = defaultdict(list), {}
    for row in repeats_df.collect():
        occurrences[row.repeat_id].append((row.doc_id, row.start))
        stats[row.repeat_id] = row.length, row.n_occurrences
    assert all(
        len(occurrences[repeat_id]) == count for repeat_id, (_, count) in stats.items()
    )
    return {
        frozenset(occurrences[repeat_id]): length
        for repeat_id, (length, _) in stats.items()
    }


@settings(max_examples=200)
@given(st.text("ab", max_size=24).map(str.encode), st.integers(1, 4))
def test_suffix_array_maximal_repeats_match_brute_force(text, min_length):
    array = EnhancedSuffixArray(
        Suffix(text[i:], 0, i, text[i - 1] if i else LEFT_DIVERSE)
        for i in range(len(text))
    )
    actual = [
        (length, frozenset(suffix.start for suffix in group))
        for length, group in array.maximal_repeats(min_length)
    ]
    assert Counter(actual) == Counter(brute_force_maximal_repeats(text, min_length))


def test_dedup_query_matches_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_remove_repeats(list(texts.values()), 400)
        )
    ]
    expected = [
        (*row, n_words)
        for row, n_words in zip(
            expected, brute_force_repeated_word_counts(list(texts.values()), 51)
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, corpus_dir), expected)


def test_dedup_query_reports_repeats_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    # The synthetic words are short enough that only the last passage reaches 400 bytes.
    at_limit, over_limit, long = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("abc", (50, 51, 150))
    )
    texts = [
        f"one {at_limit}",
        f"{at_limit} two",
        f"three {over_limit} four",
        over_limit.replace(" ", "\n"),
        long,
        long,
        None,
    ]
    data_dir = write_corpus(
        tmp_path,
        {"documents": [(n, text, "aa", "made up", 0) for n, text in enumerate(texts)]},
    )
    result = queries.suffix_array_dedup(spark, data_dir).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    expected = [
        (0, 0),
        (0, 0),
        (0, 51),
        (0, 51),
        (len(long), 150),
        (len(long), 150),
        (0, 0),
    ]
    assert_rows(result, [(n, *counts) for n, counts in enumerate(expected)])


@pytest.mark.parametrize(("min_length", "max_bucket"), [(6, 512), (30, 1), (50, 6)])
def test_removal_is_exact_with_bucket_splitting_and_executor_loss(
    spark, as_if_large, min_length, max_bucket
):
    texts = [
        *generate_near_duplicates(min_length, 60, 300),
        "x" * 200,
        "xyz" * 90,
        "q" * min_length,
        "r" * (min_length + 1),
    ]
    result = remove_repeats(documents(spark, texts), min_length, max_bucket=max_bucket)
    simulate_executor_loss(spark)
    expected = brute_force_remove_repeats([text.encode() for text in texts], min_length)
    assert_rows(
        result.drop("text"),
        [(doc_id, *removal) for doc_id, removal in enumerate(expected)],
    )


def test_repeat_group_lists_all_occurrences_at_full_length(spark):
    short = generate_text(1, 90)
    long = generate_text(2, 600)
    texts = [f"1{short}2", f"3{short}4{short}5", f"6{long}7", long, f"8{short[:399]}9"]
    assert collect_repeat_groups(maximal_repeats(documents(spark, texts))) == {
        frozenset({(0, 1), (1, 1), (1, len(short) + 2)}): len(short),
        frozenset({(2, 1), (3, 0)}): len(long),
    }


def test_repeat_containing_more_frequent_passage_is_not_split(spark):
    passage = generate_text(1, 600)
    prefix = f"{generate_text(2, 100)}1"
    full_text = f"{prefix}{passage}2{generate_text(3, 100)}"
    assert collect_repeat_groups(
        maximal_repeats(documents(spark, [full_text, full_text, passage]))
    ) == {
        frozenset({(0, 0), (1, 0)}): len(full_text),
        frozenset({(0, len(prefix)), (1, len(prefix)), (2, 0)}): len(passage),
    }


def test_repeat_groups_are_maximal_complete_and_cover_removed_spans(spark):
    texts = [*generate_near_duplicates(3, 12, 200), "xy" * 40]
    rows = maximal_repeats(documents(spark, texts), 20).collect()
    covered = [set() for _ in texts]
    for row in rows:
        repeat = texts[row.doc_id][row.start : row.start + row.length]
        occurrences = [
            (text, i)
            for text in texts
            for i in range(len(text))
            if text.startswith(repeat, i)
        ]
        assert row.n_occurrences == len(occurrences) > 1
        for adjacent_chars in zip(
            *((text[:i][-1:], text[i + row.length :][:1]) for text, i in occurrences)
        ):
            assert "" in adjacent_chars or len(set(adjacent_chars)) > 1
        covered[row.doc_id].update(range(row.start, row.start + row.length))
    assert len({(row.doc_id, row.start, row.length) for row in rows}) == len(rows)
    removals = brute_force_remove_repeats([text.encode() for text in texts], 20)
    assert covered == [
        {i for span in spans for i in range(*span)} for spans, _ in removals
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_text(3, 100)
    rows = remove_repeats(
        make_edge_case_df(spark, text, "_doc", "doc", "removed_spans", "KEPT_BYTES")
    ).collect()
    assert len(rows) == 5 and {
        (row["_doc"], row.doc, row["a.b c"]) for row in rows
    } == {("mine",) * 3}
    assert all(
        row.kept_bytes == (b"" if row.text in (text, None) else row.text.encode())
        for row in rows
    )
