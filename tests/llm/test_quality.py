"""Tests for quality metrics against a pure-Python reference, and for rule ordering."""

from __future__ import annotations

import re
import time
from collections import Counter

import pytest

from churnwell.llm import queries
from churnwell.llm.quality import (
    DEFAULT_RULES,
    Rule,
    Text,
    apply_rules,
    evaluate_quality,
    order_rules,
)
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_df, documents, generate_text, read_texts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text: str) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_quality_query_matches_reference_metrics_and_rules(spark, corpus_dir):
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text.decode()),
            not any(rule.rejects(Text(text)) for rule in DEFAULT_RULES),
        )
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert not any(base_failed and kept for *_, base_failed, kept in expected)
    assert_rows(queries.quality_rules(spark, corpus_dir), expected)


# Synthetic texts; each low-quality case triggers exactly one rule.
@pytest.mark.parametrize(
    ("broken", "text"),
    [
        ([], generate_text(1, 50)),
        ([], generate_text(1, 200, "cc")),
        ([], f"title\n{' '.join(generate_text(1, 60).split())}\ntitle"),
        (["too_short"], generate_text(1, 49)),
        (["repeated_phrases"], " ".join(generate_text(1, 40).split() * 2)),
        (
            ["repeated_lines"],
            "\nmenu\n".join(
                " ".join(generate_text(seed, 9).split()) for seed in range(9)
            ),
        ),
        (
            ["odd_word_length"],
            " ".join(f"{word}{'x' * 20}" for word in generate_text(1, 60).split()),
        ),
        (["many_symbols"], generate_text(1, 60).replace(" ", " #", 7)),
        (["few_letters"], " ".join(map(str, range(100, 160)))),
        (["mostly_capitals"], generate_text(1, 60).upper()),
    ],
    ids=lambda value: "-".join(value) if isinstance(value, list) else "",
)
def test_each_rule_rejects_only_its_target_case(broken, text):
    assert [
        rule.name for rule in DEFAULT_RULES if rule.rejects(Text(text.encode()))
    ] == broken


def test_repeated_word_count_is_exact_for_millions_of_words():
    assert (
        Text(b"a b c " + b"x " * 2_200_000 + b"d e a b c").n_repeat_words == 2_200_006
    )


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    def make_rule(name, delay_ms, threshold):
        return Rule(
            name,
            lambda text: time.sleep(delay_ms / 1_000) or int(text.data) < threshold,
        )

    rules = [
        make_rule("redundant", 20, 4),
        make_rule("dear", 60, 8),
        make_rule("cheap", 1, 5),
    ]
    ordered = order_rules(documents(spark, map(str, range(10))), rules)
    assert [(stats.rule.name, stats.rejection_rate) for stats in ordered] == [
        ("cheap", 0.5),
        ("dear", 0.6),
        ("redundant", 0),
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda text: not text.n_words),
        Rule("terse", lambda text: text.word_chars / text.n_words < 2),
    ]
    result = apply_rules(documents(spark, [None, "a b", "long words"]), rules)
    assert_rows(
        result.drop("text"), [(0, False, "empty"), (1, False, "terse"), (2, True, None)]
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    result = evaluate_quality(
        make_edge_case_df(spark, "too short", "kept", "N_WORDS", "_record"),
        measures=["n_words"],
    )
    assert_rows(
        result.select("n_words", "kept", "_record"),
        [(n, n == 80, "mine") for n in (2, 2, 80, 80, 0)],
    )
