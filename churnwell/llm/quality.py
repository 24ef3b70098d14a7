"""Rule-based quality filtering with short-circuit evaluation.

Each rule is profiled on a sample. The rules then run in descending order of rejections per unit cost, and evaluation of
a document stops at the first rule that rejects it. Rule order affects the cost, but never whether a document is kept.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.words import split_into_chunks

SAMPLE_ROWS = 2_000
SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


class Text:
    """Lazily computed, cached quality metrics for one text. Words are delimited by ASCII whitespace."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def n_words(self) -> int:
        return int(np.count_nonzero(self._in_word[1:] > self._in_word[:-1]))

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return int(np.count_nonzero(self._in_word & (self._codes & 0xC0 != 0x80)))

    @cached_property
    def n_symbols(self) -> int:
        return self._count(SYMBOLS)

    @cached_property
    def n_letters(self) -> int:
        """Number of ASCII letters plus all non-ASCII characters."""
        return self._count(string.ascii_letters.encode() + bytes(range(0xC0, 0x100)))

    @cached_property
    def n_capitals(self) -> int:
        return self._count(string.ascii_uppercase.encode())

    @cached_property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated word trigram, including its first occurrence."""
        if self.n_words < 4:
            return 0
        first_positions: dict[bytes, int] = {}
        words = (
            word for chunk in split_into_chunks(self.data) for word in chunk.split()
        )
        word_ids = np.fromiter(
            map(first_positions.setdefault, words, count()), np.int64, self.n_words
        )
        bigrams = word_ids[:-2] * self.n_words + word_ids[1:-1]
        if self.n_words**3 >= 2**63:
            bigrams = np.unique_inverse(bigrams).inverse_indices
        trigrams = bigrams * self.n_words + word_ids[2:]
        order = trigrams.argsort()
        duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
        starts = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        is_repeated = np.zeros(self.n_words, bool)
        is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
        return int(np.count_nonzero(is_repeated))

    @cached_property
    def _codes(self) -> np.ndarray:
        return np.frombuffer(b" " + self.data, np.uint8)

    @cached_property
    def _in_word(self) -> np.ndarray:
        return (self._codes != ord(" ")) & (
            (self._codes < ord("\t")) | (self._codes > ord("\r"))
        )

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    def _count(self, byte_values: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, byte_values))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean runtime per document in seconds, and its rejection rate among documents that pass earlier rules."""

    rule: Rule
    seconds: float
    rejection_rate: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    # A title repeated once or twice is a large fraction of a short text's lines, but does not indicate low quality.
    Rule("repeated_lines", lambda text: text.n_dup_lines > max(0.3 * text.n_lines, 2)),
    Rule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule("many_symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    Rule("few_letters", lambda text: text.n_letters < 0.6 * text.word_chars),
    Rule("mostly_capitals", lambda text: text.n_capitals > 0.5 * text.n_letters),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` documents and sort them by descending rejection rate per unit cost.

    Profiling runs on the executors. Rules overlap, so each one is chosen greedily based on the documents that pass the
    earlier rules. If the sample is empty, the input order is preserved.
    """

    def time_rule(rule: Rule, data: bytes) -> tuple[bool, float]:
        start_time = time.perf_counter()
        return bool(rule.rejects(Text(data))), time.perf_counter() - start_time

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (data,) in frames.iter_rows(batches):
            results = [time_rule(rule, data) for rule in rules]
            yield [rejected for rejected, _ in results], [
                seconds for _, seconds in results
            ]

    sample = docs.select(frames.utf8(text_col)).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    results = frames.map_to_rows(
        sample, profile_rules, "rejected array<boolean>, seconds array<double>"
    ).collect()
    if not results:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]
    rejected = np.array([row.rejected for row in results], bool)
    seconds = np.array([row.seconds for row in results]).mean(axis=0).clip(min=1e-9)

    estimates, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = rejected.sum(axis=0) / max(len(rejected), 1)
        best = max(
            remaining, key=lambda i: (rejection_rates[i] / seconds[i], -seconds[i])
        )
        estimates.append(
            RuleEstimate(
                rules[best], float(seconds[best]), float(rejection_rates[best])
            )
        )
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return estimates


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    text_col: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """Apply the rules in the given order. Adds ``kept``, ``rejected_by`` (the first failing rule) and, for every
    document, the ``QUALITY_METRICS`` listed in ``measures``. A null text counts as zero words.
    """
    if unknown := set(measures) - set(QUALITY_METRICS):
        raise ConfigurationError(f"unknown measures: {', '.join(sorted(unknown))}")

    def evaluate_text(data: bytes) -> tuple:
        metrics = Text(data)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in measures),
        )

    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} long" for name in measures)]
    )
    return frames.with_struct_fields(
        docs, frames.map_texts(evaluate_text, text_col, schema)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run ``apply_rules`` with the rule order chosen by ``order_rules``.

    Timings vary, so ``rejected_by`` can differ between runs when several rules fail; ``kept`` is deterministic.
    """
    ordered_rules = [
        estimate.rule for estimate in order_rules(docs, rules, text_col, sample_rows)
    ]
    return apply_rules(docs, ordered_rules, text_col, measures)
