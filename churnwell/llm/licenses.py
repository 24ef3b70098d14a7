"""Detect licence notices by classifying paragraphs and confirming each prediction against its family's templates.

The classifier is a sparse logistic regression on binary word n-gram features. Each family is trained on variations
of its templates mixed with prose from the corpus. The ``unknown`` class is trained on that prose, hard negatives
and licences outside the known families. Scanning reads every paragraph of every text and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.license_templates import (
    LICENSE_FAMILIES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    UNKNOWN_LICENSE_TITLES,
    LICENSE_CATEGORIES,
    VERSION_SUFFIXES,
    LicenseFamily,
)
from churnwell.llm.softmax import Example, Ftrl, SoftmaxModel, softmax
from churnwell.llm.words import NORMALIZATION_TABLE, split_into_chunks

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.8
MAX_BACKGROUND_PARAGRAPHS = 2_000

_EXAMPLES_PER_FAMILY = 300
_BACKGROUND_WORDS = 400
_EXCERPT_WORDS = 6
_CALIBRATION_STRIDE = 5
_OPTIMIZER = Ftrl(alpha=0.5, beta=0.5, l1=0.2, l2=0.1, epochs=3)
# A paragraph ends at a blank line or a line that ends a sentence, so hard-wrapped notices are not split.
_PARAGRAPH_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))\s*")

Words = list[bytes]
Bigrams = frozenset[tuple[bytes, bytes]]


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier. Class 0 is ``unknown``, followed by the families. Its size depends only on the templates."""

    families: tuple[LicenseFamily, ...]
    templates: tuple[tuple[Bigrams, ...], ...]
    vocabulary: dict[bytes | tuple[bytes, ...], int]
    classifier: SoftmaxModel | None = None

    def findings(self, text: bytes) -> list[tuple]:
        """Return byte offsets, family, terms, probability and similarity for each paragraph not classified as unknown.

        After a confirmed match, its n-grams are removed and the paragraph is reclassified to detect further licences.
        """
        results = []
        for start, stop in iter_paragraph_spans(text):
            ngrams, confirmed_labels = self.ngrams(text[start:stop]), set()
            while (prediction := self.classify(ngrams))[0] and prediction[
                0
            ] not in confirmed_labels:
                label, probability = prediction
                family, (similarity, template) = self.families[label - 1], self.compare(
                    label, ngrams
                )
                if similarity >= MIN_SIMILARITY or not confirmed_labels:
                    results.append(
                        (
                            start,
                            stop,
                            family.name,
                            family.terms,
                            probability,
                            similarity,
                        )
                    )
                if similarity < MIN_SIMILARITY:
                    break
                confirmed_labels.add(label)
                matched = template.union(*template)
                ngrams = {
                    ngram
                    for ngram in ngrams
                    if ngram not in matched and template.isdisjoint(pairwise(ngram))
                }
        return results

    def ngrams(self, paragraph: bytes) -> set:
        """Return the paragraph's in-vocabulary n-grams."""
        known_ngrams, words = set(), []
        for chunk in split_into_chunks(paragraph):
            words = words[-2:] + _tokenize(chunk)
            known_ngrams |= self.vocabulary.keys() & _ngrams(words)
        return known_ngrams

    def vector(self, ngrams: set) -> tuple[np.ndarray, np.ndarray]:
        return np.array(sorted(map(self.vocabulary.get, ngrams)), np.int64), np.ones(
            len(ngrams), np.float32
        )

    def classify(self, ngrams: set) -> tuple[int, float | None]:
        """Return the most likely class and its calibrated probability (``None`` for ``unknown``)."""
        logits = self.classifier.logits(*self.vector(ngrams))
        label = int(logits.argmax())
        return label, (
            float(softmax(logits / self.classifier.temperature)[label])
            if label
            else None
        )

    def compare(self, label: int, ngrams: set) -> tuple[float, Bigrams]:
        """Return the highest fraction of a template's bigrams found in ``ngrams``, and the longest such template."""
        matches = (
            (len(template & ngrams) / len(template), template)
            for template in self.templates[label - 1]
        )
        return max(matches, key=lambda match: (match[0], len(match[1])))


def fit_license_model(
    docs: DataFrame,
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
    text: str = "text",
    max_background_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Fit a model with one background paragraph from each of up to ``max_background_paragraphs`` documents.

    Documents are sampled by hash. If the corpus is empty, only the templates are used. A fifth of the examples is held
    out to calibrate the temperature and the ``unknown`` bias. Every template must have at least two words.
    """
    template_texts = [[*family.titles, *family.statements] for family in families]
    templates = tuple(
        tuple(frozenset(pairwise(_tokenize(phrase.encode()))) for phrase in family)
        for family in template_texts
    )
    if not all(family and all(family) for family in templates):
        raise ConfigurationError(
            "every licence family needs templates, each of two words or more"
        )
    rng = Random(0)
    notices = [
        (label, _generate_notice(family, rng))
        for label, family in enumerate(
            [
                LicenseFamily(
                    UNKNOWN, UNKNOWN, UNKNOWN_LICENSE_TITLES, passages=HARD_NEGATIVES
                ),
                *families,
            ]
        )
        for _ in range(_EXAMPLES_PER_FAMILY * (1 if label else 3))
    ]
    notices += [
        (label, excerpt)
        for label, family in enumerate(families, 1)
        for excerpt in _iter_excerpts(family)
    ]
    phrases = chain(
        (notice for _, notice in notices),
        (phrase.encode() for phrase in chain(*template_texts)),
    )
    ngrams = dict.fromkeys(
        ngram for phrase in phrases for ngram in _ngrams(_tokenize(phrase))
    )
    model = LicenseModel(
        tuple(families), templates, {ngram: index for index, ngram in enumerate(ngrams)}
    )

    def is_prose(paragraph: bytes) -> bool:
        known_ngrams = model.ngrams(paragraph)
        return all(
            model.compare(label, known_ngrams)[0] < MIN_SIMILARITY
            for label in range(1, len(families) + 1)
        )

    prose = [
        b"",
        *filter(is_prose, _sample_background(docs, text, max_background_paragraphs)),
    ]
    labelled = [
        (label, notice + b" " + rng.choice([b"", rng.choice(prose)]))
        for label, notice in notices
    ]
    labelled += [(0, paragraph) for paragraph in prose] + [
        (0, ngram) for ngram in ngrams if isinstance(ngram, bytes)
    ]
    examples = [
        Example(label, *model.vector(model.ngrams(paragraph)))
        for label, paragraph in labelled
    ]
    rng.shuffle(examples)
    held_out = examples[: len(examples) // _CALIBRATION_STRIDE]
    training = examples[len(examples) // _CALIBRATION_STRIDE :]
    classifier = _OPTIMIZER.fit(training, len(ngrams), len(families) + 1).calibrated(
        held_out
    )
    return replace(model, classifier=_calibrate_unknown(classifier, held_out))


def scan_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text"
) -> DataFrame:
    """Add columns describing the licences detected in each text.

    * ``license_findings``: every family prediction, with the paragraph's byte offsets ``start`` and ``stop``,
      ``family``, ``terms``, ``probability`` and ``similarity``. Findings at or above ``MIN_SIMILARITY`` are confirmed.
    * ``licenses``: the confirmed families, sorted.
    * ``license`` and ``license_terms``: the most restrictive confirmed family and its terms; ties go to the last by
      name. Both are ``unknown`` if no family is confirmed, e.g. for a null or empty text.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    finding_type = "struct<start: int, stop: int, family: string, terms: string, probability: double, similarity: double>"
    findings = frames.map_texts(
        lambda value: model_bc.value.findings(value), text, f"array<{finding_type}>"
    )
    confirmed = F.filter(
        "license_findings", lambda finding: finding["similarity"] >= MIN_SIMILARITY
    )
    most_restrictive = array_max(
        transform(
            confirmed,
            lambda finding: struct(
                array_position(lit(list(LICENSE_CATEGORIES)), finding["terms"]).alias(
                    "rank"
                ),
                finding["family"].alias("family"),
                finding["terms"].alias("terms"),
            ),
        )
    )
    return docs.withColumn("license_findings", findings).withColumns(
        {
            "licenses": sort_array(array_distinct(confirmed["family"])),
            "license": coalesce(most_restrictive["family"], lit(UNKNOWN)),
            "license_terms": coalesce(most_restrictive["terms"], lit(UNKNOWN)),
        }
    )


def iter_paragraph_spans(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start and stop byte offsets of each paragraph."""
    start = 0
    for separator in _PARAGRAPH_END.finditer(text):
        yield start, separator.start()
        start = separator.end()
    if start < len(text):
        yield start, len(text)


def _tokenize(text: bytes) -> Words:
    return text.translate(NORMALIZATION_TABLE).replace(b"licence", b"license").split()


def _ngrams(words: Words) -> Iterator[bytes | tuple[bytes, ...]]:
    return chain(words, pairwise(words), zip(words, words[1:], words[2:]))


def _generate_notice(family: LicenseFamily, rng: Random) -> bytes:
    """Generate a synthetic notice: either a title in a random sentence template or a standalone statement."""
    phrase = rng.choice([*family.titles * 2, *family.statements])
    if phrase in family.titles:
        return (
            rng.choice(NOTICE_TEMPLATES)
            .format(phrase + rng.choice(VERSION_SUFFIXES))
            .encode()
        )
    return phrase.encode()


def _iter_excerpts(family: LicenseFamily) -> Iterator[bytes]:
    """Yield sliding-window excerpts of long passages, since these are often only partially quoted."""
    for words in (passage.encode().split() for passage in family.passages):
        if len(words) > 2 * _EXCERPT_WORDS:
            yield from (
                b" ".join(words[i : i + _EXCERPT_WORDS])
                for i in range(len(words) - _EXCERPT_WORDS + 1)
            )


def _sample_background(docs: DataFrame, text: str, limit: int) -> list[bytes]:
    """Sample up to ``limit`` distinct paragraphs from the corpus, truncating each to a bounded size."""

    def sample_paragraph(data: bytes) -> bytes:
        start, stop = Random(len(data)).choice(
            [*iter_paragraph_spans(data)] or [(0, 0)]
        )
        return b" ".join(
            word[:64]
            for word in data[start:stop].split(None, _BACKGROUND_WORDS)[
                :_BACKGROUND_WORDS
            ]
        )

    candidates = docs.filter(
        frames.hash_fraction(frames.utf8(text)) < 2 * limit / max(docs.count(), 1)
    )
    paragraphs = candidates.select(
        frames.map_texts(sample_paragraph, text, "binary").alias("paragraph")
    ).distinct()
    return [
        bytes(row.paragraph)
        for row in paragraphs.orderBy(xxhash64("paragraph")).take(limit)
    ]


def _calibrate_unknown(
    classifier: SoftmaxModel, held_out: Sequence[Example]
) -> SoftmaxModel:
    """Adjust the ``unknown`` bias so its mean probability on held-out examples best matches its observed frequency."""
    logits = np.array(
        [classifier.logits(example.features, example.values) for example in held_out]
    )
    unknown_rate = np.mean([example.label == 0 for example in held_out])
    shifts = np.outer(np.linspace(-2, 2, 81), np.eye(len(classifier.bias))[0])
    best_shift = min(
        shifts,
        key=lambda shift: abs(
            softmax((logits + shift) / classifier.temperature)[:, 0].mean()
            - unknown_rate
        ),
    )
    return replace(classifier, bias=classifier.bias + best_shift)
