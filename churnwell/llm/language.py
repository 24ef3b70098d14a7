"""Language identification by logistic regression on the TF-IDF of hashed character n-grams.

Document frequencies are computed over all labelled documents, while the weights are fitted on a bounded sample.
Prediction reads each full text once and requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
)

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.softmax import Example, Ftrl, SoftmaxModel
from churnwell.session import collect_bounded

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_TRAINING_DOCS = 3_000
MAX_TRAINING_BYTES = 128 * 2**20
LONGEST_NGRAM = 4
FEATURE_BITS = 18

# Excerpt lengths in words. A few n-grams suffice to classify full documents, so excerpts train for short texts too.
_EXCERPT_WORDS = (2, 5, 16)
_CALIBRATE_ONE_IN = 5
# Extra texts sampled on top of twice the quota, so sampling variance does not leave small quotas unfilled.
_SPARE_DRAWS = 32
_CHARACTERS_AT_ONCE = 2**18
_MULTIPLIER = np.uint32(0x9E3779B1)
# Table for bytes.translate that maps non-letter ASCII characters to spaces.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. Without training data, it has no languages and no classifier."""

    languages: tuple[str, ...] = ()
    idf: np.ndarray | None = None
    classifier: SoftmaxModel | None = None

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability. Ties go to the first language by name."""
        normalized = _normalize(text)
        if self.classifier is None or not any(map(str.isalpha, normalized)):
            return UNDETERMINED, 0.0
        probabilities = self.classifier.probabilities(*_tf_idf(normalized, self.idf))
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def accepts(self, min_score: float = MIN_SCORE) -> Column:
        """Build a filter for confident ``identify_language`` results. A model without languages accepts all rows."""
        return (
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
            if self.languages
            else lit(True)
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_training_docs: int = MAX_TRAINING_DOCS,
    optimizer: Ftrl = Ftrl(),
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Fit a model on labelled documents that contain at least one letter, using only the text and label columns.

    The weights and temperature are fitted on at most ``max_training_docs`` distinct texts, sampled by hash with an
    equal quota per language. Having more languages than that limit is an error. A book-length text's vector can take
    megabytes, so sampling for a language stops once its vectors reach an equal share of ``max_training_bytes``. The
    model does not depend on row order or partitioning.
    """
    if max_training_docs < 1 or max_training_bytes < 1:
        raise ConfigurationError(
            "max_training_docs and max_training_bytes must be at least 1"
        )
    valid_docs = docs.filter(col(label).isNotNull() & col(text).rlike(r"\p{L}"))
    labelled = valid_docs.select(
        col(label).cast("string").alias("label"), frames.utf8(text).alias("text")
    )
    counts = labelled.groupBy("label").agg(
        F.count("*").alias("docs"), approx_count_distinct("text").alias("texts")
    )
    label_stats = collect_bounded(counts, max_training_docs, "languages")
    if not label_stats:
        return LanguageModel()
    text_counts = {row.label: row.texts for row in label_stats}
    languages = tuple(sorted(text_counts))
    n_docs = sum(row.docs for row in label_stats)
    idf = (np.log((1 + n_docs) / (1 + _document_frequencies(labelled))) + 1).astype(
        np.float32
    )

    sample = _sample_per_language(
        labelled, text_counts, max_training_docs // len(text_counts)
    )
    vectors = _vectorize_sample(
        sample, idf, max_training_bytes / len(text_counts)
    ).toArrow()
    training, held_out = [], []
    order = pc.sort_indices(
        vectors, [(name, "ascending") for name in ("rank", "label", "part")]
    )
    for row_idx in order.to_pylist():
        rank, language, _, features, values = (
            column[row_idx] for column in vectors.columns
        )
        example = Example(
            languages.index(language.as_py()),
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        (training if rank.as_py() % _CALIBRATE_ONE_IN else held_out).append(example)
    return LanguageModel(
        languages,
        idf,
        optimizer.fit(training, len(idf), len(languages)).calibrated(held_out),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Model size is bounded by its ``2**FEATURE_BITS`` features, regardless of corpus size.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = frames.map_texts(
        lambda value: model_bc.value.predict(value),
        text,
        "lang_pred string, score double",
    )
    return frames.with_struct_fields(docs, prediction)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature indices in ascending order, and their counts."""
    if len(text) <= _CHARACTERS_AT_ONCE:
        return np.unique(_ngrams(text, 0), return_counts=True)
    starts = range(0, len(text), _CHARACTERS_AT_ONCE)
    counts = sum(
        np.bincount(_ngrams(text, start), minlength=2**FEATURE_BITS) for start in starts
    )
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _ngrams(text: str, start: int) -> np.ndarray:
    """Return the hashed feature indices of the n-grams that begin in the block at ``start``."""
    codes = np.frombuffer(
        text[start : start + _CHARACTERS_AT_ONCE + LONGEST_NGRAM - 1].encode(
            "utf-32-le"
        ),
        "<u4",
    )
    by_order = [codes * _MULTIPLIER]
    for offset in range(1, LONGEST_NGRAM):
        by_order.append((by_order[-1][:-1] ^ codes[offset:]) * _MULTIPLIER)
    return (
        np.concatenate([hashes[:_CHARACTERS_AT_ONCE] for hashes in by_order])
        >> (32 - FEATURE_BITS)
    ).view(np.int32)


def _normalize(text: bytes) -> str:
    return f" {text.translate(_LETTERS).decode(errors='replace').lower()} "


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalized TF-IDF vector with log-scaled term frequencies."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Count the documents containing each feature. Each task emits one count per feature, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**FEATURE_BITS, np.int64)
        for (text,) in frames.iter_rows(batches):
            counts[ngram_counts(_normalize(text))[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts = frames.map_batches(
        labelled.select("text"), count_partition, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["docs"].to_numpy(), 2**FEATURE_BITS
    )


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the texts with the smallest hashes per language, keeping each language in one partition in ``rank`` order.

    ``text_counts`` holds approximate distinct counts, so about twice the quota is shuffled regardless of duplicates.
    """
    sample_size = 2 * quota + _SPARE_DRAWS
    fractions = create_map(
        *(
            lit(value)
            for language, count in text_counts.items()
            for value in (language, sample_size / count)
        )
    )
    candidates = labelled.withColumn("draw", frames.hash_fraction("text")).filter(
        col("draw") < fractions[col("label")]
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        candidates.distinct()
        .select(rank.alias("rank"), "label", "text")
        .filter(col("rank") <= quota)
    )


def _vectorize_sample(
    sample: DataFrame, idf: np.ndarray, bytes_per_language: float
) -> DataFrame:
    """Vectorize each text and its excerpts, skipping a language's remaining texts once it reaches its byte limit."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bytes_used: Counter[str] = Counter()
        for rank, label, text in frames.iter_rows(batches):
            if bytes_used[label] >= bytes_per_language:
                continue
            parts = [_normalize(text)]
            words, rng = parts[0].split(), Random(rank)
            for length in _EXCERPT_WORDS:
                if length < len(words):
                    start = rng.randrange(len(words) - length + 1)
                    parts.append(f" {' '.join(words[start : start + length])} ")
            for part_idx, part in enumerate(parts):
                features, values = _tf_idf(part, idf)
                bytes_used[label] += features.nbytes + values.nbytes
                yield rank, label, part_idx, features, values

    schema = (
        "rank int, label string, part int, features array<int>, values array<float>"
    )
    return frames.map_to_rows(sample, vectorize, schema, batch_rows=512)
