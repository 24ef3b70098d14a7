"""Tests for language identification: held-out accuracy and optimizer properties."""

from __future__ import annotations

from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from churnwell.llm import language, queries
from churnwell.llm.language import fit_language_model, identify_language, ngram_counts
from churnwell.llm.softmax import Example, Ftrl
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_df,
    generate_edge_case_corpus,
    generate_text,
    write_corpus,
)
from tests.made_up import make_df


def generate_noisy_examples(seed: int, count: int) -> list[Example]:
    """Generate examples where feature 0 or 1 predicts the label 80% of the time; all other features are noise."""
    rng, examples = np.random.default_rng(seed), []
    for label in rng.integers(2, size=count):
        features = np.append(
            2 + rng.choice(200, 5, replace=False),
            label if rng.random() < 0.8 else 1 - label,
        )
        examples.append(Example(label, features, np.ones(6, np.float32)))
    return examples


def test_l1_penalty_prunes_uninformative_features():
    sparse, dense = (
        Ftrl(alpha=0.1, beta=1, l1=l1).fit(generate_noisy_examples(0, 1_000), 202, 2)
        for l1 in (15, 0)
    )
    assert (
        sparse.rows[:2].all() and len(sparse.weights) < 20 and len(dense.weights) == 203
    )


def test_temperature_scaling_calibrates_confidence():
    overfitted = Ftrl(epochs=10).fit(generate_noisy_examples(0, 300), 202, 2)
    calibrated = overfitted.calibrated(generate_noisy_examples(1, 1_000))
    test_examples = generate_noisy_examples(2, 2_000)

    def compute_overconfidence(model):
        predictions = [
            (model.probabilities(features, values), label)
            for label, features, values in test_examples
        ]
        return np.mean(
            [probs.max() - (probs.argmax() == label) for probs, label in predictions]
        )

    assert (
        abs(compute_overconfidence(calibrated)) < 0.04
        and compute_overconfidence(overfitted) > 0.15
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = ngram_counts(generate_text(1, 300, "bb"))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 50)
    np.testing.assert_array_equal(ngram_counts(generate_text(1, 300, "bb")), expected)


def test_classifies_held_out_documents_and_marks_texts_without_letters_undetermined(
    spark, corpus_dir
):
    docs = {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    rows = queries.language_id(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert (
            row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, docs[row.doc_id]["text"] or "")
        )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"]
        for row in rows
        if row.held_out and docs[row.doc_id]["lang"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, odd_dir, tmp_path
):
    relabelled = [
        (
            doc_id,
            text,
            "zz" if crc32(str(doc_id).encode()) % 3 == 1 else lang,
            "elsewhere",
            0,
        )
        for doc_id, text, lang, *_ in reversed(generate_edge_case_corpus()["documents"])
    ]
    predictions = queries.language_id(
        spark, write_corpus(tmp_path, {"documents": relabelled})
    )
    assert_rows(predictions, queries.language_id(spark, odd_dir).collect())


def test_handles_one_or_no_language_with_duplicate_rows_and_column_collisions(spark):
    docs = make_edge_case_df(
        spark, generate_text(1, 30), "lang", "label", "score", "_record"
    )
    predictions = identify_language(docs, fit_language_model(docs)).select(
        "lang_pred", "score", "label", "_record"
    )
    assert_rows(
        predictions,
        [("mine", 1.0, "mine", "mine")] * 4 + [("und", 0.0, "mine", "mine")],
    )

    untrained_model = fit_language_model(docs.withColumn("lang", lit(None)))
    assert_rows(
        identify_language(docs, untrained_model)
        .filter(untrained_model.accepts())
        .select("lang_pred"),
        [("und",)] * 5,
    )


def test_learns_language_with_only_duplicate_documents(spark):
    rows = [(generate_text(0, 40, "bb"), "bb")] * 2_000 + [
        (generate_text(seed, 40), "aa") for seed in range(50)
    ]
    model = fit_language_model(
        make_df(spark, rows, "text string, lang string"), max_training_docs=10
    )
    assert [
        model.predict(generate_text(99, 40, lang).encode())[0] for lang in ("aa", "bb")
    ] == ["aa", "bb"]


def test_training_sample_is_limited_by_bytes_and_independent_of_partitioning(spark):
    rows = [
        (generate_text(seed, 2_000, lang), lang)
        for seed in range(40)
        for lang in ("aa", "bb")
    ]
    docs = make_df(spark, rows, "text string, lang string")
    optimizer = Mock(wraps=Ftrl())
    single_partition_model, multi_partition_model = (
        fit_language_model(
            docs.repartition(n_partitions),
            optimizer=optimizer,
            max_training_bytes=60_000,
        )
        for n_partitions in (1, 7)
    )
    sizes = [
        example.features.nbytes + example.values.nbytes
        for example in optimizer.fit.call_args.args[0]
    ]
    assert 30_000 < sum(sizes) < 60_000 + 4 * max(sizes)
    np.testing.assert_array_equal(
        single_partition_model.classifier.weights,
        multi_partition_model.classifier.weights,
    )
    assert [
        single_partition_model.predict(generate_text(99, 40, lang).encode())[0]
        for lang in ("aa", "bb")
    ] == ["aa", "bb"]


def test_training_sample_covers_all_languages_when_limited_to_one_document_each(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (f"{letter * 6} {index}", letter) for letter in letters for index in range(200)
    ]
    model = fit_language_model(
        make_df(spark, rows, "text string, lang string"), max_training_docs=len(letters)
    )
    assert (
        "".join(model.predict(letter.encode() * 6)[0] for letter in letters) == letters
    )
