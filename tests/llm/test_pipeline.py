"""Tests that each corpus pipeline stage handles its target documents and leaves the rest unchanged."""

from __future__ import annotations

import re
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from churnwell.llm import frames
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_df,
    reference_token_ids,
    generate_text,
    write_corpus,
)
from tests.stops import stopped_at


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean_docs = {
        10 * seed + n: (generate_text(seed, 120, lang), lang)
        for seed in range(10)
        for n, lang in enumerate(SYLLABLES)
    }
    passage = generate_text(50, 90, "bb")
    benchmark_item = generate_text(51, 30)
    prefix = generate_text(52, 200, "bb")
    suffix = generate_text(53, 200, "bb")
    dirty_docs = {
        100: ("12345 !!!", "aa"),
        101: (None, None),
        102: (clean_docs[0][0], "aa"),
        103: (clean_docs[10][0].upper().replace(" ", "  "), None),
        104: (f"{prefix} ä{passage}ä", "bb"),
        105: (f"Ĥ{passage}ö {suffix}", "bb"),
        106: (passage, "bb"),
        107: (f"{generate_text(54, 100)} {benchmark_item}", "aa"),
    }
    rows = [
        (doc_id, text, lang, "made up", len(text or ""))
        for doc_id, (text, lang) in (clean_docs | dirty_docs).items()
    ]
    data_dir = write_corpus(
        tmp_path, {"documents": rows, "benchmark": [(1, benchmark_item)]}
    )
    packed_rows = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "stages")
    ).collect()

    stage_outputs = [
        pq.read_table(tmp_path / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_dirty_ids = [
        sorted({row["doc_id"] for row in output} - set(clean_docs))
        for output in stage_outputs
    ]
    assert remaining_dirty_ids == [
        [102, 103, 104, 105, 106, 107],
        [104, 105, 106, 107],
        [104, 105, 107],
        [104, 105],
    ]
    expected_docs = clean_docs | {104: (f"{prefix} ", "bb"), 105: (f" {suffix}", "bb")}
    expected_rows = [
        (doc_id, text, lang, "made up", len(text))
        for doc_id, (text, lang) in expected_docs.items()
    ]
    assert_rows([row.values() for row in stage_outputs[-1]], expected_rows)
    assert_rows(
        [
            (row.doc_id, np.frombuffer(row.token_ids, "<u2").tolist())
            for row in packed_rows
        ],
        [
            (doc_id, reference_token_ids(text))
            for doc_id, (text, _) in expected_docs.items()
        ],
    )


def test_empty_corpus_produces_no_batches(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


def test_stages_preserve_colliding_columns_and_handle_duplicate_rows(spark, odd_dir):
    docs = make_edge_case_df(
        spark, "ka lo mi", "lang", "score", "kept_bytes", "contaminated", "carried_2"
    )
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, (4, 4, 5, 5)):
        result = stage(spark, docs, odd_dir)
        rows = result.collect()
        assert (
            result.dtypes == docs.dtypes
            and len(rows) == expected_count
            and set(rows) <= set(docs.collect())
        )


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    stages = {
        name: Mock(side_effect=lambda spark, docs, sf_dir: docs)
        for name in ("first", "second", "third")
    }
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    data_dir = write_corpus(
        tmp_path,
        {"documents": [(1, "ka lo", "aa", "made up", 5)], "benchmark": [(1, "mi ta")]},
    )

    def run_and_get_counts(resume: bool) -> tuple[int, list[int]]:
        result = corpus_pipeline.run(
            spark, data_dir, str(tmp_path / "stages [1]"), resume
        )
        return result.count(), [stage.call_count for stage in stages.values()]

    def add_file(table: str) -> None:
        pq.write_table(
            pq.read_table(tmp_path / f"{table}.parquet"),
            tmp_path / f"{table}.parquet/late.parquet",
        )

    with stopped_at(corpus_pipeline, "publish", call_no=2, after=True):
        run_and_get_counts(resume=False)
    assert (
        run_and_get_counts(resume=True)
        == run_and_get_counts(resume=True)
        == (1, [1, 2, 1])
    )
    add_file("documents")
    assert run_and_get_counts(resume=True) == (2, [2, 3, 2])
    add_file("benchmark")
    assert run_and_get_counts(resume=True) == (2, [3, 4, 3])
    assert run_and_get_counts(resume=False) == (2, [4, 5, 4])


def test_removes_repeated_passages_over_50_words_regardless_of_byte_length(spark):
    # Use short synthetic words so that both passages stay below the 400-byte threshold.
    passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("é", 51), ("b", 50))
    )
    long_word = "".join(map(str, range(200)))
    cases = [
        (f"one {passage} two", "one  two"),
        (f"three\t{passage.replace(' ', ' \n')}", "three\t"),
        (f"{passage} four x{long_word}x", " four xx"),
        (f"y{long_word}y", "yy"),
        (f"five {short_passage} six",) * 2,
        (f"seven {short_passage} eight",) * 2,
        (None, None),
    ]
    docs = spark.createDataFrame(
        [(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string"
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert_rows(deduped_df, [(n, text) for n, (_, text) in enumerate(cases)])


def test_passage_deduplication_uses_one_python_worker_per_task(
    spark, monkeypatch, capsys
):
    materialize_spy = Mock(side_effect=frames.materialize)
    monkeypatch.setattr(frames, "materialize", materialize_spy)
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, make_edge_case_df(spark, generate_text(3, 100)), ""
    )

    def count_python_operators(df) -> int:
        df.select("*").explain()
        return len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out))

    assert (
        max(
            count_python_operators(call.args[0])
            for call in materialize_spy.call_args_list
        )
        == 1
    )
    assert count_python_operators(deduped_df) == 1
