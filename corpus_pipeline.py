"""From raw documents to training batches: language ID, near duplicates, repeated passages, benchmarks, packing.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages but the last
preserve the input schema and pass extra columns through unchanged. Empty input produces empty output.

    spark-submit corpus_pipeline.py <data directory> <output directory> [--resume]
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, unix_micros, when

from churnwell.functions.checksums import data_version
from churnwell.llm.decontamination import find_contamination
from churnwell.llm.language import fit_language_model, identify_language
from churnwell.llm.packing import pack_documents
from churnwell.llm.queries import read_corpus_table
from churnwell.llm.repeats import PASSAGE_WORDS, remove_repeats
from churnwell.llm.simhash import drop_near_duplicates
from churnwell.operators.groups import union_by_name
from churnwell.session import build_session, new_run_dir
from churnwell.sources import files
from churnwell.sources.tables import publish, read_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang``, then drop texts with no letters or a top probability below 0.5.

    Documents are not dropped for having a null ``lang``. If ``lang`` is always null, all documents are kept.
    """
    model = fit_language_model(docs)
    return _restore_passthrough_columns(
        identify_language(_alias_passthrough_columns(docs), model).filter(
            model.accepts()
        ),
        docs,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each group. Identical rows also count as duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated passages of at least 400 bytes or over 50 words, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no repeats are unchanged, even if their text is null.
    """
    deduped_df = remove_repeats(
        _alias_passthrough_columns(docs), whole_characters=True, min_words=PASSAGE_WORDS
    )
    is_unchanged = size("removed_spans") == 0
    text = col("kept_bytes").cast("string")
    updated_cols = {
        name: when(is_unchanged, col(name)).otherwise(
            value.cast(docs.schema[name].dataType)
        )
        for name, value in {"text": text, "n_chars": length(text)}.items()
        if name in docs.columns
    }
    return _restore_passthrough_columns(
        deduped_df.filter(is_unchanged | text.rlike(r"\S")).withColumns(updated_cols),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark``. Texts with no words are kept."""
    # Null item ids are not collected, so a passage shared by thousands of items costs no more than any other.
    benchmark_without_ids = read_corpus_table(spark, sf_dir, "benchmark").withColumn(
        "item_id", lit(None)
    )
    contamination_df = find_contamination(
        _alias_passthrough_columns(docs), benchmark_without_ids
    )
    return _restore_passthrough_columns(
        contamination_df.filter(~col("contaminated")), docs
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence, with its document, batch and slot; see ``pack_documents``."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_into_batches),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output`` and reading it back.

    Each completed stage writes a marker with a fingerprint of its input files. With ``resume``, it is skipped unless
    its input or the benchmark has changed, so an interrupted run loses at most one stage of work. Changes to the code
    or the tokenizer are not detected; run without ``resume`` after changing either.
    """
    output = output or new_run_dir(spark, "corpus")
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        marker_path = f"{stage_dir}/_from_{_compute_files_fingerprint(docs, benchmark)}"
        if not (resume and files.exists(spark, marker_path)):
            publish(stage(spark, docs, sf_dir), stage_dir)
            files.touch(spark, marker_path)
        docs = read_parquet(spark, files.escape_glob(stage_dir))
    return docs


def _compute_files_fingerprint(*tables: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the tables' non-empty files. No data columns are read."""
    modified_at = unix_micros("_metadata.file_modification_time").alias("changed")
    metadata_dfs = [
        table.select("_metadata.file_path", "_metadata.file_size", modified_at)
        for table in tables
    ]
    return data_version(union_by_name(metadata_dfs).distinct())


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that columns added by an operator cannot overwrite them."""
    operator_cols = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in operator_cols else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_passthrough_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``result``, undoing the renames made by ``_alias_passthrough_columns``."""
    return result.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's result")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the finished stages whose input is unchanged",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        arguments.tables,
        arguments.output,
        arguments.resume,
    )
