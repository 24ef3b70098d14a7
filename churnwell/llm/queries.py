"""Queries that run each corpus operator with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``pages``
(page_id, url), as ``<name>.parquet``. Results contain counts and hashes instead of text, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from churnwell.llm import quality
from churnwell.llm.decontamination import find_contamination
from churnwell.llm.frames import utf8
from churnwell.llm.language import fit_language_model, identify_language
from churnwell.llm.licenses import MIN_SIMILARITY, fit_license_model, scan_licenses
from churnwell.llm.packing import pack_documents
from churnwell.llm.repeats import PASSAGE_WORDS, remove_repeats
from churnwell.llm.sharding import assign_shards
from churnwell.llm.simhash import find_near_duplicate_groups
from churnwell.llm.token_files import read_token_files, write_token_files
from churnwell.llm.urls import ALLOW, BLOCK, apply_url_rules
from churnwell.schemas import STRING, struct
from churnwell.session import create_local_df, new_run_dir
from churnwell.sources import files
from churnwell.sources.tables import read_parquet

N_SHARDS = 8

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark`` or ``pages`` table."""
    return read_parquet(
        spark,
        f"{files.escape_glob(data_dir)}/{table_name}.parquet",
        _REQUIRED_COLUMNS[table_name],
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a hash of the remaining text.

    A passage of over 50 words is retained if it is shorter than 400 bytes. ``n_repeated_words`` counts the words in all
    repeated passages of over 50 words, whether or not they were removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    n_bytes = octet_length(utf8("text")).cast("long")
    n_words = aggregate(
        "repeated_words",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(docs, min_words=PASSAGE_WORDS, cut_words=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_id_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and token ID checksum."""
    output_dir = output_dir or new_run_dir(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), output_dir)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_docs = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), measures=measures
    )
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    base_failed = (col("n_words") < quality.MIN_WORDS) | is_repetitive
    return evaluated_docs.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive confirmed license, its probability and all license families mentioned."""
    docs = read_corpus_table(spark, data_dir, "documents")
    confirmed_findings = F.filter(
        "license_findings", lambda finding: finding["similarity"] >= MIN_SIMILARITY
    )
    strictest_findings = F.filter(
        confirmed_findings, lambda finding: finding["family"] == col("license")
    )
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        "license",
        "license_terms",
        array_max(strictest_findings["probability"]).alias("probability"),
        array_join("licenses", ",").alias("licenses"),
        _array_size("license_findings").alias("n_predicted"),
        _array_size(confirmed_findings).alias("n_confirmed"),
    )


def feistel_sharding(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle.

    Shards are balanced by row count (``rows``). Changing the shard count reassigns all rows, so ``grown_shard`` is null.
    """
    text = utf8("text")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs, n_shards).select(
        *docs.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict (``allow`` if no rule matches)."""
    schema = struct(host=STRING, path=STRING, verdict=STRING)
    rules = create_local_df(
        spark, (dict(zip(schema.names, rule)) for rule in URL_RULES), schema
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence of up to 4,096 tokens with its length bucket, batch and packed token ID checksum."""
    packed = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return packed.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
