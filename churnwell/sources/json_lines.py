"""Read and validate JSON Lines files.

All functions operate on *staged lines*: rows of ``source_file`` and ``line_text``, read from either
files or a table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from churnwell.errors import SourceError
from churnwell.functions.documents import (
    PARSER_LIMITS,
    as_type,
    beyond_parser_limits,
    get_json_field,
    evaluate_once,
    with_parsed_json,
)
from churnwell.functions.parsing import is_blank
from churnwell.operators.ordering import with_row_number
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import LONG, STRING, struct
from churnwell.session import materialize, spread
from churnwell.sources import files

JSONL_FILE_PATTERN = r".*[.]jsonl"
FILE_CHECKSUM_SCHEMA = struct(
    source_file=STRING, records=LONG, record_bytes=LONG, checksum=STRING
)

MAX_REPORTED_FILES = 1_000
LINES_PER_BLOCK = 256

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_staged_lines(
    spark: SparkSession, root: str, numbered: bool = False
) -> DataFrame:
    """Read the lines of every file under ``root``, with relative file paths. Large files are split across tasks.

    ``numbered`` adds a ``line_no`` column, which requires a sort.
    """
    text_df = spark.read.text(files.require_paths(spark, root), **_TEXT_OPTIONS)
    lines_df = text_df.select(
        _source_file(spark, root),
        _line_text(),
        col("_metadata.file_block_start").alias("_split"),
    )
    if not numbered:
        return lines_df.drop("_split")
    indexed_df = lines_df.withColumn("_place", monotonically_increasing_id())
    return with_row_number(
        indexed_df, "line_no", ["_split", "_place"], ["source_file"]
    ).drop("_split", "_place")


def stream_staged_lines(
    spark: SparkSession, root: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read staged lines as a stream, processing each new file once. See ``read_staged_lines``."""
    files.require_paths(spark, root)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **files.ANY_AGE
    )
    return reader.text(root, **_TEXT_OPTIONS).select(
        _source_file(spark, root), _line_text()
    )


def list_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``source_file`` of every file under ``root`` without opening the files."""
    listing_df = spark.read.load(
        files.require_paths(spark, root), "binaryFile", recursiveFileLookup=True
    )
    return listing_df.select(_source_file(spark, root))


def filter_by_filename(
    lines_df: DataFrame, pattern: str = JSONL_FILE_PATTERN
) -> DataFrame:
    """Return the lines whose ``source_file`` fully matches the regular expression ``pattern``."""
    return lines_df.where(col("source_file").rlike(rf"(?s)\A(?:{pattern})\z"))


def documents(lines_df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse each line into a ``document`` column, which is null unless the line is a single JSON object.

    Blank lines are dropped unless ``keep_blank`` is set. A line that exceeds Spark's JSON parser limits raises an
    error listing those limits instead of being treated as malformed.
    """
    parsed_df = with_parsed_json(
        spread(lines_df if keep_blank else lines_df.where(~is_blank(col("line_text")))),
        "line_text",
    )
    exceeds_limits = col("document").isNull() & beyond_parser_limits(col("line_text"))
    error = raise_error(
        concat(
            "source_file", lit(f" has a line beyond the JSON limits: {PARSER_LIMITS}")
        )
    )
    return parsed_df.withColumn(
        "document",
        evaluate_once(when(exceeds_limits, error).otherwise(col("document"))),
    )


def is_well_formed() -> Column:
    """Return whether a line parsed successfully, or null for a blank line."""
    return when(col("document").isNotNull(), True).when(
        ~is_blank(col("line_text")), False
    )


def line_count_aggregations(well_formed: Column) -> list[Column]:
    """Return aggregate expressions that count ``records`` and ``malformed_lines``."""
    return [
        count_if(well_formed).alias("records"),
        count_if(~well_formed).alias("malformed_lines"),
    ]


def file_verdicts(lines_df: DataFrame) -> DataFrame:
    """Count ``records`` and ``malformed_lines`` for each file with at least one non-blank line."""
    return (
        documents(lines_df)
        .groupBy("source_file")
        .agg(*line_count_aggregations(col("document").isNotNull()))
    )


def parse_and_validate(
    lines_df: DataFrame, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the records from files with no malformed lines, and the per-file validation results.

    The records contain ``source_file`` and ``columns``; the results match ``file_verdicts``. Both come from a
    single parse, which is materialized in the shared directory.
    """
    well_formed = col("document").isNotNull().alias("_well_formed")
    parsed_df = materialize(
        documents(lines_df).select("source_file", well_formed, *columns)
    )
    validation_df = materialize(
        parsed_df.groupBy("source_file").agg(
            *line_count_aggregations(col("_well_formed"))
        )
    )
    malformed_files_df = broadcast_if_small(
        filter_malformed_files(validation_df).select("source_file")
    )
    return (
        parsed_df.join(malformed_files_df, "source_file", "left_anti").drop(
            "_well_formed"
        ),
        validation_df,
    )


def filter_malformed_files(validation_df: DataFrame) -> DataFrame:
    """Filter the output of ``file_verdicts`` to files with at least one malformed line."""
    return validation_df.where(col("malformed_lines") > 0)


def describe_malformed(validation_df: DataFrame) -> str | None:
    """Return an error message listing the malformed files, or ``None`` if there are none."""
    file_names = [
        row["source_file"]
        for row in filter_malformed_files(validation_df)
        .orderBy("source_file")
        .take(MAX_REPORTED_FILES + 1)
    ]
    suffix = " and more" if len(file_names) > MAX_REPORTED_FILES else ""
    return (
        f"malformed JSON lines in {', '.join(file_names[:MAX_REPORTED_FILES])}{suffix}"
        if file_names
        else None
    )


def require_well_formed(validation_df: DataFrame) -> None:
    """Raise a ``SourceError`` listing the affected files if any file has a malformed line."""
    if message := describe_malformed(validation_df):
        raise SourceError(message)


def extract_typed_fields(fields: Mapping[str, DataType]) -> list[Column]:
    """Extract document fields by dotted path as their declared types. ``context.tags`` becomes ``context_tags``."""
    return [
        as_type(get_json_field(col("document"), path), data_type).alias(
            path.replace(".", "_")
        )
        for path, data_type in fields.items()
    ]


def read_jsonl(
    spark: SparkSession, path: str, fields: Mapping[str, DataType]
) -> DataFrame:
    """Read typed rows from JSON Lines files, raising an error if a file is missing or malformed."""
    records_df, validation_df = parse_and_validate(
        read_staged_lines(spark, path),
        F.struct(*extract_typed_fields(fields)).alias("row"),
    )
    require_well_formed(validation_df)
    return records_df.select("row.*")


def compute_file_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute the count, byte size and SHA-256 of each file's non-blank lines, concatenated in ``line_no`` order.

    Hashing is sequential, so each file's bytes stream through a single task in constant memory. The far more
    expensive sorting and concatenation happen beforehand, in blocks distributed across all tasks.
    """
    record = when(~is_blank(col("line_text")), F.struct("line_no", "line_text"))
    sorted_lines = sort_array(collect_list(record))["line_text"]
    blocks_df = lines_df.groupBy(
        "source_file", floor(col("line_no") / LINES_PER_BLOCK).alias("block")
    ).agg(
        count(record).alias("records"),
        array_join(sorted_lines, "").cast("binary").alias("content"),
    )
    result_schema = to_arrow_schema(FILE_CHECKSUM_SCHEMA)

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for source_file, file_blocks in groupby(
            rows, key=lambda row: row["source_file"]
        ):
            digest = hashlib.sha256()
            record_count = 0
            byte_count = 0
            for block in file_blocks:
                digest.update(block["content"])
                record_count = record_count + block["records"]
                byte_count = byte_count + len(block["content"])
            yield pa.record_batch(
                [[source_file], [record_count], [byte_count], [digest.hexdigest()]],
                schema=result_schema,
            )

    partitioned_df = blocks_df.repartition("source_file").sortWithinPartitions(
        "source_file", "block"
    )
    return partitioned_df.mapInArrow(hash_files, FILE_CHECKSUM_SCHEMA)


def _source_file(spark: SparkSession, root: str) -> Column:
    """Return the file path relative to ``root``. It uses only file metadata, so filtering on it prunes files."""
    path = files.decode_file_path(col("_metadata.file_path"))
    prefix = files.qualify_path(spark, root) + "/"
    return (
        when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
        .otherwise(path)
        .alias("source_file")
    )


def _line_text() -> Column:
    return regexp_replace("value", r"\r\z", "").alias("line_text")
