"""Split CSV files of any size into sections of a few megabytes, each with the header, for ``csv_files`` to parse.

Spark's text reader distributes a file's lines across tasks, which group them into *chunks*. A task cannot know whether
its first line continues a quoted field, so the first pass computes each chunk's end state for both cases. A window over
that metadata resolves the record boundaries, and the second pass splits only at those boundaries. This lets files and
tables share one parser.

Files in UTF-16 or another encoding whose lines cannot be decoded independently are streamed through a single task for
decoding. They are still parsed in parallel and are never fully loaded into memory.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from churnwell.errors import ConfigurationError, SourceError
from churnwell.operators.groups import union_by_name
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import BOOLEAN, INT, LONG, STRING, struct
from churnwell.session import (
    materialize,
    create_isolated_session,
    add_package_to_worker_path,
)
from churnwell.sources import files

CHUNK_BYTES = 4 * 2**20
MAX_HEADER_BYTES = 2**20

# Result of scanning a chunk from a given quote state: whether it ends inside quotes, how many records end in it, and
# its lead (the text through the end of the first record). The lead text is stored only near the start of a file,
# where it may be the header.
_PARSE_STATE_SCHEMA = struct(
    ends_quoted=BOOLEAN, records=LONG, lead_length=INT, lead=STRING
)
_CHUNK_SCHEMA = struct(
    object_key=STRING,
    file_size=LONG,
    split=LONG,
    piece_no=LONG,
    n_bytes=LONG,
    error=STRING,
    if_unquoted=_PARSE_STATE_SCHEMA,
    if_quoted=_PARSE_STATE_SCHEMA,
    text=STRING,
)
_CHUNK_KEY_COLS = ["object_key", "split", "piece_no", "n_bytes"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_WHOLE, _LEAD, _REST = "whole", "lead", "rest"

# A quote starts a quoted field only if it is the field's first character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_COMPLETE_RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
_SPLITTABLE_ENCODINGS = re.compile(r"utf-8|ascii|iso8859-\d+|cp125\d")


def read_objects(
    spark: SparkSession,
    location: str,
    encoding: str = "utf-8",
    source_name: str = "",
    strict_decoding: bool = False,
) -> DataFrame:
    """Read CSV files from a local or object-store location as source objects, one row per section.

    A file that cannot be decoded produces a single row with ``error`` set, or raises if ``strict_decoding`` is true.
    """
    chunks_df = _read_chunks(spark, location, encoding)
    plan_df = materialize(
        _plan_sections(_resolve_quote_state(chunks_df.drop("text")), encoding)
    )
    valid_df = plan_df.where(col("error").isNull())
    errors_df = plan_df.select("object_key", "error").dropna().distinct()
    if strict_decoding and (error_row := errors_df.first()):
        raise SourceError(f"{error_row['object_key']} is not in {encoding}")
    long_header_file, has_multipart_sections = valid_df.agg(
        F.min(when(col("overlong"), col("object_key"))), F.max("shared")
    ).first()
    if long_header_file:
        raise SourceError(
            f"the header of {long_header_file} does not end within {MAX_HEADER_BYTES} bytes"
        )

    parts_df = chunks_df.select(*_CHUNK_KEY_COLS, "text").join(
        broadcast_if_small(plan_df), _CHUNK_KEY_COLS, "left"
    )
    file_changed_error = raise_error(
        concat("object_key", lit(" changed while it was being read"))
    )
    parts_df = parts_df.where(
        when(col("section").isNull(), file_changed_error).otherwise(
            col("error").isNull()
        )
    )
    text = when(col("unterminated"), left("text", length("text") - 1)).otherwise(
        col("text")
    )
    lead = left(text, "lead_length")
    rest = substr(text, col("lead_length") + 1)
    part_text = (
        when(col("part") == _LEAD, lead)
        .when(col("part") == _REST, rest)
        .otherwise(text)
    )
    sections_df = parts_df.withColumn("text", concat("prefix", part_text))
    if has_multipart_sections:
        merged_text = array_join(
            sort_array(collect_list(F.struct("split", "piece_no", "text")))["text"], ""
        )
        multipart = sections_df.where("shared").groupBy("object_key", "section")
        multipart = multipart.agg(
            F.min("records_before").alias("records_before"), merged_text.alias("text")
        )
        sections_df = union_by_name([sections_df.where(~col("shared")), multipart])
    return union_by_name([sections_df, errors_df]).select(
        "object_key",
        lit(source_name).alias("source_name"),
        lit("utf-8").alias("text_encoding"),
        col("text").cast("binary").alias("csv_bytes"),
        when(col("section") > 0, col("records_before")).alias("continues_at"),
        "error",
    )


def _read_chunks(spark: SparkSession, location: str, encoding: str) -> DataFrame:
    try:
        is_splittable = (
            _SPLITTABLE_ENCODINGS.fullmatch(codecs.lookup(encoding).name) is not None
        )
    except LookupError as error:
        raise ConfigurationError(str(error)) from error
    # Split size depends on the available cores. Pin it so both passes get the same splits even if executors change.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    reader = create_isolated_session(spark, {_MIN_PARTITIONS_CONF: min_partitions}).read
    lines_df = reader.text(
        files.require_paths(spark, location), lineSep="\n", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        col("value").cast("binary"),
    )
    if not is_splittable:
        by_file_df = lines_df.withColumn(
            "place", monotonically_increasing_id()
        ).repartition("file_path")
        sorted_df = by_file_df.sortWithinPartitions(
            "file_path", "file_block_start", "place"
        )
        lines_df = sorted_df.withColumn("file_block_start", lit(0))
    arrow_schema = to_arrow_schema(_CHUNK_SCHEMA)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, file_size, split), blocks in groupby(
            _group_consecutive_lines(batches), itemgetter(0)
        ):
            chunks = _decode_chunks(
                map(itemgetter(1), blocks),
                encoding,
                split,
                None if is_splittable else file_size,
            )
            for chunk_no, chunk in enumerate(chunks):
                metadata = {
                    "object_key": path,
                    "file_size": file_size,
                    "split": split,
                    "piece_no": chunk_no,
                }
                yield pa.RecordBatch.from_pylist([metadata | chunk], arrow_schema)

    add_package_to_worker_path(spark)
    chunks_df = lines_df.mapInArrow(build_chunks, _CHUNK_SCHEMA).withColumn(
        "object_key", files.decode_file_path(col("object_key"))
    )
    return (
        chunks_df
        if is_splittable
        else materialize(chunks_df.repartition(*_CHUNK_KEY_COLS))
    )


def _group_consecutive_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Concatenate consecutive lines from the same split into byte blocks, restoring their line feeds."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("file_path", "file_block_start")
        )
        start = 0
        for end in sorted(set().union(*run_ends)):
            split_key = tuple(column[start].as_py() for column in batch.columns[:3])
            yield split_key, b"\n".join([*batch["value"][start:end].to_pylist(), b""])
            start = end


def _decode_chunks(
    blocks: Iterable[bytes], encoding: str, offset: int, file_size: int | None
) -> Iterator[dict]:
    """Decode byte blocks into chunks of complete lines. If ``file_size`` is given, drop a line feed added past EOF."""
    decoder = codecs.getincrementaldecoder(encoding)()
    buffer = []
    n_bytes = 0
    try:
        for block in blocks:
            block = (
                block[:-1] if offset + n_bytes + len(block) - 1 == file_size else block
            )
            buffer.append(decoder.decode(block))
            n_bytes += len(block)
            if n_bytes >= CHUNK_BYTES and "\n" in buffer[-1]:
                text, _, remainder = "".join(buffer).rpartition("\n")
                yield _describe(f"{text}\n", offset, n_bytes)
                buffer, offset, n_bytes = [remainder], offset + n_bytes, 0
        buffer.append(decoder.decode(b"", final=True))
        if n_bytes or any(buffer):
            yield _describe("".join(buffer), offset, n_bytes)
    except UnicodeError as error:
        yield {"n_bytes": n_bytes, "error": str(error)}


def _describe(text: str, offset: int, n_bytes: int) -> dict:
    content = text if offset else text.removeprefix("\ufeff")
    lines = content.split("\n")

    def scan(in_quotes: bool) -> dict:
        n_records, n_lead_lines = 0, len(lines)
        for line_no, line in enumerate(lines, 1):
            if '"' in line:
                in_quotes = not _COMPLETE_RECORD_PATTERN.fullmatch(
                    f'"{line}' if in_quotes else line
                )
            if not in_quotes and line not in ("", "\r"):
                n_records, n_lead_lines = n_records + 1, (
                    n_lead_lines if n_records else line_no
                )
        lead_length = sum(map(len, lines[:n_lead_lines])) + n_lead_lines
        lead = content[:lead_length] if offset < MAX_HEADER_BYTES else None
        return {
            "ends_quoted": in_quotes,
            "records": n_records,
            "lead_length": lead_length,
            "lead": lead,
        }

    # A file never starts inside quotes.
    unquoted = scan(False)
    return {
        "n_bytes": n_bytes,
        "text": text,
        "if_unquoted": unquoted,
        "if_quoted": scan(True) if offset else unquoted,
    }


def _resolve_quote_state(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's initial state (``starts_quoted``), matching scan result (``reading``) and ``records_before``.

    A chunk either ends in a fixed quote state regardless of its initial state, preserves that state, or toggles it.
    """
    running_window = Window.partitionBy("object_key").orderBy("split", "piece_no")
    end_if_unquoted = col("if_unquoted.ends_quoted")
    end_if_quoted = col("if_quoted.ends_quoted")
    base_state = last(
        when(end_if_unquoted == end_if_quoted, end_if_unquoted != col("turned")),
        ignorenulls=True,
    ).over(running_window)
    return (
        chunks_df.withColumn(
            "turned",
            count_if(end_if_unquoted & ~end_if_quoted).over(running_window) % 2 == 1,
        )
        .withColumn("ends_quoted", base_state.eqNullSafe(True) != col("turned"))
        .withColumn("starts_quoted", lag("ends_quoted", 1, False).over(running_window))
        .withColumn(
            "reading",
            when(col("starts_quoted"), col("if_quoted")).otherwise(col("if_unquoted")),
        )
        .withColumn(
            "records_before",
            F.sum("reading.records").over(running_window) - col("reading.records"),
        )
    )


def _plan_sections(df: DataFrame, encoding: str) -> DataFrame:
    """Assign each chunk part a ``section`` and a ``prefix``, and flag sections with multiple parts as ``shared``.

    A chunk is one part unless its lead completes a record from an earlier chunk. It then splits into lead and rest.
    """
    needs_split = col("starts_quoted") & (col("reading.records") > 0)
    df = df.withColumn(
        "part", explode(when(needs_split, lit([_LEAD, _REST])).otherwise(lit([_WHOLE])))
    )
    is_rest = col("part") == _REST
    df = df.withColumn("records_before", col("records_before") + is_rest.cast("int"))

    file_window = Window.partitionBy("object_key")
    chunk_position = F.struct("split", "piece_no")
    running_window = file_window.orderBy("split", "piece_no", is_rest)
    in_header = col("records_before") == 0
    starts_section = (is_rest | ~col("starts_quoted")) & ~in_header
    header_parts = collect_list(
        when(in_header, F.struct("split", "piece_no", "reading.lead"))
    ).over(file_window)

    # The text reader strips a UTF-8 BOM and does not report a trailing line feed, so infer both from the byte count.
    size_diff = F.sum(when(~is_rest, col("n_bytes"))).over(file_window) - col(
        "file_size"
    )
    bom = when(
        size_diff.isin(-3, -2), codecs.BOM_UTF8.decode(encoding, "ignore")
    ).otherwise("")
    header = concat(bom, array_join(sort_array(header_parts)["lead"], ""))
    prev_section = lag("section").over(running_window)
    next_section = F.lead("section").over(running_window)
    return df.withColumn(
        "section", count_if(starts_section).over(running_window)
    ).select(
        *_CHUNK_KEY_COLS,
        "records_before",
        "section",
        "part",
        "reading.lead_length",
        (
            prev_section.eqNullSafe(col("section"))
            | next_section.eqNullSafe(col("section"))
        ).alias("shared"),
        when(starts_section, header)
        .when(prev_section.isNull(), bom)
        .otherwise("")
        .alias("prefix"),
        (
            (chunk_position == F.max(chunk_position).over(file_window))
            & size_diff.isin(1, -2)
        ).alias("unterminated"),
        (in_header & col("reading.lead").isNull()).alias("overlong"),
        F.min("error").over(file_window).alias("error"),
    )
