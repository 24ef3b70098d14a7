"""Shared DataFrame helpers for corpus operators: pass texts to Python workers and attach the results to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from churnwell.schemas import quoted
from churnwell.session import materialize, add_package_to_worker_path

CHUNK_BYTES = 2**21
OUTPUT_ROWS = 8_192


def utf8(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b""))


def document_key(doc_id: str, text: str) -> Column:
    """Build a non-null join key that uses a text hash to distinguish documents with null or duplicate ids."""
    return struct(col(doc_id).alias("id"), xxhash64(utf8(text)).alias("text_hash"))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a number in [0, 1), for deterministic sampling regardless of partitioning."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def row_hash(df: DataFrame, exclude: str | None = None) -> Column:
    """Compute a null-aware row hash, for use as a deterministic tiebreaker between rows with equal keys."""
    columns = [quoted(name) for name in df.columns if name != exclude]
    return xxhash64(to_json(struct(*columns), {"timeZone": "UTC"}))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its upstream shuffle files without waiting for garbage collection."""
    materialized = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply an array-to-array function to a column as an Arrow UDF."""
    add_package_to_worker_path(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(lambda array: func(array), result_type).asNondeterministic()(
        values
    )


def map_text_chunks(
    func: Callable[[list[bytes]], Iterable[Any]], text: str, result_type: str
) -> Column:
    """Apply a function to chunks of whole texts, a few megabytes at a time. It must return one result per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), arrow_type) for chunk in iter_chunks(texts)]
        )

    return apply_arrow_udf(apply, utf8(text), result_type)


def map_texts(func: Callable[[bytes], Any], text: str, result_type: str) -> Column:
    """Apply a function to each text's bytes."""
    return map_text_chunks(lambda texts: map(func, texts), text, result_type)


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield lists of texts in order, flushing each list once it reaches ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after making this package importable on the workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    batch_rows: int = OUTPUT_ROWS,
) -> DataFrame:
    """Like ``map_batches``, but for a function that yields row tuples."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), batch_rows):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return map_batches(df, apply, schema)


def iter_rows(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """Yield rows as tuples, converting only ``step`` rows to Python objects at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, step).columns)
            )


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type in the form used by DDL schema strings."""
    return df.select(column).dtypes[0][1]
