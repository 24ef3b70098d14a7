"""Read the standard tables from a data directory, and write Parquet datasets and JSON reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from churnwell.functions.documents import JSON_OPTIONS
from churnwell.functions.times import format_stamp_column, format_stamp
from churnwell.schemas import (
    SNAPSHOT_TIME_COL,
    SOURCE_TABLES,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    quoted,
    require_columns,
    struct,
)
from churnwell.session import create_local_df
from churnwell.sources import files


def read_parquet(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory, raising an error if it or any of ``required_columns`` is missing."""
    df = spark.read.parquet(*files.require_paths(spark, path))
    require_columns(df, required_columns, path)
    return df


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    stored_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema.

    ``stored_as`` maps output column names to stored names, for renamed columns and any extra columns to read.
    """
    path = f"{files.escape_glob(data_dir)}/{name}.parquet"
    schema = TABLE_SCHEMAS[name]
    column_mapping = {column: column for column in schema.names} | dict(stored_as or {})
    df = read_parquet(spark, path, list(column_mapping.values()))
    if (
        not stored_as
        and df.select(*schema.names).schema.simpleString() == schema.simpleString()
    ):
        return df.select(*schema.names)
    # Spark infers timestamp partition values as timezone-aware, so casting them could shift the time.
    stored_types = {
        field.name: TIMESTAMP if field.dataType == TimestampType() else field.dataType
        for field in df.schema
    }
    target_types = {
        column: stored_types[stored_name]
        for column, stored_name in column_mapping.items()
    }
    target_types |= {field.name: field.dataType for field in schema}
    df = spark.read.schema(struct(**stored_types)).parquet(path)
    return df.select(
        [
            col(quoted(column_mapping[column])).cast(target_types[column]).alias(column)
            for column in column_mapping
        ]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the source tables used to build features: customers, subscriptions and events."""
    return read_tables(spark, data_dir, *SOURCE_TABLES.values())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a standard table as a stream, processing up to ``files_per_batch`` new files per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    schema = TABLE_SCHEMAS[name]
    # A streaming source cannot be a single file path, but it can be a glob that matches only that file.
    pattern = f"{{{name}}}" if files.is_file(spark, path) else name
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, **files.ANY_AGE
    )
    return reader.parquet(f"{files.escape_glob(data_dir)}/{pattern}.parquet").select(
        *schema.names
    )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` with ``df`` and read it back."""
    files.mark_managed_output(df.sparkSession, path)
    df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def publish_if_absent(
    spark: SparkSession, build: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Return the dataset at ``path`` if it is committed and non-empty; otherwise build and publish it."""
    if (
        files.exists(spark, f"{path}/_SUCCESS")
        and not (existing_df := spark.read.parquet(files.escape_glob(path))).isEmpty()
    ):
        return existing_df
    return publish(build(), path)


def publish_snapshots(
    df: DataFrame, path: str, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Overwrite the partitions for ``snapshot_times`` and read them back, leaving other snapshots unchanged."""
    spark = df.sparkSession
    timestamps = [format_stamp(time) for time in snapshot_times]

    def list_part_files(timestamp: str) -> list[str]:
        return files.glob_paths(
            spark, f"{files.escape_glob(path)}/snapshot={timestamp}/part-*"
        )

    files.mark_managed_output(spark, path)
    previous_files_by_snapshot = {
        timestamp: list_part_files(timestamp) for timestamp in timestamps
    }
    snapshots_df = df.withColumn(
        "snapshot", format_stamp_column(col(SNAPSHOT_TIME_COL))
    )
    snapshots_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="snapshot"
    )
    for timestamp, previous_files in previous_files_by_snapshot.items():
        # Dynamic overwrite replaces only partitions that receive rows, so clear stale ones explicitly.
        if previous_files and previous_files == list_part_files(timestamp):
            create_local_df(spark, [], df.schema).write.parquet(
                f"{path}/snapshot={timestamp}", mode="overwrite"
            )

    history_df = spark.read.schema(
        StructType([*df.schema]).add("snapshot", STRING)
    ).parquet(files.escape_glob(path))
    return history_df.filter(col("snapshot").isin(timestamps)).drop("snapshot")


def write_reports(reports_df: DataFrame, path: str) -> None:
    """Overwrite the reports at ``path`` with one nested JSON document per row."""
    files.mark_managed_output(reports_df.sparkSession, path)
    reports_df.write.options(**JSON_OPTIONS).json(path, mode="overwrite")


def read_reports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the reports at ``path``, or return an empty DataFrame if none have been written."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).json(files.escape_glob(path), mode="FAILFAST")
