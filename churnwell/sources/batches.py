"""Parquet tables written in named batches, so a job can be safely rerun after failing at any point.

Each write attempt gets its own directory and is committed once Spark writes the ``_SUCCESS`` marker there.
Readers see only committed batches, rewriting a committed batch is a no-op, and nothing is ever deleted.
Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from churnwell.operators.groups import (
    max_row_per_key,
    null_safe_join,
    union_by_name,
    upsert,
)
from churnwell.session import create_local_df
from churnwell.sources import files

_WHOLE, _CHANGES = "whole", "changes"
_ATTEMPT_DIGITS = 8


class BatchLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema

    def batches(self) -> list[str]:
        """Return the sorted names of all committed batches."""
        return sorted(self._finished("*"))

    def has(self, batch: str) -> bool:
        """Return whether ``batch`` is committed."""
        return bool(self._finished(quote(batch, safe="")))

    def next_batch(self) -> str:
        """Return the next batch name for a table with sequentially numbered batches."""
        return _next_batch_name(self.batches())

    def append(self, df: DataFrame, batch: str) -> None:
        """Write ``df`` as ``batch``, unless that batch is already committed."""
        if not self.has(batch):
            writer = df.select(*self.schema.names).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(
                f"{self.root}/batch-{quote(batch, safe='')}-{uuid.uuid4().hex[:_ATTEMPT_DIGITS]}"
            )

    def folders(self, batches: Sequence[str] | None = None) -> list[str]:
        """Return the glob-escaped directories of ``batches``, defaulting to all committed batches."""
        batch_dirs = self._finished(
            quote(batches[0], safe="") if batches and len(batches) == 1 else "*"
        )
        return [
            files.escape_glob(batch_dirs[batch])
            for batch in (batch_dirs if batches is None else batches)
        ]

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read ``batches``, defaulting to all committed batches."""
        if paths := self.folders(batches):
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_local_df(self.spark, [], self.schema)

    def _finished(self, pattern: str) -> dict[str, str]:
        marker_glob = f"{files.escape_glob(self.root)}/batch-{pattern}-{'?' * _ATTEMPT_DIGITS}/_SUCCESS"
        paths = [
            marker.removesuffix("/_SUCCESS")
            for marker in files.glob_paths(self.spark, marker_glob)
        ]
        return {
            unquote(path.rpartition("/batch-")[2].rpartition("-")[0]): path
            for path in paths
        }


class KeyedTable:
    """A table with one row per key, updated through named, idempotent steps.

    Each step writes either a full version or a change set, so a small batch does not have to rewrite a large
    table. Earlier versions are immutable, so an interrupted write leaves the table consistent.
    An instance caches the batch listing on first use and afterwards tracks only its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        max_change_sets: int = 16,
    ) -> None:
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self._log = BatchLog(spark, root, schema)

    def steps(self) -> list[str]:
        """Return the committed steps, oldest first."""
        return [batch.split("-", 2)[2] for batch in self._batches]

    def stored_schema(self) -> StructType:
        """Return the schema stored in the latest batch, including column comments."""
        return self._log.spark.read.parquet(
            *self._log.folders(self._batches[-1:])
        ).schema

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the version preceding step ``before``. ``among`` filters by key before merging."""

        def filter_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if among is None
                else null_safe_join(df, among, self.keys, "left_semi")
            )

        base, change_sets = self._current(before)
        if not change_sets:
            return filter_keys(self._log.read(base))
        changes_df = filter_keys(
            union_by_name(
                [
                    self._log.read([batch]).withColumn("_batch", lit(batch))
                    for batch in change_sets
                ]
            )
        )
        latest_df = (
            max_row_per_key(changes_df, self.keys, ["_batch"])
            if len(change_sets) > 1
            else changes_df
        )
        return upsert(
            filter_keys(self._log.read(base)), latest_df.drop("_batch"), self.keys
        )

    def replace(self, df: DataFrame, step: str) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, _WHOLE, step)

    def upsert(self, df: DataFrame, step: str) -> None:
        """Upsert ``df``, which must have unique keys, compacting first if ``max_change_sets`` has been reached."""
        base, change_sets = self._current()
        if not base:
            self.replace(df, step)
        elif len(change_sets) < self.max_change_sets:
            self._write(df, _CHANGES, step)
        elif step not in self.steps():
            self.replace(self.read(), f"compaction-before-{step}")
            self._write(df, _CHANGES, step)

    @cached_property
    def _batches(self) -> list[str]:
        return self._log.batches()

    def _current(self, before: str | None = None) -> tuple[list[str], list[str]]:
        """Return the latest full version, as a list of at most one batch, and the change sets written after it."""
        base, change_sets = [], []
        for batch in self._batches:
            _, batch_type, step = batch.split("-", 2)
            if step == before:
                break
            base, change_sets = (
                ([batch], []) if batch_type == _WHOLE else (base, [*change_sets, batch])
            )
        return base, change_sets

    def _write(self, df: DataFrame, batch_type: str, step: str) -> None:
        if step not in self.steps():
            batch = f"{_next_batch_name(self._batches)}-{batch_type}-{step}"
            self._log.append(df, batch)
            self._batches.append(batch)


def format_batch_name(batch_number: int) -> str:
    """Zero-pad a batch number so batch names sort in numeric order."""
    return f"{batch_number:010d}"


def _next_batch_name(batches: Sequence[str]) -> str:
    return format_batch_name(int(batches[-1].partition("-")[0]) + 1 if batches else 0)
