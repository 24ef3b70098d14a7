"""Feature store with an offline and an online table, both keyed by customer."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from itertools import batched, dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, element_at, lit
from pyspark.sql.types import StructType

from churnwell.errors import ConfigurationError, DataQualityError
from churnwell.functions.checksums import content_checksum, data_version
from churnwell.functions.documents import row_as_json
from churnwell.operators.groups import max_row_per_key, union_by_name, upsert
from churnwell.operators.quality import missing_values
from churnwell.operators.snapshots import MAX_SNAPSHOTS, SnapshotSeries
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    FEATURE_TABLE_SCHEMA,
    SNAPSHOT_TIME_COL,
    STRING,
    TIMESTAMP,
    require_columns,
    struct,
)
from churnwell.session import (
    collect_bounded,
    run_in_parallel,
    create_local_df,
    materialize,
)
from churnwell.sources.batches import BatchLog, KeyedTable, format_batch_name

OFFLINE, ONLINE = "offline", "online"
TABLE_ROLES = (OFFLINE, ONLINE)

_MERGE_LOG_SCHEMA = struct(step=STRING, feature_created_at=TIMESTAMP, checksum=STRING)


class FeatureStore:
    """Two tables under ``root`` with the same schema. Parquet has no key constraints, so every write is validated."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = FEATURE_TABLE_SCHEMA,
        key: str = CUSTOMER_ID_COL,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key

    def table(self, role: str = OFFLINE) -> KeyedTable:
        """Return the offline or online table."""
        if role not in TABLE_ROLES:
            raise ConfigurationError(
                f"unknown feature table {role!r}; use one of {TABLE_ROLES}"
            )
        return KeyedTable(self.spark, f"{self.root}/{role}", self.schema, [self.key])

    def create(
        self, seed_df: DataFrame | None = None, seed_role: str = OFFLINE
    ) -> None:
        """Create any missing tables, seeding the ``seed_role`` table with ``seed_df``. Existing ones are unchanged."""
        for role in TABLE_ROLES:
            if not self.table(role).steps():
                should_seed = role == seed_role and seed_df is not None
                df = (
                    self.admit(seed_df)
                    if should_seed
                    else create_local_df(self.spark, [], self.schema)
                )
                self.table(role).replace(df, "created")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, including comments. Raise if a column is missing."""
        require_columns(df, self.schema.names, "data for the feature table")
        return df.select(
            [
                col(field.name)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for field in self.schema
            ]
        )

    def admit(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and raise on null or duplicate keys."""
        conformed_df = self.conform(df)
        self._refuse(
            conformed_df.groupBy(self.key).agg((count("*") > 1).alias("_ambiguous")),
            "repeated",
        )
        return conformed_df

    def merge(
        self,
        df: DataFrame,
        run_id: str,
        roles: Sequence[str] = (OFFLINE,),
        few: bool = False,
    ) -> None:
        """Upsert ``df`` into each table in ``roles``. Matched rows are overwritten, even by null or older values.

        Tables that already have this data from ``run_id`` are skipped, so a retry completes only the unfinished writes.
        If the run previously merged different data, the merge is redone. Set ``few`` for small inputs to write a change
        set instead of rewriting the table.
        """
        source_df, version = run_in_parallel(
            self.spark, [lambda: self.admit(df), lambda: data_version(self.conform(df))]
        )
        for table in map(self.table, roles):
            attempts = _list_run_attempts(table, run_id)
            step = f"{run_id}@{len(attempts)}@{version}"
            if few and not attempts:
                table.upsert(source_df, step)
            elif not (attempts and attempts[-1].endswith(version)):
                # Roll back earlier attempts only if no other run has merged since, so no other run's changes are lost.
                rollback_step = (
                    attempts[0]
                    if attempts and table.steps()[-len(attempts) :] == attempts
                    else None
                )
                table.replace(
                    self.conform(
                        upsert(table.read(before=rollback_step), source_df, [self.key])
                    ),
                    step,
                )

    def before(self, run_id: str, role: str = OFFLINE) -> DataFrame:
        """Read a table as it was before the first merge by ``run_id``."""
        table = self.table(role)
        return table.read(before=next(iter(_list_run_attempts(table, run_id)), None))

    def catch_up(
        self, snapshots_df: DataFrame, role: str = OFFLINE, snapshots_per_step: int = 32
    ) -> None:
        """Merge a backlog of snapshots in order, starting at the oldest that is unmerged or changed since its merge.

        The latest snapshot containing a key determines its row, so several snapshots are merged per table rewrite.
        Exact duplicates are dropped; conflicting rows for the same key within a snapshot raise an error.
        """
        table = self.table(role)
        series = SnapshotSeries(
            self.conform(snapshots_df).dropna(subset=SNAPSHOT_TIME_COL)
        )
        merge_log = BatchLog(
            self.spark, f"{self.root}/merged_snapshots/{role}", _MERGE_LOG_SCHEMA
        )
        checksums_df = series.rows.groupBy(SNAPSHOT_TIME_COL).agg(
            content_checksum(row_as_json(self.schema.names))
        )
        checksums = dict(collect_bounded(checksums_df, MAX_SNAPSHOTS, "snapshots"))
        merged_checksums = _get_merged_checksums(merge_log, table)
        backlog = list(
            dropwhile(
                lambda ts: merged_checksums.get(ts) == checksums[ts], sorted(checksums)
            )
        )

        values = F.struct(
            *(
                name
                for name in self.schema.names
                if name not in (self.key, SNAPSHOT_TIME_COL)
            )
        )
        for snapshot_times in batched(backlog, snapshots_per_step):
            versions_df = materialize(
                series.taken_at(snapshot_times)
                .groupBy(self.key, SNAPSHOT_TIME_COL)
                .agg(
                    F.max(values).alias("_values"),
                    (F.min(values) != F.max(values)).alias("_ambiguous"),
                )
            )
            self._refuse(versions_df, "conflicting")
            latest_df = max_row_per_key(
                versions_df.select(self.key, SNAPSHOT_TIME_COL, "_values.*"),
                [self.key],
                [SNAPSHOT_TIME_COL],
            )
            step = f"catch_up_{format_batch_name(len(table.steps()))}_{uuid.uuid4().hex[:8]}"
            log_entries = (
                {"step": step, SNAPSHOT_TIME_COL: ts, "checksum": checksums[ts]}
                for ts in snapshot_times
            )
            merge_log.append(
                create_local_df(self.spark, log_entries, _MERGE_LOG_SCHEMA).coalesce(1),
                step,
            )
            table.replace(
                self.conform(upsert(table.read(), latest_df, [self.key])), step
            )

    def describe(self) -> DataFrame:
        """Return one row per table and stored column, with its type, description and missing-value count."""
        return union_by_name([self._describe(role) for role in TABLE_ROLES])

    def _describe(self, role: str) -> DataFrame:
        table = self.table(role)
        schema = table.stored_schema()
        ordinal = array_position(lit(schema.names), col("column_name")).cast("int")
        return missing_values(table.read()).select(
            lit(role).alias("table_role"),
            "column_name",
            ordinal.alias("column_no"),
            element_at(
                lit([field.dataType.simpleString() for field in schema]), ordinal
            ).alias("data_type"),
            (col("column_name") == self.key).alias("is_key"),
            element_at(
                lit([field.metadata.get("comment", "") for field in schema]), ordinal
            ).alias("description"),
            col("total_rows").alias("row_count"),
            "missing_count",
        )

    def _refuse(self, keys_df: DataFrame, violation: str) -> None:
        invalid_keys = [
            row[self.key]
            for row in keys_df.filter(col(self.key).isNull() | col("_ambiguous")).take(
                5
            )
        ]
        if invalid_keys:
            raise DataQualityError(
                f"null or {violation} {self.key} in feature rows, such as {invalid_keys}"
            )


def _list_run_attempts(table: KeyedTable, run_id: str) -> list[str]:
    return [step for step in table.steps() if step.startswith(f"{run_id}@")]


def _get_merged_checksums(
    merge_log: BatchLog, table: KeyedTable
) -> dict[datetime, str]:
    """Return the checksum of each merged snapshot that has not since been overwritten by an older snapshot.

    Log entries are ignored unless their step was committed to the table.
    """
    checksums: dict[datetime, str] = {}
    if steps := sorted(set(merge_log.batches()) & set(table.steps())):
        for _, ts, checksum in (
            merge_log.read(steps).orderBy("step", SNAPSHOT_TIME_COL).toLocalIterator()
        ):
            while checksums and next(reversed(checksums)) >= ts:
                checksums.popitem()
            checksums[ts] = checksum
    return checksums
