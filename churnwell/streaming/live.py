"""Shared streaming utilities for starting queries, maintaining keyed tables and deduplicating records.

The jobs do not use watermarks, because rows must be counted however late they arrive. Each job stores its
checkpoint and tables under its own ``root`` and identifies writes by micro-batch name. This makes writes
idempotent: a batch replayed after a restart detects its existing output and does not write it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwell.operators.groups import union_by_name
from churnwell.session import create_isolated_session, get_shuffle_partitions
from churnwell.sources.batches import KeyedTable, format_batch_name

LOW_CARDINALITY_STATE_PARTITIONS = 8

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_streaming_session(
    spark: SparkSession, few_keys: bool = False
) -> SparkSession:
    """Create a session for stateful streaming, using RocksDB so that state can exceed the heap size.

    Set ``few_keys`` when key cardinality grows only with elapsed time, to use a small number of state stores
    instead of one per configured shuffle partition. Both settings are fixed when a query first starts.
    """
    num_partitions = (
        min(LOW_CARDINALITY_STATE_PARTITIONS, get_shuffle_partitions(spark))
        if few_keys
        else get_shuffle_partitions(spark)
    )
    return create_isolated_session(
        spark,
        ROCKSDB_STATE_CONFIG | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    root: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with the rows and name of each micro-batch.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it processes the
    available data and stops.
    """
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda rows, batch_id: write_batch(rows, format_batch_name(batch_id))
        )
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def materialize_aggregation(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    root: str,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Materialize a streaming aggregation in ``<root>/table``, upserting only the changed keys.

    ``transform`` is applied to the changed rows before they are written.
    """
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, f"{root}/table", transform(aggregated_df).schema, keys)

    def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
        if batch_name in table.steps():
            # This batch is already committed, but it must still be evaluated to advance the aggregation state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(updates_df), batch_name)

    return LiveTable(
        start(aggregated_df, upsert_batch, root, trigger_interval, "update"), table.read
    )


def apply_counter_deltas(
    table: KeyedTable,
    batch_name: str,
    deltas: Sequence[DataFrame],
    counter_columns: Sequence[str],
) -> DataFrame:
    """Return a small table's updated counters by adding ``deltas`` to their values before the batch."""
    rows = union_by_name([table.read(before=batch_name), *deltas])
    return rows.groupBy(*table.keys).agg(
        *(F.sum(name).alias(name) for name in counter_columns)
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch for writing to multiple tables, and unpersist it on exit."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, dropping duplicates however late they arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be shuffled to one task.
    To limit skew, each task first deduplicates within each Arrow batch of a few thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
