"""Parquet-backed history of processed rows, for data too large for the streaming state store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, unix_date
from pyspark.sql.types import StructType

from churnwell.schemas import LONG
from churnwell.session import materialize
from churnwell.sources import files

# Partition value for rows with a null day, far outside the range of valid dates.
_NULL_DAY_SENTINEL = -(2**40)


class PartitionedHistory:
    """A dataset partitioned by day and then by micro-batch, so that lookups scan only the relevant days."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, day: Column
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self._day = coalesce(unix_date(day), lit(_NULL_DAY_SENTINEL))

    def add(self, df: DataFrame, batch_name: str, distinct: bool = False) -> DataFrame:
        """Write and return a batch's rows, deduplicated if ``distinct`` is set. A replay overwrites its partitions."""
        df = df.select(*self.schema.names)
        incoming_df = materialize(df.distinct() if distinct else df)
        files.mark_managed_output(self.spark, self.root)
        partitioned_df = incoming_df.withColumns(
            {"day_no": self._day, "batch_no": lit(int(batch_name))}
        ).hint("rebalance", "day_no")
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root, mode="overwrite", partitionBy=["day_no", "batch_no"])
        return incoming_df

    def near(
        self, incoming_df: DataFrame, batch_name: str, margin_days: int = 0
    ) -> DataFrame | None:
        """Read rows from earlier batches within ``margin_days`` of any day in ``incoming_df``.

        Return ``None`` for the first batch or if no partitions match.
        """
        if not int(batch_name):
            return None
        expanded_days = explode(
            sequence(col("day_no") - margin_days, col("day_no") + margin_days)
        )
        days_df = (
            incoming_df.select(self._day.alias("day_no"))
            .distinct()
            .select(expanded_days)
            .distinct()
        )
        # Safe to collect: there is at most one row per calendar day.
        target_partitions = {f"day_no={day}" for (day,) in days_df.collect()}
        partition_dirs = files.glob_paths(
            self.spark, f"{files.escape_glob(self.root)}/day_no=*"
        )
        matching_dirs = [
            files.escape_glob(path)
            for path in partition_dirs
            if path.rpartition("/")[2] in target_partitions
        ]
        if not matching_dirs:
            return None
        schema = StructType([*self.schema]).add("day_no", LONG).add("batch_no", LONG)
        history_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*matching_dirs)
        )
        return history_df.filter(col("batch_no") < int(batch_name)).select(
            *self.schema.names
        )
