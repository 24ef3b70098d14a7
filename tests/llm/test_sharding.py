"""Tests that the Feistel shuffle is a reproducible permutation and produces balanced shards."""

from __future__ import annotations

from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnwell.llm import queries
from churnwell.llm.sharding import Permutation, assign_shards, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_df, read_texts
from tests.stops import simulate_executor_loss


def test_permutation_is_bijective_and_round_trips_at_any_size(spark):
    def round_trip(size):
        permuted = spark.range(size).withColumn(
            "position", Permutation(size).forward(col("id"))
        )
        return permuted.withColumns(
            {"size": lit(size), "back": Permutation(size).inverse(col("position"))}
        )

    sizes = (1, 2, 3, 5, 16, 17, 1_025)
    rows = reduce(DataFrame.union, map(round_trip, sizes)).collect()
    assert all(row.back == row.id for row in rows)
    assert sorted((row.size, row.position) for row in rows) == [
        (size, i) for size in sizes for i in range(size)
    ]


def test_inverse_permutation_scales_to_a_trillion_rows(spark):
    permutation = Permutation(10**12 + 1)
    result = spark.range(10**12 - 500, 10**12 + 1).withColumn(
        "row", permutation.inverse(col("id"))
    )
    assert result.filter(
        (permutation.forward(col("row")) != col("id")) | ~col("row").between(0, 10**12)
    ).isEmpty()


def test_sharding_query_balances_eight_shards_without_python_udfs(spark, corpus_dir):
    result = queries.feistel_sharding(spark, corpus_dir)
    texts = read_texts(corpus_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    assert_rows(
        result.select("slot", "shard"),
        [divmod(position, 8) for position in range(len(texts))],
    )


def test_shuffle_depends_on_seed_not_partitioning(spark, as_if_large):
    def collect_positions(df, seed):
        sharded = assign_shards(df, 7, ["id"], seed)
        simulate_executor_loss(spark)
        return np.array(
            [row.slot * 7 + row.shard for row in sharded.orderBy("id").collect()]
        )

    baseline = collect_positions(spark.range(3_000), 1)
    assert (baseline == collect_positions(spark.range(3_000).repartition(5), 1)).all()
    for other in (
        np.arange(3_000),
        np.roll(baseline, 1),
        collect_positions(spark.range(3_000), 2),
    ):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.07


def test_writes_in_slot_order_with_duplicate_rows_null_ids_and_column_collisions(
    spark, tmp_path
):
    docs = make_edge_case_df(spark, "twice", "_position", "shard", "SLOT")
    written = write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    assert_rows(written.drop("shard", "slot"), docs.drop("shard", "slot").collect())
    assert [
        pq.read_table(tmp_path / f"shards/shard={n}")["slot"].to_pylist()
        for n in (0, 1)
    ] == [[0, 1, 2], [0, 1]]
