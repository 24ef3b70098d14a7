"""Tests for running totals, quantiles, as-of joins and lookups on groups that span multiple partitions."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_dt_interval, when, xxhash64

from churnwell.errors import SizeLimitError
from churnwell.functions.times import days
from churnwell.operators.asof import asof_join_backward, asof_join_forward
from churnwell.operators.ordering import with_row_number, with_running_aggregates
from churnwell.operators.quantiles import exact_quantiles
from churnwell.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    salted_left_join,
)
from churnwell.session import collect_bounded
from tests.compare import assert_rows
from tests.made_up import make_df, generate_edge_case_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_hot_keys(spark, *keys):
    hashes = make_df(spark, [(key,) for key in keys], "key string").select(
        xxhash64("key")
    )
    return HotKeys(tuple(row[0] for row in hashes.collect()))


def compute_max_partition_fraction(df):
    sizes = [len(partition) for partition in df.rdd.glom().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id").cast("string"))
    time = lit("2025-01-01").cast("timestamp_ntz") + make_dt_interval(secs=col("id"))
    return spark.range(90_000, numPartitions=32).select(
        key.alias("key"), time.alias("time")
    )


def test_running_totals_reset_per_group_including_null_key(spark):
    groups = {"large": range(500), None: range(40), "single": range(1)}
    rows = [
        (group, position, position % 7)
        for group, positions in groups.items()
        for position in positions
    ]
    totals = with_running_aggregates(
        make_df(spark, rows, "g string, place int, n long"),
        {"n": F.sum},
        [desc("place")],
        ["g"],
    )
    expected = []
    for group, positions in groups.items():
        amounts = [position % 7 for position in reversed(positions)]
        expected += [
            (group, *row, sum(amounts))
            for row in zip(reversed(positions), amounts, accumulate(amounts))
        ]
    assert_rows(totals, expected)


def test_row_numbering_distributes_single_group_across_partitions(spark):
    numbered = with_row_number(spark.range(20_000), "number", [desc("id")])
    assert numbered.filter(col("number") != 20_000 - col("id")).isEmpty()
    assert numbered.count() == 20_000
    assert compute_max_partition_fraction(numbered) < 0.25


@given(
    st.lists(
        st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=200
    ),
    st.integers(2, 12),
)
def test_exact_quantiles_match_numpy(spark, values, num_bins):
    rows = [("all", value) for value in [*values, None]] + [("none", None)]
    result = exact_quantiles(
        make_df(spark, rows, "g string, value double"), ["g"], num_bins
    )
    assert_rows(
        result,
        [
            (
                "all",
                len(values),
                np.quantile(values, np.arange(num_bins + 1) / num_bins).tolist(),
            )
        ],
    )


def test_exact_quantiles_match_numpy_across_group_sizes(spark):
    groups = {
        size: np.random.default_rng(size).integers(0, size + 1, size).astype(float)
        for size in range(1, 60)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    expected = [
        (size, size, np.quantile(values, np.arange(11) / 10).tolist())
        for size, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(make_df(spark, rows, "g int, value double"), ["g"], 10),
        expected,
    )


@pytest.mark.parametrize("hot", [(), ("C00",), ("C00", "C01", "stranger", None)])
def test_asof_joins_match_brute_force(spark, hot):
    rows = generate_edge_case_rows()
    left = [(row[1], row[5], row[2]) for row in rows["prediction_logs"]]
    right = [
        (key, time, label)
        for key, label, time in rows["observed_labels"]
        if label is not None
    ]
    tables = (
        make_df(spark, left, "k string, t timestamp_ntz, x double"),
        make_df(spark, right, "k string, u timestamp_ntz, y int"),
    )

    def find_candidates(key, time):
        return [(u, y) for k, u, y in right if None not in (key, time, u) and k == key]

    expected_backward = [
        (
            key,
            time,
            x,
            *max(
                [(u, y) for u, y in find_candidates(key, time) if u <= time],
                default=(None, None),
            ),
        )
        for key, time, x in left
    ]
    expected_forward = [
        (
            key,
            time,
            x,
            *min(
                matches, key=lambda match: (match[0], -match[1]), default=(None, None)
            ),
        )
        for key, time, x in left
        for matches in [
            [
                (u, y)
                for u, y in find_candidates(key, time)
                if time < u <= time + timedelta(30)
            ]
        ]
    ]
    assert_rows(
        asof_join_backward(*tables, "k", "t", "u", make_hot_keys(spark, *hot)),
        expected_backward,
    )
    assert_rows(
        asof_join_forward(*tables, "k", "t", "u", days(30), make_hot_keys(spark, *hot)),
        expected_forward,
    )


@pytest.mark.parametrize("hot_key", ["whale", None])
def test_salted_join_detects_and_distributes_hot_key(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = df.groupBy("key").count()
    assert find_hot_keys("key", df) == make_hot_keys(spark, hot_key)

    salted = salted_left_join(df, "key", lookup_df)
    unsalted = salted_left_join(df, "key", lookup_df, hot=NO_HOT_KEYS)
    assert salted.exceptAll(unsalted).isEmpty() and salted.count() == 90_000
    assert (
        compute_max_partition_fraction(salted)
        < 0.25
        < compute_max_partition_fraction(unsalted)
    )


def test_asof_join_distributes_key_skewed_on_both_sides(spark):
    left = make_skewed_df(spark, "whale")
    joined = asof_join_forward(
        left, left.withColumnRenamed("time", "next"), "key", "time", "next", days(1)
    )
    gaps = joined.groupBy((col("next") - col("time")).alias("gap")).count()
    assert_rows(gaps, [(timedelta(seconds=3), 29_999), (None, 60_001)])
    assert compute_max_partition_fraction(joined) < 0.25


def test_asof_join_distributes_duplicate_rows(spark):
    right = make_skewed_df(spark, "whale").withColumnRenamed("time", "next")
    start = lit("2025-01-01").cast("timestamp_ntz")
    joined = asof_join_forward(
        right.select("key", start.alias("time")), right, "key", "time", "next", days(1)
    )
    assert joined.filter("key = 'whale' AND second(next) = 3").count() == 30_000
    assert compute_max_partition_fraction(joined) < 0.25


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(
        "key", spark.range(2_000_000).select((col("id") % 100).alias("key"))
    )


def test_dataframe_is_broadcast_only_below_size_limit(spark):
    def is_broadcast(max_bytes):
        joined = spark.range(10).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        return "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()

    assert is_broadcast(10_000) and not is_broadcast(100)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "rows")
