"""Check that every query with reference SQL matches it on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib

import pytest

from churnwell.plans.catalogue import queries_by_name
from tests.compare import assert_matches_sql, assert_rows
from tests.stops import simulate_executor_loss

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in queries_by_name().items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of each written or checkpointed DataFrame, since reading it back loses the lineage."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(original):
        return lambda df, *args: plans.append(get_physical_plan(df)) or original(
            df, *args
        )

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


def test_churn_features_scans_events_once_and_aggregates_before_shuffle(
    spark, tables, stored_plans
):
    queries_by_name()["churn_features"](spark, tables)
    [plan] = stored_plans
    assert (
        plan.count("FileScan parquet [event_id") == 1
        and "partial_count" in plan
        and "Exchange" in plan
    )


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, tables, stored_plans, query, sql):
    result = query(spark, tables)
    assert_matches_sql(result, sql, tables)
    plans = "".join([*stored_plans, get_physical_plan(result)])
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plans
    ]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_after_executor_loss(
    spark, odd_tables, as_if_large, far_from_utc, query, sql
):
    result = query(spark, odd_tables)
    rows_before_loss = result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, sql, odd_tables)
    assert_rows(result, rows_before_loss)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, query, sql):
    assert_matches_sql(query(spark, empty_tables), sql, empty_tables)
