"""Tests for batch logs, keyed tables and the feature store."""

from __future__ import annotations

from datetime import datetime

import pytest

from churnwell.errors import ConfigurationError, DataQualityError, SchemaError
from churnwell.plans import feature_store as queries
from churnwell.plans.feature_store_sql import FEATURE_STORE_REFRESH, FEATURE_UPSERT
from churnwell.schemas import INT, STRING, TIMESTAMP, struct
from churnwell.sources.batches import BatchLog, KeyedTable
from churnwell.sources.feature_store import OFFLINE, ONLINE, FeatureStore
from churnwell.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    make_df,
    generate_edge_case_rows,
    read_rows,
    make_snapshot_row,
    write_tables,
)
from tests.stops import stopped_at

SCHEMA = struct(customer_id=STRING, value=INT, feature_created_at=TIMESTAMP)
OLD = datetime(2024, 1, 1)
NEW = datetime(2025, 1, 1)


@pytest.fixture
def store(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), SCHEMA)
    store.create(make_df(spark, [("a", 1, NEW), ("b", 2, NEW)], SCHEMA))
    return store


def test_uncommitted_batch_is_ignored_and_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log [1]"), SCHEMA)
    log.append(make_df(spark, [("a", 1, OLD)], SCHEMA), "day/1")
    next(tmp_path.glob("*/*/_SUCCESS")).unlink()
    assert log.batches() == [] and log.read().isEmpty()
    for value in (2, 3):
        log.append(make_df(spark, [("a", value, OLD)], SCHEMA), "day/1")
    assert log.batches() == ["day/1"]
    assert_rows(log.read(), [("a", 2, OLD)])


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["customer_id"], max_change_sets=2)
    expected = {}
    states = []
    for step, keys in enumerate(["ab", "b", ["c", None], "ad", [None], "", "b"]):
        changes = {key: (key, -step, OLD) for key in keys}
        states.append(list(expected.values()))
        expected |= changes
        table.upsert(make_df(spark, list(changes.values()), SCHEMA), f"step-{step}")
        table.upsert(make_df(spark, [("replayed", 0, OLD)], SCHEMA), f"step-{step}")
        assert_rows(table.read(), expected.values())
    assert_rows(table.read(before="step-3"), states[3])


def test_merge_upserts_all_source_values_without_deleting_rows(spark, store):
    source_df = make_df(spark, [("b", None, OLD), ("c", 3, OLD)], SCHEMA)
    for step in ("first", "second"):
        store.merge(source_df, step)
        assert_rows(
            store.table().read(), [("a", 1, NEW), ("b", None, OLD), ("c", 3, OLD)]
        )
    assert store.table(ONLINE).read().isEmpty()


def test_create_preserves_existing_tables(spark, store):
    store.create(make_df(spark, [("z", 9, OLD)], SCHEMA))
    assert_rows(store.table().read().select("customer_id"), [("a",), ("b",)])


def test_invalid_input_is_rejected(spark, store):
    with pytest.raises(SchemaError, match="value"):
        store.merge(make_df(spark, [("a", 1, OLD)], SCHEMA).drop("value"), "step")
    for rows in ([(None, 1, OLD)], [("a", 1, OLD), ("a", None, OLD)]):
        with pytest.raises(DataQualityError):
            store.merge(make_df(spark, rows, SCHEMA), "step")
        with pytest.raises(DataQualityError):
            store.catch_up(make_df(spark, rows, SCHEMA))
    with pytest.raises(ConfigurationError):
        store.table("nearline")
    assert store.table().steps() == ["created"]


def test_catch_up_resumes_from_first_unmerged_snapshot(spark, odd_tables, tmp_path):
    store = queries.open_feature_store(spark, odd_tables, str(tmp_path))
    backlog = read_table(spark, odd_tables, "scored_snapshots")
    with stopped_at(KeyedTable, "replace", 3):
        store.catch_up(backlog, snapshots_per_step=1)
    assert len(store.table().steps()) == 3
    for _ in range(2):
        assert_matches_sql(
            queries.feature_upsert(spark, odd_tables, str(tmp_path)),
            FEATURE_UPSERT,
            odd_tables,
        )
        assert len(store.table().steps()) == 4


def test_rerun_completes_refresh_interrupted_between_table_writes(
    spark, odd_tables, tmp_path
):
    store = queries.open_feature_store(spark, odd_tables, str(tmp_path))
    with stopped_at(KeyedTable, "replace", 2):
        queries.feature_store_refresh(spark, odd_tables, str(tmp_path))
    assert sorted(len(store.table(role).steps()) for role in (OFFLINE, ONLINE)) == [
        1,
        2,
    ]

    merged_df = queries.feature_store_refresh(spark, odd_tables, str(tmp_path))
    assert_matches_sql(merged_df, FEATURE_STORE_REFRESH, odd_tables)
    upserted_rows = (
        merged_df.filter("merge_action <> 'kept'").drop("merge_action").collect()
    )
    assert_rows(store.table(ONLINE).read(), upserted_rows)
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside" / "*"))
    assert quarantined_df.count() + len(upserted_rows) == len(
        read_rows(odd_tables, "crm_customers")
    )


def test_incremental_refresh_updates_only_returned_rows(spark, odd_tables, tmp_path):
    refreshed = (
        queries.incremental_feature_refresh(spark, odd_tables, str(tmp_path))
        .drop("refresh_reason")
        .collect()
    )
    expected = {
        row[0]: row for row in [*read_rows(odd_tables, "offline_features"), *refreshed]
    }
    assert_rows(FeatureStore(spark, str(tmp_path)).table().read(), expected.values())


@pytest.mark.parametrize(
    "query",
    [
        queries.feature_store_refresh,
        queries.incremental_feature_refresh,
        queries.feature_upsert,
    ],
)
def test_rerun_with_new_rows_matches_fresh_run_and_is_idempotent(
    spark, tmp_path, query
):
    data_dir = write_tables(tmp_path / "in", generate_edge_case_rows())
    reused_store, fresh_store = (
        FeatureStore(spark, str(tmp_path / name)) for name in ("reused", "fresh")
    )
    initial = (
        query(spark, data_dir, reused_store.root)
        .filter("customer_id LIKE 'C%'")
        .collect()
    )
    late_snapshot_time = datetime(2025, 2, 20)
    new_rows = {
        "crm_customers": [
            (key, None, "pro", 1.0, "na", "small", 0)
            for key in ("new", *(row[0] for row in initial))
        ],
        "scored_snapshots": [
            make_snapshot_row(key, late_snapshot_time, 123.0) for key in ("new", "C01")
        ],
    }
    write_tables(tmp_path / "in", new_rows, 1)

    assert_rows(
        query(spark, data_dir, reused_store.root),
        query(spark, data_dir, fresh_store.root).collect(),
    )
    for role in (OFFLINE, ONLINE):
        assert_rows(
            reused_store.table(role).read(), fresh_store.table(role).read().collect()
        )
    steps = reused_store.table().steps()
    assert (
        query(spark, data_dir, reused_store.root).filter("customer_id = 'new'").count()
        == 1
    )
    assert reused_store.table().steps() == steps


def test_late_snapshot_replay_resumes_after_interruption(spark, store):
    newer_rows = [("a", 5, NEW)]
    store.catch_up(make_df(spark, newer_rows, SCHEMA))
    backlog = make_df(spark, [*newer_rows, ("a", 4, OLD), ("c", 4, OLD)], SCHEMA)
    with stopped_at(KeyedTable, "replace", 2):
        store.catch_up(backlog, snapshots_per_step=1)
    store.catch_up(backlog)
    assert_rows(store.table().read(), [("a", 5, NEW), ("b", 2, NEW), ("c", 4, OLD)])
