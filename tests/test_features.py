"""Tests for feature values (checked against hand-computed results) and feature job outputs."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from churnwell.operators import features
from churnwell.plans import features as queries
from churnwell.plans import scoring
from tests.compare import assert_rows
from tests.made_up import EVENT_TYPES, make_df, read_rows

JUNE = datetime(2024, 6, 1)
SUBSCRIPTIONS = [
    ("S1", "busy", date(2024, 3, 1), None, "monthly", False, "cancelled"),
    ("S2", "busy", date(2024, 3, 1), None, "annual", True, "active"),
    ("S3", "busy", None, None, "monthly", False, "past_due"),
]
EVENTS = [
    ("E1", "busy", datetime(2024, 3, 2, 9), "support_ticket", 1.0),
    ("E2", "busy", datetime(2024, 3, 2, 23), "payment_failed", 1.0),
    ("E3", "busy", datetime(2024, 5, 5, 0), "login", 1.0),
    ("E4", "busy", datetime(2024, 5, 5, 8), "export", 1.0),
]


@pytest.fixture(scope="module")
def built(spark):
    customers = [
        (customer_id, date(2024, 2, 10), "pro", 80.0, "na", "small", 0)
        for customer_id in ("busy", "idle")
    ]
    tables = zip(
        (customers, SUBSCRIPTIONS, EVENTS),
        ("crm_customers", "subscriptions", "product_events"),
    )
    result = features.churn_features(
        *(make_df(spark, *table) for table in tables),
        JUNE,
        extra_event_types=["export"],
    )
    return {row["customer_id"]: row.asDict() for row in result.collect()}


def test_computes_features_for_active_customer(built):
    expected = {
        "billing_interval": "annual",
        "total_events": 4,
        "login": 1,
        "export": 1,
        "feature_use": 0,
        "active_days": 2,
        "last_event_at": datetime(2024, 5, 5, 8),
        "days_since_signup": 112,
        "support_ticket_rate": 0.25,
        "payment_failure_rate": 0.25,
        "mrr_per_active_day": 40.0,
        "feature_created_at": JUNE,
    }
    assert expected.items() <= built["busy"].items()


def test_uses_defaults_for_customer_without_events_or_subscription(built):
    expected = {
        "billing_interval": "unknown",
        "auto_renew": False,
        "subscription_status": "unknown",
        "total_events": 0,
        "export": 0,
        "last_event_at": None,
        "support_ticket_rate": 0.0,
        "mrr_per_active_day": 80.0,
    }
    assert expected.items() <= built["idle"].items()


def test_latest_subscriptions_with_and_without_tie_breaking(spark):
    subscriptions = make_df(spark, SUBSCRIPTIONS, "subscriptions")
    assert_rows(features.get_latest_subscriptions(subscriptions), SUBSCRIPTIONS[1:2])
    assert_rows(
        features.get_latest_subscriptions_with_ties(subscriptions),
        [(*row, 2) for row in SUBSCRIPTIONS[:2]],
    )


def test_events_are_scanned_once_with_column_pruning(spark, small_tables):
    plan = (
        queries.training_frame(spark, small_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("FileScan") == 3
        and "event_value" not in plan
        and "company_size" not in plan
    )


def test_pivot_preserves_event_types_in_column_metadata(spark, odd_tables, tmp_path):
    queries.event_type_pivot(spark, odd_tables, str(tmp_path))
    pivot_df = spark.read.parquet(str(tmp_path))
    assert [field.metadata["event_type"] for field in pivot_df.schema[1:]] == sorted(
        EVENT_TYPES[:-1]
    )
    assert pivot_df.count() == pivot_df.select("customer_id").distinct().count()


def test_backfill_rerun_overwrites_only_its_snapshot_partition(
    spark, odd_tables, tmp_path
):
    history = queries.feature_backfill(spark, odd_tables, str(tmp_path)).collect()
    files_before = set(tmp_path.glob("*/*.parquet"))
    queries.feature_backfill(
        spark, odd_tables, str(tmp_path), datetime(2025, 3, 15), months=1
    )
    overwritten_partitions = {
        path.parent.name for path in files_before - set(tmp_path.glob("*/*.parquet"))
    }
    assert overwritten_partitions == {"snapshot=20250301T000000Z"}
    assert_rows(spark.read.parquet(str(tmp_path)).drop("snapshot"), history)


def test_scoring_appends_daily_snapshots_and_overwrites_on_rerun(
    spark, odd_tables, tmp_path
):
    ids = [row[0] for row in read_rows(odd_tables, "crm_customers")]
    valid_id_count = sum(
        customer_id is not None and ids.count(customer_id) == 1 for customer_id in ids
    )
    for day in (1, 2, 2):
        scored = scoring.score_current_customers(
            spark, odd_tables, str(tmp_path), datetime(2025, 7, day)
        )
        assert scored.count() == valid_id_count
    assert spark.read.parquet(str(tmp_path)).count() == 2 * valid_id_count


def test_rerun_with_empty_input_clears_its_snapshot(
    spark, odd_tables, empty_tables, tmp_path
):
    output_path = str(tmp_path / "scores [new]")
    assert not scoring.score_current_customers(spark, odd_tables, output_path).isEmpty()
    assert scoring.score_current_customers(spark, empty_tables, output_path).isEmpty()
