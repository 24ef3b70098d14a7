"""Check query results on a small synthetic dataset against hand-computed values."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import log

import pytest

from churnwell.plans import (
    drift,
    evaluation,
    feature_store,
    features,
    monitoring,
    scoring,
    validation,
)
from tests.compare import assert_rows
from tests.made_up import NAN, make_snapshot_row, write_tables

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
MONDAY = datetime(2025, 1, 6, 10)
JUNE = datetime(2025, 6, 20)
REVENUE_FILTER = "feature = 'monthly_recurring_revenue'"

# The baseline (values 0 to 10) has a proportion of 1/11 in each of the first nine bins and 2/11 in the last. This is
# its population stability index (PSI) against a sample that falls entirely in the first bin.
PSI_ALL_IN_FIRST_BIN = (
    (1 - 1 / 11) * log(11)
    + 8 * (1e-6 - 1 / 11) * log(11e-6)
    + (1e-6 - 2 / 11) * log(5.5e-6)
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write the test tables. Labelled scores: a=0.9 (churned), b=0.6 (retained), c=0.6 (churned), d=0.2 (churned)."""
    day, signup = timedelta(days=1), date(2025, 5, 20)
    scores = [
        *zip("abcdef", (0.9, 0.6, 0.6, 0.2, 0.7, 1.5), [MONDAY] * 6),
        ("a", 0.05, JUNE),
    ]
    body = json.dumps(
        {"records": [{"monthly_recurring_revenue": value} for value in (0.5, 99, "7")]}
    )
    rows = {
        "crm_customers": [
            ("a", signup, "pro", 100.0, "na", "small", 1),
            ("b", None, "pro", NAN, "EMEA", "", 0),
            ("c", signup, "pro", 30.0, "EMEA", "small", 0),
            ("c", signup, "basic", 30.0, " na", "small", 0),
            ("d", date(2025, 6, 1), "basic", -5.0, None, "small", None),
        ],
        "subscriptions": [("S1", "a", date(2025, 6, 1), None, "annual", True, "active")]
        * 3,
        "product_events": [
            ("E1", "a", datetime(2025, 5, 31, 23), "support_ticket", 1.0),
            ("E2", "a", datetime(2025, 6, 1), "login", 1.0),
            (None, "a", datetime(2025, 6, 2), "payment_failed", 1.0),
            (None, "A", None, "login", 1.0),
            ("E3", None, None, None, 1.0),
        ],
        "prediction_logs": [
            ("R", cid, score, "m", "1", scored_at) for cid, score, scored_at in scores
        ],
        "observed_labels": [
            *[
                ("a", 1, MONDAY + day),
                ("a", 0, MONDAY + 2 * day),
                ("b", 2, MONDAY + day),
                ("b", 0, MONDAY + 2 * day),
            ],
            *[
                ("c", 0, MONDAY + day),
                ("c", 1, MONDAY + day),
                ("d", 1, MONDAY + 30 * day),
            ],
            *[("e", 1, MONDAY), ("e", 1, MONDAY + 30 * day + timedelta(seconds=1))],
            *[("n0", 0, MONDAY), ("n7", 0, MONDAY), ("n10", 1, MONDAY)],
        ],
        "scored_snapshots": [
            *(
                make_snapshot_row(f"n{n}", time, float(n), "pro", n / 10)
                for n in range(11)
                for time in (JANUARY, FEBRUARY)
            ),
            *[make_snapshot_row("n0", MARCH, 0.5, "pro")] * 2,
            make_snapshot_row("n1", MARCH, 99.0, "pro"),
            make_snapshot_row("n2", MARCH, None, "team"),
        ],
        "scoring_requests": [
            ("R1", JUNE, body),
            ("R1", JUNE, body),
            ("R2", JUNE, body[:-1]),
        ],
        "model_terms": [
            (
                term_id,
                "m",
                version,
                "monthly_recurring_revenue",
                None,
                0.0,
                5.0,
                1.0,
                weight,
            )
            for term_id, version, weight in ((1, "7", 1.0), (2, "8", -1.0))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by hand"), rows)


def test_missing_values(spark, data):
    counts = validation.source_missing_values(spark, data).filter(
        "table_name = 'crm_customers' AND NOT passed"
    )
    columns = ("signup_date", "monthly_recurring_revenue", "region", "churned")
    assert_rows(
        counts.select("column_name", "total_rows", "missing_count"),
        [(column, 5, 1) for column in columns],
    )


def test_primary_keys(spark, data):
    assert_rows(
        validation.source_primary_keys(spark, data),
        [
            ("crm_customers", "customer_id", 5, 0, 1, 0, 1, False),
            ("subscriptions", "subscription_id", 3, 0, 2, 2, 0, False),
            ("product_events", "event_id", 5, 2, 1, 0, 0, False),
        ],
    )


def test_join_coverage(spark, data):
    assert_rows(
        validation.source_join_coverage(spark, data),
        [
            ("subscriptions", 3, 0, 0, 0, 3),
            ("product_events", 3, 1, 1, 1, 3),
            ("prediction_logs", 5, 0, 2, 2, 0),
            ("observed_labels", 7, 0, 5, 4, 0),
        ],
    )


def test_unexpected_categories(spark, data):
    expected = [
        ("region", " na", 1, 1),
        ("region", "EMEA", 2, 2),
        ("company_size", "", 1, 1),
    ]
    assert_rows(
        validation.unexpected_category_values(spark, data),
        [("crm_customers", *row) for row in expected],
    )


def test_snapshot_quarantine_reports_each_check_and_accepts_empty_snapshot(
    spark, tmp_path
):
    valid = {
        "customer_id": "a",
        "signup_date": "2025-01-01",
        "plan_type": "pro",
        "monthly_recurring_revenue": "1",
    }
    invalid = [
        valid | {"plan_type": "Pro"},
        valid | {"signup_date": "", "monthly_recurring_revenue": -1},
    ]
    snapshots = {
        "1": [json.dumps(valid), ""],
        "2": [" "],
        "3": [*map(json.dumps, invalid), "{"],
    }
    staged_lines = [
        (f"customers/loaded_at={loaded_at}/a.jsonl", line_no, line)
        for loaded_at, lines in snapshots.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(
        validation.snapshot_quarantine(
            spark, write_tables(tmp_path, {"staged_lines": staged_lines})
        ),
        [
            ("1", 1, *[0] * 5, False, False),
            ("2", *[0] * 6, False, True),
            ("3", 2, *[1] * 5, True, False),
        ],
    )


def test_label_coverage(spark, data):
    expected = [(MONDAY.date(), 6, 4, 0, 2, 4 / 6), (JUNE.date(), 1, 0, 1, 0, 0.0)]
    assert_rows(evaluation.label_coverage(spark, data), expected)


def test_segment_scorecard(spark, data):
    assert_rows(
        evaluation.segment_scorecard(spark, data)
        .filter("segment_column = 'plan_type'")
        .drop("segment_column"),
        [
            ("pro", 2, 2, 0.5, 0.5, 1.0, 2 / 3, 1.0),
            ("basic", 1, 0, *[0.0] * 4, None),
            (None, 1, 1, *[1.0] * 4, None),
        ],
    )


def test_shadow_evaluation(spark, data):
    expected = [
        ("7", 3, 2 / 3, 0.5, 1.0, 2 / 3, 1.0, 2, True),
        ("8", 3, 1 / 3, *[0.0] * 4, 1, False),
    ]
    assert_rows(evaluation.shadow_evaluation(spark, data), expected)


def test_roc_curve(spark, data):
    points = [
        (0.9, 1, 0, 1 / 3, 0.0, 1.0),
        (0.6, 2, 1, 2 / 3, 1.0, 2 / 3),
        (0.2, 3, 1, 1.0, 1.0, 0.75),
    ]
    assert_rows(
        evaluation.roc_curve(spark, data), [("m", "1", *point) for point in points]
    )


def test_calibration(spark, data):
    bins = [(3, 1, 0.2, 1.0, 0.64), (7, 2, 0.6, 0.5, 0.26), (10, 1, 0.9, 1.0, 0.01)]
    assert_rows(
        evaluation.score_calibration(spark, data), [("m", "1", *row) for row in bins]
    )


def test_threshold_sweep(spark, data):
    metrics = (
        [(4, 3, 1, 0, 100)] * 4
        + [(3, 2, 1, 1, 75)] * 8
        + [(1, 1, 0, 2, 25)] * 6
        + [(0, 0, 0, 3, 0)]
    )
    expected = [
        ("m", "1", percent, *map(float, row))
        for percent, row in zip(range(5, 100, 5), metrics, strict=True)
    ]
    assert_rows(evaluation.retention_threshold_sweep(spark, data), expected)


def test_outreach_list(spark, data):
    expected = [
        ("e", 0.7, MONDAY, 1, 25.0),
        ("b", 0.6, MONDAY, 2, 50.0),
        ("c", 0.6, MONDAY, 3, 75.0),
    ]
    assert_rows(scoring.retention_outreach_list(spark, data), expected)


def test_monthly_impact(spark, data):
    expected = [(date(2025, 1, 1), 4, 3.0, 2.0, 1.0, 1.0, 75.0, 100.0, -5.0)]
    assert_rows(evaluation.monthly_business_impact(spark, data), expected)


def test_daily_shift(spark, data):
    assert_rows(
        monitoring.daily_prediction_shift(spark, data),
        [("m", "1", JUNE.date(), 1, 0.6, 0.05, 0.55, True)],
    )


def test_categorical_drift(spark, data):
    expected_psi = (0.75 - 1) * log(0.75) + (0.25 - 1e-6) * log(0.25 / 1e-6)
    plan_type_drift = drift.categorical_feature_drift(spark, data).filter(
        "feature = 'plan_type'"
    )
    assert_rows(plan_type_drift, [("plan_type", 11, 4, 1, expected_psi, True)])


def test_segment_drift(spark, data):
    assert_rows(
        drift.segment_feature_drift(spark, data).filter(REVENUE_FILTER).drop("feature"),
        [("pro", 11, 3, PSI_ALL_IN_FIRST_BIN, True), ("team", 0, 0, None, False)],
    )


def test_drift_history(spark, data):
    assert_rows(
        drift.feature_drift_history(spark, data).filter(REVENUE_FILTER).drop("feature"),
        [
            (FEBRUARY, 0.0, False, 0.0),
            (MARCH, PSI_ALL_IN_FIRST_BIN, True, PSI_ALL_IN_FIRST_BIN),
        ],
    )


def test_serving_drift(spark, data):
    assert_rows(
        drift.serving_feature_drift(spark, data).filter(REVENUE_FILTER).drop("feature"),
        [(2, PSI_ALL_IN_FIRST_BIN, True)],
    )


def test_score_drift(spark, data):
    june_drift = drift.score_distribution_drift(spark, data).filter(
        "month(week_start) = 6"
    )
    assert_rows(
        june_drift, [("m", "1", date(2025, 6, 16), 1, PSI_ALL_IN_FIRST_BIN, True)]
    )


def test_online_snapshot(spark, data):
    latest_df = feature_store.online_feature_snapshot(spark, data).filter(
        "customer_id IN ('n0', 'n2', 'n3')"
    )
    assert_rows(
        latest_df.select(
            "customer_id",
            "monthly_recurring_revenue",
            "plan_type",
            "feature_created_at",
            "is_current",
        ),
        [
            ("n0", 0.5, "pro", MARCH, True),
            ("n2", None, "team", MARCH, True),
            ("n3", 3.0, "pro", FEBRUARY, False),
        ],
    )


def test_backfill(spark, data):
    assert_rows(
        features.feature_backfill(spark, data),
        [
            ("a", datetime(2025, 6, 1), 12, 1, 1, 1.0, 0.0, 100.0, "unknown"),
            ("a", datetime(2025, 7, 1), 42, 2, 3, 0.5, 0.0, 100 / 3, "annual"),
            ("d", datetime(2025, 7, 1), 30, 0, 0, 0.0, 0.0, -5.0, "unknown"),
        ],
    )
