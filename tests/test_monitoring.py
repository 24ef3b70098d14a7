"""Tests for drift detection, other monitoring signals, the retraining policy and persisted reports."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from churnwell.config import MonitoringSettings
from churnwell.functions import signals
from churnwell.jobs.monitoring import extend_report_history, run_monitoring
from churnwell.operators import health
from churnwell.operators.drift import Baseline, BinningSettings
from churnwell.operators.snapshots import SnapshotSeries
from churnwell.plans import drift
from churnwell.plans.drift_sql import FEATURE_DRIFT
from churnwell.sources.tables import read_reports, read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import SNAPSHOT_TIMES, make_df


def compute_drift(spark, baseline, current, **binning):
    samples = [
        make_df(spark, [(float(value),) for value in sample], "x double")
        for sample in (baseline, current)
    ]
    return (
        Baseline.fit(samples[0], BinningSettings(features=["x"], **binning))
        .compare(samples[1])
        .first()
    )


def evaluate(spark, columns):
    return spark.range(1).select(*columns).first()


def snapshot(day, revenue, score, num_rows=40):
    created_at = datetime(2025, 1, day)
    constant_features = 1, 0.0, 0.0, 1.0, 1, 1, "pro", "annual", "active"
    return [
        (f"C{i}", created_at, revenue + i, *constant_features, score)
        for i in range(num_rows)
    ]


@pytest.mark.parametrize(
    ("baseline", "current", "psi", "out_of_range"),
    [
        ([1, 2, 3] * 50, [8, 9, 10] * 50, 13.178970, 150),
        ([0] * 25 + [1] * 75, [0] * 75 + [1] * 25, math.log(3), 0),
        ([5] * 10, [6] * 10, 13.815497, 10),
        ([1, 2, 3] * 50, [1, 2, 3] * 50 + [99] * 1000, 0.0, 1000),
    ],
    ids=["disjoint", "equal_width", "constant", "outside_the_range"],
)
def test_psi_matches_hand_computed_values(spark, baseline, current, psi, out_of_range):
    result = compute_drift(spark, baseline, current)
    assert result["psi"] == pytest.approx(psi, abs=1e-6)
    assert (result["out_of_range"], result["drifted"]) == (out_of_range, psi >= 0.2)


def test_bin_count_and_epsilon_are_configurable(spark):
    result = compute_drift(spark, range(8), [0, 1], bins=4, epsilon=0.01)
    assert result["psi"] == pytest.approx(0.75 * math.log(4) + 3 * 0.24 * math.log(25))


@given(st.lists(st.floats(-1e300, 1e300) | st.floats(0, 1), min_size=1, max_size=40))
def test_identical_samples_have_zero_drift(spark, values):
    result = compute_drift(spark, values, values[::-1])
    assert (result["psi"], result["out_of_range"]) == (0.0, 0)


def test_baseline_can_be_restored_from_saved_profile(spark, odd_tables, tmp_path):
    drift.drift_baseline_bins(spark, odd_tables, str(tmp_path))
    baseline = Baseline.from_profile(spark.read.parquet(str(tmp_path)))
    result = baseline.compare(drift.load_snapshot_series(spark, odd_tables).latest)
    columns = (
        "feature",
        "baseline_values",
        "current_values",
        "out_of_range",
        "psi",
        "drifted",
    )
    assert_matches_sql(result.select(*columns), FEATURE_DRIFT, odd_tables)


def test_feature_drift_scans_only_two_snapshots(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = (
        drift.feature_drift(spark, small_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == plan.count("EqualTo(feature_created_at") == 2


@pytest.mark.parametrize(
    ("reference", "current", "degraded"),
    [(0.9, 0.82, True), (0.9, 0.85, True), (0.95, 0.9, False)],
)
def test_accuracy_degradation_uses_unrounded_doubles(
    spark, reference, current, degraded
):
    result = evaluate(spark, signals.accuracy_drop(lit(reference), lit(current)))
    assert result[2:] == (reference - current, degraded)


def test_prediction_shift_is_two_sided_and_false_for_null_reference(spark):
    def is_shifted(reference, current):
        return evaluate(spark, signals.prediction_shift(lit(reference), lit(current)))[
            "shifted"
        ]

    assert [
        is_shifted(0.2, 0.8),
        is_shifted(0.8, 0.2),
        is_shifted(0.2, 0.3),
        is_shifted(None, 0.9),
    ] == [True, True, False, False]


def test_retraining_policy(spark):
    def get_decision(record_count, features, degraded, shifted, **settings):
        signal_cols = (
            lit(record_count),
            lit(features).cast("array<string>"),
            lit(degraded),
            lit(shifted),
        )
        return tuple(
            evaluate(
                spark,
                signals.retraining_decision(
                    *signal_cols, MonitoringSettings(**settings)
                ),
            )
        )

    reasons = [
        "feature drift detected: b, a",
        "accuracy degradation detected",
        "prediction distribution shift detected",
    ]
    assert get_decision(1000, ["b", "a"], True, True) == (True, reasons)
    assert get_decision(999, ["a"], True, True) == (
        False,
        ["minimum scored record threshold not met"],
    )
    assert get_decision(1000, [], False, False) == (False, [])
    assert get_decision(1000, ["a"], False, False, trigger_on_drift=False) == (
        False,
        [],
    )


def test_run_monitoring_writes_single_nested_report(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("reference", "current", "report")]
    assert health.explode_feature_drift(
        read_reports(spark, paths[2], health.HEALTH_REPORT_SCHEMA)
    ).isEmpty()
    for path, rows in zip(paths, (snapshot(1, 10.0, 0.25), snapshot(2, 30.0, 0.75))):
        make_df(spark, rows, "scored_snapshots").write.parquet(path)
    run_monitoring(spark, *paths, 0.9, 0.9, MonitoringSettings(min_scored_records=40))

    [report] = [
        json.loads(path.read_text()) for path in (tmp_path / "report").glob("*.json")
    ]
    assert [entry["drifted"] for entry in report["feature_drift"]] == [True] + [
        False
    ] * 6
    assert report["accuracy_degradation"]["degraded"] is False
    assert report["prediction_distribution_shift"]["absolute_shift"] == 0.5
    assert report["retraining_decision"] == {
        "should_retrain": True,
        "reasons": [
            "feature drift detected: monthly_recurring_revenue",
            "prediction distribution shift detected",
        ],
    }


def test_history_appends_one_report_per_new_snapshot(spark, odd_tables, tmp_path):
    full_series = drift.load_snapshot_series(spark, odd_tables)
    labels = read_table(spark, odd_tables, "observed_labels")
    for day, num_snapshots in ((1, 3), (2, 5), (3, 5)):
        series = SnapshotSeries(full_series.taken_at(SNAPSHOT_TIMES[:num_snapshots]))
        reports = extend_report_history(
            series, labels, str(tmp_path), datetime(2025, 7, day)
        )
    assert_rows(
        reports.select("feature_created_at", F.day("created_at")),
        zip(SNAPSHOT_TIMES[1:], (1, 1, 2, 2)),
    )
    assert reports.select("report_id").distinct().count() == 4


@pytest.mark.parametrize("lookahead", [2, 10])
def test_backtest_resets_baseline_after_each_retraining(spark, lookahead):
    snapshot_args = [
        (10.0, 0.2),
        (10.0, 0.2),
        (30.0, 0.2, 5),
        (30.0, 0.2),
        (30.0, 0.2),
        (30.0, 0.6),
        (30.0, 0.6),
    ]
    rows = [
        row for day, args in enumerate(snapshot_args, 1) for row in snapshot(day, *args)
    ]
    series = SnapshotSeries(make_df(spark, rows, "scored_snapshots"))
    labels = make_df(spark, [], "observed_labels")
    decisions = health.backtest_policy(
        series, labels, MonitoringSettings(min_scored_records=10), lookahead
    )
    assert_rows(
        decisions.select(
            F.day("feature_created_at"), F.day("baseline_created_at"), "should_retrain"
        ),
        [
            (2, 1, False),
            (3, 1, False),
            (4, 1, True),
            (5, 4, False),
            (6, 4, True),
            (7, 6, False),
        ],
    )
