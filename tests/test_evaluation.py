"""Tests for scorecards and approximate metrics, checked against hand-computed and exact results."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnwell.operators import evaluation
from churnwell.plans import drift, monitoring
from churnwell.plans.evaluation import approx_roc_auc
from churnwell.plans.evaluation_sql import EXACT_MONTHLY_ROC_AUC
from churnwell.plans.monitoring_sql import EXACT_FLAGGED_CUSTOMERS
from churnwell.schemas import NUMERIC_INPUTS
from tests import brute_force
from tests.compare import assert_rows, run_sql
from tests.made_up import make_df, read_rows

SCORED_SCHEMA = "churned int, churn_probability double"
SCORES_WITH_TIES = st.sampled_from([0.25, 0.5]) | st.floats(0, 1)


def finite_values(data_dir):
    """Return finite values grouped by snapshot time and numeric feature."""
    samples = {}
    for _, time, *values in read_rows(data_dir, "scored_snapshots"):
        for feature, value in zip(NUMERIC_INPUTS, values):
            if value is not None and math.isfinite(value):
                samples.setdefault((time, feature), []).append(float(value))
    return samples


def assert_close_in_rank(deciles, values):
    values, count = np.array(values), len(values)
    assert (deciles[0], deciles[10]) == (values.min(), values.max()) and list(
        deciles
    ) == sorted(deciles)
    for decile, estimate in enumerate(deciles):
        assert (values < estimate).sum() <= (decile / 10 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (decile / 10 - 0.001) * count - 1


def test_scorecard_matches_hand_computed_metrics(spark):
    scorecard = evaluation.build_scorecard(
        make_df(spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], SCORED_SCHEMA)
    )
    assert_rows(
        scorecard, [(4, 0.75, 2 / 3, 1.0, 0.8, 0.875, 3.0, 2.0, 1.0, 0.0, 75.0)]
    )


def test_scorecard_handles_undefined_metrics(spark):
    scorecard = evaluation.build_scorecard(
        make_df(spark, [(0, 0.2), (0, 0.6)], SCORED_SCHEMA),
        threshold=0.7,
        offer_cost=10,
    )
    assert_rows(scorecard, [(2, 1.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 0.0, 0.0, 0.0)])


@given(
    st.lists(st.tuples(st.integers(0, 1), SCORES_WITH_TIES), min_size=20, max_size=200)
)
def test_roc_auc_matches_pairwise_concordance(spark, as_if_large, rows):
    assert_rows(
        evaluation.roc_auc(make_df(spark, rows, SCORED_SCHEMA)).select("roc_auc"),
        [(brute_force.roc_auc(*zip(*rows)),)],
    )


def test_approx_auc_is_accurate_for_narrow_score_ranges(spark):
    rng = Random(1)
    widths = {"spread": 0.25, None: 1e-9}
    groups = {
        group: [
            (label, 0.5 + width * (rng.random() + label / 2)) for label in [0, 1] * 300
        ]
        for group, width in widths.items()
    }
    rows = [(group, *row) for group, scored in groups.items() for row in scored]
    estimates = evaluation.approximate_roc_auc(
        make_df(spark, rows, f"g string, {SCORED_SCHEMA}"), ["g"]
    ).collect()
    exact = {
        group: brute_force.roc_auc(*zip(*scored)) for group, scored in groups.items()
    }
    assert {row["g"]: row["roc_auc"] for row in estimates} == pytest.approx(
        exact, abs=0.005
    )


def test_approx_monthly_auc_is_within_tolerance(spark, data_dir):
    exact = {row[:-1]: row[-1] for row in run_sql(EXACT_MONTHLY_ROC_AUC, data_dir)[1]}
    assert {
        row[:-1]: row[-1] for row in approx_roc_auc(spark, data_dir).collect()
    } == pytest.approx(exact, abs=0.005)


def test_approx_distinct_customer_counts_are_within_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in monitoring.approx_flagged_customers(spark, data_dir).collect()
    }
    exact = run_sql(EXACT_FLAGGED_CUSTOMERS, data_dir)[1]
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


def test_approx_deciles_are_within_rank_tolerance(spark, data_dir):
    samples, estimates = finite_values(data_dir), {}
    for time, feature, _, count, value in sorted(
        drift.approx_feature_quantiles(spark, data_dir).collect()
    ):
        assert count == len(samples[time, feature])
        estimates.setdefault((time, feature), []).append(value)
    assert estimates.keys() == samples.keys()
    for key, deciles in estimates.items():
        assert_close_in_rank(deciles, samples[key])


def test_drift_with_approx_bin_edges_matches_reference_psi(spark, data_dir):
    samples = finite_values(data_dir)
    rows = drift.approx_feature_drift(spark, data_dir).collect()
    times = sorted(time for time, _ in samples)
    assert {row["feature"] for row in rows} == {
        feature for time, feature in samples if time == times[0]
    }
    for feature, baseline_count, current_count, deciles, psi, drifted in rows:
        baseline = samples[times[0], feature]
        current = samples[times[-1], feature]
        assert_close_in_rank(deciles, baseline)
        assert psi == pytest.approx(
            brute_force.compute_psi(baseline, current, deciles), rel=1e-6
        )
        assert (baseline_count, current_count, drifted) == (
            len(baseline),
            len(current),
            psi >= 0.2,
        )
