"""Tests for the model release workflow: release gates, rollbacks and serving a registered model."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from churnwell.jobs.release import ModelId
from churnwell.plans import features, release
from churnwell.sources.tables import read_table
from tests.compare import assert_rows
from tests.made_up import generate_edge_case_rows, make_snapshot_row, write_tables

SEVEN = ModelId(None, "7")
EIGHT = ModelId(None, "8")


@pytest.fixture
def better_challenger(tmp_path):
    """Write tables where low-revenue customers churn. Model version 8 predicts this; version 7 predicts the reverse."""
    customers = [("a", 1.0, 1), ("b", 8.0, 0), ("c", 9.0, 0)]
    rows = {
        "crm_customers": [
            (cid, date(2025, 1, 1), "pro", mrr, "na", "small", churned)
            for cid, mrr, churned in customers
        ],
        "subscriptions": [],
        "product_events": [],
        "scored_snapshots": [
            make_snapshot_row(cid, datetime(2025, 1, 1), mrr)
            for cid, mrr, _ in customers
        ]
        * 2,
        "observed_labels": [
            (cid, churned, datetime(2025, 1, 2)) for cid, _, churned in customers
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
    return write_tables(tmp_path / "in", rows)


def test_no_model_is_released_or_served_without_labelled_rows(
    spark, empty_tables, tmp_path
):
    steps = release.gated_model_release(spark, empty_tables).drop(
        "action_no", "candidate_version"
    )
    assert_rows(
        steps,
        [
            (None, None, outcome, "7", 0)
            for outcome in (*["failed_offline"] * 3, "nothing_to_undo")
        ],
    )
    assert release.train_and_serve(
        spark, empty_tables, str(tmp_path)
    ).isEmpty() and not list(tmp_path.iterdir())
