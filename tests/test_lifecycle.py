"""Tests for retraining and model fallback in the daily run."""

from __future__ import annotations

from datetime import datetime

import pytest

from churnwell.config import TrainingSettings
from churnwell.plans import monitoring
from churnwell.plans.monitoring_sql import DAILY_STAGE_RECORDS
from churnwell.plans.scoring_sql import SCORE_CURRENT_CUSTOMERS
from tests.compare import assert_matches_sql
from tests.made_up import generate_edge_case_rows, write_tables


@pytest.mark.parametrize("folder", ["odd_tables", "empty_tables"])
def test_daily_run_falls_back_to_registered_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stages = monitoring.daily_churn_run(spark, data_dir)
    assert_matches_sql(stages.drop("detail"), DAILY_STAGE_RECORDS, data_dir)
    assert stages.filter("stage = 'deploy'").first()["detail"].endswith("version 7")


def test_daily_run_below_minimum_score_falls_back_unless_following_registry(
    spark, small_tables, tmp_path
):
    def run_day(day, min_score, **options):
        settings = {
            "as_of": datetime(2025, 7, day),
            "training": TrainingSettings(minimum_score=min_score, folds=2),
        }
        stages = monitoring.daily_churn_run(
            spark, small_tables, str(tmp_path), **settings, **options
        )
        return [
            row["detail"]
            for row in stages.filter("stage IN ('train', 'deploy')").collect()
        ]

    assert all(detail.endswith("version 1") for detail in run_day(1, 0.0))
    train_detail, deploy_detail = run_day(2, 0.999)
    assert (
        train_detail == "no candidate reached the minimum score"
        and deploy_detail.endswith("version 7")
    )
    assert run_day(3, 0.999, follow_registry=True)[1].endswith("version 1")
