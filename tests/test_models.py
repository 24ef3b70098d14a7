"""Tests for scoring with registered models and logging predictions."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from churnwell.errors import ModelError, SchemaError
from churnwell.jobs.scoring import PREDICTION_LOG_SCHEMA
from churnwell.plans import features, scoring
from churnwell.plans.features_sql import TRAINING_FRAME
from churnwell.schemas import INPUT_TYPES, INT, STRING, struct
from churnwell.sources.batches import BatchLog
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import (
    INF,
    NAN,
    make_df,
    generate_edge_case_rows,
    read_rows,
    write_tables,
)

EXAMPLE_SCHEMA = struct(customer_id=STRING, **INPUT_TYPES, churned=INT)
FAST_HYPERPARAMETERS = {
    "logistic_regression": {"C": 1.0},
    "random_forest": {"trees": 5, "depth": None},
    "boosted_trees": {"trees": 3, "depth": 2, "rate": 0.1},
    "neural_net": {"max_steps": 5},
}


def example(customer_id, revenue, plan="pro", churned=0):
    return (customer_id, revenue, 7, None, 0.0, 0.0, 1, 1, plan, None, None, churned)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(3)
    rows = [
        example(
            f"C{i}",
            rng.gauss(50 - 20 * churned, 15),
            rng.choice(["pro", "basic", None]),
            churned,
        )
        for i, churned in enumerate([0, 0, 1] * 80)
    ]
    return make_df(
        spark,
        [
            *rows,
            example("nan", NAN),
            example("inf", INF),
            example("rare", 1.0, "only here"),
        ],
        EXAMPLE_SCHEMA,
    )


def scores(model, df):
    return model.score(df).select("customer_id", "churn_probability").collect()


def compute_auc(rows):
    return brute_force.roc_auc(
        [row["churned"] for row in rows], [row["churn_probability"] for row in rows]
    )


def test_scoring_rejects_unknown_version_and_missing_columns(
    spark, odd_tables, examples
):
    with pytest.raises(ModelError, match="99"):
        scoring.batch_score(spark, odd_tables, version="99")
    with pytest.raises(SchemaError, match="active_days"):
        scoring.load_registered_model(spark, odd_tables).score(
            examples.drop("active_days")
        )


def test_scoring_returns_valid_probability_on_overflow(spark, tables):
    extreme_rows = [
        ("a", 1.0, 1, sign * 1.7e308, -1.7e308, 1.0, 2**62, 1, None, None, None, 0)
        for sign in (1, -1)
    ]
    scored = scores(
        scoring.load_registered_model(spark, tables),
        make_df(spark, extreme_rows, EXAMPLE_SCHEMA),
    )
    assert all(0 <= probability <= 1 for _, probability in scored)


def test_prediction_logging_is_idempotent_per_model_version(
    spark, odd_tables, tmp_path
):
    for version in "778":
        scoring.batch_score(spark, odd_tables, str(tmp_path), version=version)
    row_count = len(read_rows(odd_tables, "scored_snapshots"))
    log_df = (
        BatchLog(spark, str(tmp_path), PREDICTION_LOG_SCHEMA)
        .read()
        .dropna(subset=PREDICTION_LOG_SCHEMA.names[:7])
    )
    assert_rows(
        log_df.groupBy("model_version").count(), [("7", row_count), ("8", row_count)]
    )
