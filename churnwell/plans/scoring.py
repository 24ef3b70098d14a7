"""Queries that score customers with a registered model and build the retention outreach list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from churnwell.jobs.scoring import publish_scored_snapshot, score_to_log
from churnwell.ml.scoring import TermsModel
from churnwell.operators.features import build_unique_customer_features
from churnwell.operators.retention import build_outreach_list
from churnwell.plans import AS_OF, CHAMPION_VERSION
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
)
from churnwell.session import new_run_dir
from churnwell.sources.tables import read_sources, read_table


def load_registered_model(
    spark: SparkSession, data_dir: str, version: str = CHAMPION_VERSION
) -> TermsModel:
    """Load a model version from the ``model_terms`` table."""
    return TermsModel.load(read_table(spark, data_dir, "model_terms"), version)


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    version: str = CHAMPION_VERSION,
) -> DataFrame:
    """Rescore every stored feature row and append the scores to the prediction log."""
    features = read_table(spark, data_dir, "scored_snapshots")
    model = load_registered_model(spark, data_dir, version)
    predictions = score_to_log(
        features, model, output or new_run_dir(spark, "prediction_log"), as_of
    )
    return predictions.select(
        CUSTOMER_ID_COL, SNAPSHOT_TIME_COL, "model_version", SCORE_COL, PREDICTION_COL
    )


def score_current_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    version: str = CHAMPION_VERSION,
) -> DataFrame:
    """Build features from the source tables at ``as_of``, score them, and publish the snapshot for monitoring."""
    features = build_unique_customer_features(*read_sources(spark, data_dir), as_of)
    model = load_registered_model(spark, data_dir, version)
    return publish_scored_snapshot(
        features, model, output or new_run_dir(spark, "scored_customers"), as_of
    )


def retention_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currently flagged customers by descending churn probability, with the cumulative spend on offers."""
    return build_outreach_list(read_table(spark, data_dir, "prediction_logs"))
