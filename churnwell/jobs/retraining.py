"""Retraining job: when triggered by monitoring, train a challenger and promote it if it outperforms the champion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from churnwell.config import DEFAULT_TRAINING, TrainingSettings
from churnwell.functions.checksums import data_version
from churnwell.functions.times import timestamp_literal, format_stamp
from churnwell.jobs.training import split_examples
from churnwell.ml.candidates import LOGISTIC_REGRESSION, TrainingSet
from churnwell.ml.comparison import holdout_figures
from churnwell.ml.registry import ModelRegistry
from churnwell.ml.scoring import ChurnModel
from churnwell.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    MODEL_KEY_COLS,
    STRING,
    TIMESTAMP,
    struct,
)
from churnwell.session import create_local_df
from churnwell.sources.batches import BatchLog

CHALLENGER_PARAMS = {"C": 1.0}

DECISION_SCHEMA = struct(
    decided_at=TIMESTAMP,
    should_retrain=BOOLEAN,
    reasons=ArrayType(STRING),
    model_name=STRING,
    model_version=STRING,
)
OUTCOME_SCHEMA = struct(
    should_retrain=BOOLEAN,
    training_rows=LONG,
    holdout_rows=LONG,
    challenger_auc=DOUBLE,
    champion_auc=DOUBLE,
    promoted=BOOLEAN,
)


def retrain_if_needed(
    health_report: DataFrame,
    examples: DataFrame,
    champion: ChurnModel,
    registry: ModelRegistry,
    as_of: datetime,
    settings: TrainingSettings = DEFAULT_TRAINING,
    after_version: int = 0,
    follow_registry: bool = False,
) -> DataFrame:
    """Log the health report's retraining decision, retrain if required, and return a one-row summary.

    The challenger becomes a new version only if it reaches the minimum ROC AUC and outperforms the champion on
    the same holdout set. Its run is recorded either way. ``examples`` is only read if retraining is required.
    With ``follow_registry``, the latest registered model, if any, replaces ``champion``. That model is logged
    with the decision, so that a rerun does not compare the challenger with itself.
    """
    decision_log = BatchLog(
        registry.spark, f"{registry.root}/decisions", DECISION_SCHEMA
    )
    batch_id = format_stamp(as_of)
    latest_model = registry.newest() if follow_registry else None
    champion_cols = (
        lit(latest_model and latest_model[name]).cast("string").alias(name)
        for name in MODEL_KEY_COLS
    )
    decision_log.append(
        health_report.select(
            timestamp_literal(as_of).alias("decided_at"),
            "retraining_decision.*",
            *champion_cols,
        ),
        batch_id,
    )
    decision = decision_log.read([batch_id]).first()
    outcome = {
        "should_retrain": False,
        "training_rows": 0,
        "holdout_rows": 0,
        "promoted": False,
    }

    if decision and decision["should_retrain"]:
        name = decision["model_name"]
        version = decision["model_version"]
        champion = champion if name is None else registry.load(name, version)
        split = split_examples(examples, settings)
        training_set = TrainingSet.prepare(split.filter(~col("in_holdout")))
        challenger = LOGISTIC_REGRESSION.fit(
            training_set, CHALLENGER_PARAMS, settings.seed
        )
        challenger_metrics, champion_metrics = holdout_figures(
            [challenger, champion], split.filter("in_holdout")
        )
        auc = challenger_metrics["roc_auc"]
        promoted = (
            auc is not None
            and auc >= (settings.minimum_score or 0.0)
            and auc > champion_metrics["roc_auc"]
        )
        registry.record(
            challenger,
            CHALLENGER_PARAMS,
            challenger_metrics,
            data_version(split),
            promoted,
            after_version,
        )
        outcome = {
            "should_retrain": True,
            "training_rows": training_set.size,
            "holdout_rows": challenger_metrics["labelled_rows"],
            "challenger_auc": auc,
            "champion_auc": champion_metrics["roc_auc"],
            "promoted": promoted,
        }
    return create_local_df(registry.spark, [outcome], OUTCOME_SCHEMA)
