"""Queries for model release and serving."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnwell.config import DEFAULT_TRAINING, TrainingSettings
from churnwell.jobs.release import EvaluationData, ModelId, ReleaseManager
from churnwell.jobs.scoring import PREDICTION_LOG_SCHEMA
from churnwell.jobs.training import examples_in_folder, fit_and_register
from churnwell.ml.candidates import LOGISTIC_REGRESSION
from churnwell.ml.registry import ModelRegistry
from churnwell.operators.labels import with_labels
from churnwell.plans import AS_OF, CHALLENGER_VERSION, CHAMPION_VERSION
from churnwell.plans.drift import load_snapshot_series
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    DOUBLE,
    INT,
    LABEL_COL,
    LONG,
    MODEL_KEY_COLS,
    PREDICTION_COL,
    SCORE_COL,
    SNAPSHOT_TIME_COL,
    STRING,
    struct,
)
from churnwell.session import run_in_parallel, create_local_df, materialize, new_run_dir
from churnwell.sources.tables import read_table, read_tables, stream_table
from churnwell.streaming.live import create_streaming_session
from churnwell.streaming.serving import score_requests

RELEASE_STEP = struct(
    action_no=INT,
    candidate_version=STRING,
    offline_auc=DOUBLE,
    shadow_auc=DOUBLE,
    outcome=STRING,
    serving_version=STRING,
    flagged_customers=LONG,
)


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Fit and register a logistic regression model for ``settings.target``, then score the request stream.

    Restarting with the same ``output`` reuses the registered version. If the training data lacks either class, no
    model is fitted and the result is empty.
    """
    output = output or new_run_dir(spark, "train_and_serve")
    registry = ModelRegistry(spark, f"{output}/registry")
    prediction_log = create_local_df(spark, [], PREDICTION_LOG_SCHEMA)
    examples = examples_in_folder(spark, data_dir, AS_OF, settings)
    if run := registry.newest() or fit_and_register(
        LOGISTIC_REGRESSION, {"C": 1.0}, examples, registry
    ):
        model = registry.load(run["model_name"], run["model_version"])
        requests = stream_table(
            create_streaming_session(spark), data_dir, "scoring_requests"
        )
        prediction_log = score_requests(
            requests, model, f"{output}/serving"
        ).when_done()
    return prediction_log.select(
        "request_id",
        "record_no",
        CUSTOMER_ID_COL,
        SCORE_COL,
        PREDICTION_COL,
        *MODEL_KEY_COLS,
        "scored_at",
    )


def build_evaluation_datasets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> EvaluationData:
    """Materialize the training examples and labelled snapshot rows once for reuse across models."""
    snapshots, labels = read_tables(
        spark, data_dir, "scored_snapshots", "observed_labels"
    )
    tasks = [
        lambda: materialize(examples_in_folder(spark, data_dir, as_of, settings)),
        lambda: materialize(
            with_labels(snapshots, labels, SNAPSHOT_TIME_COL).filter(
                col(LABEL_COL).isNotNull()
            )
        ),
    ]
    return EvaluationData(*run_in_parallel(spark, tasks))


def gated_model_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    minimum_auc: float = DEFAULT_TRAINING.minimum_score,
) -> DataFrame:
    """Simulate a gated release: submit the challenger without and with approval, resubmit the champion, then roll back.

    Returns one row per action, with the number of customers in the latest snapshot flagged by the version that is
    serving after that action.
    """
    champion = ModelId(None, CHAMPION_VERSION)
    challenger = ModelId(None, CHALLENGER_VERSION)
    registry = ModelRegistry(spark, output or new_run_dir(spark, "registry"))
    manager = ReleaseManager(
        registry, read_table(spark, data_dir, "model_terms"), champion
    )
    evaluation_data = build_evaluation_datasets(spark, data_dir)
    latest_snapshot = load_snapshot_series(spark, data_dir).latest
    actions = [
        manager.release(
            "challenger unapproved", challenger, evaluation_data, False, minimum_auc
        ),
        manager.release(
            "challenger approved", challenger, evaluation_data, True, minimum_auc
        ),
        manager.release(
            "champion approved", champion, evaluation_data, True, minimum_auc
        ),
        manager.roll_back("rollback"),
    ]

    @cache
    def count_flagged_customers(model_id: ModelId) -> int:
        return (
            manager.load(model_id)
            .score(latest_snapshot)
            .filter(col(PREDICTION_COL) == 1)
            .select(CUSTOMER_ID_COL)
            .distinct()
            .count()
        )

    steps = (
        action.asDict()
        | {
            "candidate_version": action["candidate"] and action["candidate"]["version"],
            "serving_version": action["serving"]["version"],
            "flagged_customers": count_flagged_customers(ModelId(*action["serving"])),
        }
        for action in actions
    )
    return create_local_df(spark, steps, RELEASE_STEP)
