"""Scoring jobs: log predictions for precomputed feature rows, or publish a scored snapshot."""

from __future__ import annotations

from datetime import datetime
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnwell.functions.times import timestamp_literal, format_stamp
from churnwell.ml.scoring import ChurnModel
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    DOUBLE,
    INT,
    MODEL_INPUTS,
    SNAPSHOT_TIME_COL,
    STRING,
    TIMESTAMP,
    require_columns,
    struct,
)
from churnwell.session import materialize
from churnwell.sources.batches import BatchLog
from churnwell.sources.tables import publish_snapshots

# Each row tracks the lineage of its inputs: either a request record or a feature snapshot.
PREDICTION_LOG_SCHEMA = struct(
    request_id=STRING,
    customer_id=STRING,
    churn_probability=DOUBLE,
    churn_prediction=INT,
    model_name=STRING,
    model_version=STRING,
    scored_at=TIMESTAMP,
    record_no=INT,
    feature_created_at=TIMESTAMP,
)


def build_log_entries(df: DataFrame, model: ChurnModel) -> DataFrame:
    """Score ``df`` and return prediction log entries. Requires request id, customer id and scoring time columns."""
    require_columns(df, ["request_id", CUSTOMER_ID_COL, "scored_at"], "data to score")
    scored = model.score(df).withColumns(
        {"model_name": lit(model.name), "model_version": lit(model.version)}
    )
    missing_columns = {
        name: lit(None)
        for name in PREDICTION_LOG_SCHEMA.names
        if name not in scored.columns
    }
    return scored.withColumns(missing_columns).select(
        *(col(field.name).cast(field.dataType) for field in PREDICTION_LOG_SCHEMA)
    )


def score_to_log(
    features: DataFrame,
    model: ChurnModel,
    log_root: str,
    scored_at: datetime,
    request_id: str | None = None,
) -> DataFrame:
    """Score ``features``, append the predictions to the log as one request, and return them.

    The default ``request_id`` is derived from the scoring time and the model. If the request is already logged, only
    missing rows are appended, so an identical rerun writes nothing.
    """
    log = BatchLog(features.sparkSession, log_root, PREDICTION_LOG_SCHEMA)
    request_id = request_id or f"{format_stamp(scored_at)}-{model.name}-{model.version}"
    request = features.withColumns(
        {"request_id": lit(request_id), "scored_at": timestamp_literal(scored_at)}
    )
    entries = build_log_entries(request, model)
    if not log.has(request_id):
        log.append(entries, request_id)
        return log.read([request_id])
    batch_ids = [
        request_id,
        *takewhile(log.has, (f"{request_id}#{part}" for part in count(1))),
    ]
    missing_entries = materialize(entries.exceptAll(log.read(batch_ids)))
    if not missing_entries.isEmpty():
        log.append(missing_entries, f"{request_id}#{len(batch_ids)}")
    return entries


def publish_scored_snapshot(
    features: DataFrame, model: ChurnModel, output: str, as_of: datetime
) -> DataFrame:
    """Score the features computed at ``as_of`` and publish the scores and inputs as a snapshot for monitoring."""
    return publish_snapshots(
        model.score(features.select(CUSTOMER_ID_COL, SNAPSHOT_TIME_COL, *MODEL_INPUTS)),
        output,
        [as_of],
    )
