"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnwell.jobs.scoring import PREDICTION_LOG_SCHEMA, build_log_entries
from churnwell.ml.scoring import ChurnModel
from churnwell.operators.requests import (
    VALID,
    explode_request_records,
    with_validation_outcome,
)
from churnwell.schemas import STRING, TIMESTAMP, struct
from churnwell.sources.batches import BatchLog
from churnwell.streaming.live import LiveTable, computed_once, deduplicate_stream, start

INVALID_REQUEST = struct(
    request_id=STRING, received_at=TIMESTAMP, request_body=STRING, outcome=STRING
)


def score_requests(
    requests: DataFrame,
    model: ChurnModel,
    root: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Score deduplicated requests into ``<root>/prediction_log``; route invalid ones to ``<root>/invalid_requests``."""
    prediction_log = BatchLog(
        requests.sparkSession, f"{root}/prediction_log", PREDICTION_LOG_SCHEMA
    )
    invalid_request_log = BatchLog(
        requests.sparkSession, f"{root}/invalid_requests", INVALID_REQUEST
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with computed_once(with_validation_outcome(batch_df)) as validated_df:
            records = explode_request_records(validated_df).withColumnRenamed(
                "received_at", "scored_at"
            )
            prediction_log.append(build_log_entries(records, model), batch_id)
            invalid_request_log.append(
                validated_df.filter(col("outcome") != VALID), batch_id
            )

    return LiveTable(
        start(
            deduplicate_stream(requests, "request_id"),
            process_batch,
            root,
            trigger_interval,
        ),
        prediction_log.read,
    )
