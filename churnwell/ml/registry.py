"""The model registry: saved models by name and version, and a table of the runs that produced them."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnwell.errors import ModelError
from churnwell.functions.times import as_utc
from churnwell.schemas import METRICS_SCHEMA, STRING, TIMESTAMP, struct
from churnwell.session import create_local_df
from churnwell.sources.batches import BatchLog

RUN_SCHEMA = struct(
    run_id=STRING,
    model_name=STRING,
    model_version=STRING,
    artifact=STRING,
    params=STRING,
    metrics=METRICS_SCHEMA,
    data_version=STRING,
    recorded_at=TIMESTAMP,
)
