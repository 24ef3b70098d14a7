"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from churnwell.schemas import TABLE_SCHEMAS
from churnwell.session import build_session
from tests import made_up

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("churnwell tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans on large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def far_from_utc(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone with daylight saving time, which must not affect any result."""
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture
def tiny_splits(spark: SparkSession) -> Iterator[None]:
    """Split input files into 100-byte partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table except ``model_terms`` is empty."""
    rows_by_table = dict.fromkeys(TABLE_SCHEMAS, []) | {
        "model_terms": made_up.generate_edge_case_rows()["model_terms"]
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(params=["tables", "odd_tables", "empty_tables"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
