"""Spark session setup, the shared working directory and execution helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwell.errors import ConfigurationError, SizeLimitError

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "churnwell",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session with adaptive execution. Set resources via ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_session_setting(spark: SparkSession, name: str) -> None:
    """Apply a ``SESSION_SETTINGS`` entry that results depend on to an externally created session.

    The value is set once and never restored, so concurrent jobs cannot interfere with each other.
    """
    if spark.conf.get(name) != SESSION_SETTINGS[name]:
        spark.conf.set(name, SESSION_SETTINGS[name])


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` on the same cluster and apply ``settings`` to the clone without affecting other jobs."""
    # newSession() would drop all configuration set since the application started.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to ``PYTHONPATH`` so local Python workers can import it.

    Remote executors need the package installed, or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, a local session uses a temporary directory and a cluster session raises.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="churnwell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory for one run of a job."""
    return f"{get_shared_dir(spark)}/churnwell/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` to use every core if it has too few partitions. Otherwise return it unchanged."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() < parallelism
        else frame
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"expected at most {limit} {description}")
    return rows


def paginate_keys(
    frame: DataFrame, key_col: str, page_size: int, descending: bool = False
) -> Iterator[list]:
    """Yield the values of a materialized key column in sorted pages of ``page_size``, using keyset pagination."""
    sorted_df = remaining_df = frame.select(key_col).orderBy(
        desc(key_col) if descending else key_col
    )
    while page := [row[key_col] for row in remaining_df.take(page_size)]:
        yield page
        remaining_df = sorted_df.where(
            col(key_col) < page[-1] if descending else col(key_col) > page[-1]
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so it needs no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


@contextmanager
def background(
    spark: SparkSession, workers: int = 8
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a function that submits Spark actions to a thread pool, under the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(workers)
    try:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with background(spark, workers) as submit:
        return [future.result() for future in list(map(submit, actions))]
