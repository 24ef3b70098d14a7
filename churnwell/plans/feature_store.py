"""Queries that create, populate and refresh the feature store. A new store is seeded from ``offline_features``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from churnwell.jobs.feature_store import refresh_all, refresh_stale
from churnwell.operators.groups import max_row_per_key
from churnwell.plans import AS_OF
from churnwell.schemas import CUSTOMER_ID_COL, MODEL_INPUTS, SNAPSHOT_TIME_COL
from churnwell.session import new_run_dir
from churnwell.sources.feature_store import OFFLINE, FeatureStore
from churnwell.sources.tables import publish, read_table, read_tables


def open_feature_store(
    spark: SparkSession, data_dir: str, root: str | None = None, into: str = OFFLINE
) -> FeatureStore:
    """Open the feature store at ``root``. If it is new, seed the ``into`` table from ``offline_features``."""
    store = FeatureStore(spark, root or new_run_dir(spark, "feature_store"))
    store.create(read_table(spark, data_dir, "offline_features"), into)
    return store


def feature_table_contract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the offline and online tables if they do not exist, and describe their stored schemas."""
    return open_feature_store(spark, data_dir, output).describe()


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert current features into both tables and return the offline table with each row's merge action."""
    customers, events = read_tables(spark, data_dir, "crm_customers", "product_events")
    return refresh_all(
        open_feature_store(spark, data_dir, output), customers, events, as_of
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh only the customers whose stored features are missing or stale, and return their rows."""
    customers, events = read_tables(spark, data_dir, "crm_customers", "product_events")
    return refresh_stale(
        open_feature_store(spark, data_dir, output), customers, events, as_of
    )


def feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = OFFLINE
) -> DataFrame:
    """Upsert the scored snapshots into a feature table in order, and return it with merge counts and insert flags."""
    store = open_feature_store(spark, data_dir, output, target)
    snapshots, initial_features = read_tables(
        spark, data_dir, "scored_snapshots", "offline_features"
    )
    store.catch_up(snapshots, target)
    merge_counts = snapshots.groupBy(CUSTOMER_ID_COL).agg(
        count_distinct(SNAPSHOT_TIME_COL).alias("merges_applied")
    )
    existing_keys = initial_features.select(
        CUSTOMER_ID_COL, lit(False).alias("was_inserted")
    )
    annotated = (
        store.table(target)
        .read()
        .join(merge_counts, CUSTOMER_ID_COL, "left")
        .join(existing_keys, CUSTOMER_ID_COL, "left")
    )
    return annotated.fillna({"merges_applied": 0, "was_inserted": True})


def online_feature_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each customer's latest feature row for serving, flagging rows from the most recent snapshot."""
    history = read_table(spark, data_dir, "scored_snapshots").select(
        CUSTOMER_ID_COL, *MODEL_INPUTS, SNAPSHOT_TIME_COL
    )
    is_current = (
        col(SNAPSHOT_TIME_COL) == history.agg(F.max(SNAPSHOT_TIME_COL)).scalar()
    )
    latest_features = max_row_per_key(
        history, [CUSTOMER_ID_COL], [SNAPSHOT_TIME_COL]
    ).withColumn("is_current", is_current)
    return publish(latest_features, output or new_run_dir(spark, "online_features"))
