"""Feature store jobs: upsert current features for all customers, or only for those with stale features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from churnwell.functions.times import format_stamp
from churnwell.operators.features import stale_only, build_usage_features
from churnwell.operators.groups import filter_unique_keys
from churnwell.operators.quality import NotNull, UniqueKey, flag_invalid_rows
from churnwell.schemas import CUSTOMER_ID_COL
from churnwell.session import run_in_parallel, materialize
from churnwell.sources.feature_store import TABLE_ROLES, FeatureStore
from churnwell.sources.tables import publish


def refresh_all(
    store: FeatureStore, customers: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert every customer's current features into both feature store tables.

    Rows with a null or duplicate id are quarantined under ``set_aside`` instead. Returns the offline table with
    the ``merge_action`` applied to each row.
    """
    step = f"refresh_{format_stamp(as_of)}"

    def compute_features() -> DataFrame:
        return materialize(
            store.conform(
                build_usage_features(
                    filter_unique_keys(customers, CUSTOMER_ID_COL), events, as_of
                )
            )
        )

    def quarantine_invalid_rows() -> DataFrame:
        invalid_rows = flag_invalid_rows(
            customers, [NotNull(CUSTOMER_ID_COL), UniqueKey(CUSTOMER_ID_COL)]
        ).filter("quarantined")
        return publish(
            invalid_rows.drop("quarantined"), f"{store.root}/set_aside/{step}"
        )

    features, _ = run_in_parallel(
        store.spark, [compute_features, quarantine_invalid_rows]
    )
    store.create()
    store.merge(features, step, TABLE_ROLES)

    existing_keys = store.before(step).select(
        CUSTOMER_ID_COL, lit(True).alias("_stored")
    )
    upserted_keys = features.select(CUSTOMER_ID_COL, lit(True).alias("_fresh"))
    action = (
        when(col("_fresh") & col("_stored"), "updated")
        .when(col("_fresh"), "inserted")
        .otherwise("kept")
    )
    merged = (
        store.table()
        .read()
        .join(existing_keys, CUSTOMER_ID_COL, "left")
        .join(upserted_keys, CUSTOMER_ID_COL, "left")
    )
    return merged.select(*store.schema.names, action.alias("merge_action"))


def refresh_stale(
    store: FeatureStore, customers: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert only the offline rows that are missing or older than the customer's latest event.

    Returns the refreshed rows with their ``refresh_reason``.
    """
    step = f"refresh_stale_{format_stamp(as_of)}"
    store.create()
    current = build_usage_features(
        filter_unique_keys(customers, CUSTOMER_ID_COL), events, as_of
    )
    stale = stale_only(current, store.before(step))
    refreshed = materialize(stale.select(*store.schema.names, "refresh_reason"))
    store.merge(refreshed, step, few=True)
    return refreshed
