"""Streaming jobs that incrementally update per-customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size

from churnwell.functions.times import day_of
from churnwell.operators.features import (
    event_aggregations,
    event_rate_columns,
    get_latest_subscriptions,
)
from churnwell.operators.groups import max_row_per_key
from churnwell.operators.skew import broadcast_if_small
from churnwell.schemas import CUSTOMER_ID_COL, EVENT_TYPES, SNAPSHOT_TIME_COL
from churnwell.session import materialize
from churnwell.sources.feature_store import ONLINE, FeatureStore
from churnwell.streaming.live import LiveTable, materialize_aggregation, start


def maintain_engagement(
    events_df: DataFrame, root: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain each customer's event counts, exact number of active days and friction rates.

    State holds one row per customer. Its set of dates grows with the number of distinct days, not with event volume.
    """
    totals_df = (
        events_df.filter(col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            *event_aggregations(),
            size(collect_set(day_of("event_timestamp")))
            .cast("long")
            .alias("active_days"),
        )
        .select(
            CUSTOMER_ID_COL,
            *EVENT_TYPES,
            "total_events",
            "active_days",
            "last_event_at",
        )
    )
    return materialize_aggregation(
        totals_df.withColumns(event_rate_columns()),
        [CUSTOMER_ID_COL],
        root,
        trigger_interval,
    )


def maintain_latest_subscriptions(
    subscriptions_df: DataFrame, root: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain each customer's latest subscription. A late-arriving row with an earlier start never replaces it."""
    return materialize_aggregation(
        get_latest_subscriptions(subscriptions_df),
        [CUSTOMER_ID_COL],
        root,
        trigger_interval,
    )


def upsert_online_features(
    features_df: DataFrame, store: FeatureStore, trigger_interval: str | None = None
) -> LiveTable:
    """Upsert incoming feature rows into the online table, skipping any that are not newer than the stored row.

    The table itself serves as the state: each micro-batch scans the stored keys and timestamps, filters them to the
    keys in the batch, and writes only changed rows.
    """
    store.create()
    online_table = store.table(ONLINE)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        valid_df = store.conform(batch_df).dropna(subset=store.key)
        latest_df = materialize(
            max_row_per_key(valid_df, [store.key], [SNAPSHOT_TIME_COL])
        )
        existing_df = online_table.read(
            among=broadcast_if_small(latest_df.select(store.key))
        )
        stored_times_df = existing_df.select(
            store.key, col(SNAPSHOT_TIME_COL).alias("_stored_at")
        )
        is_newer = col("_stored_at").isNull() | (
            col(SNAPSHOT_TIME_COL) > col("_stored_at")
        )
        online_table.upsert(
            store.conform(
                latest_df.join(stored_times_df, store.key, "left").filter(is_newer)
            ),
            f"stream_{batch_name}",
        )

    return LiveTable(
        start(
            features_df, upsert_batch, f"{store.root}/online_stream", trigger_interval
        ),
        online_table.read,
    )
