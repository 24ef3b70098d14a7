"""Per-customer churn features from CRM accounts, subscriptions and product events.

Events and subscriptions are reduced to one row per customer before any join. Partial aggregation prevents
shuffle skew, even when a single customer accounts for a third of the events.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
)

from churnwell.functions.numbers import per_unit, nan_to_null
from churnwell.functions.times import timestamp_literal, day_of
from churnwell.operators.groups import (
    max_row_per_key,
    union_by_name,
    filter_unique_keys,
)
from churnwell.operators.skew import NO_HOT_KEYS, HotKeys, salted_left_join
from churnwell.schemas import (
    CUSTOMER_ID_COL,
    EVENT_TYPES,
    LABEL_COL,
    MODEL_INPUTS,
    REVENUE_COL,
    SNAPSHOT_TIME_COL,
)
from churnwell.session import collect_bounded

# Sort columns for selecting a customer's latest subscription, in order of precedence.
SUBSCRIPTION_ORDER = (
    "subscription_start",
    "subscription_id",
    "billing_interval",
    "auto_renew",
    "subscription_status",
)

# Subscription features and their defaults when the subscription or the field is missing.
SUBSCRIPTION_DEFAULTS = {
    "billing_interval": "unknown",
    "auto_renew": False,
    "subscription_status": "unknown",
}

MAX_PIVOT_COLUMNS = 10_000


def event_aggregations(event_types: Sequence[str] = EVENT_TYPES) -> list[Column]:
    """Return aggregates for per-type counts, ``total_events`` and ``last_event_at``. Counts skip null event ids."""
    counted_type = when(col("event_id").isNotNull(), col("event_type"))
    return [
        *(
            count_if(counted_type == event_type).alias(event_type)
            for event_type in event_types
        ),
        count("event_id").alias("total_events"),
        F.max("event_timestamp").alias("last_event_at"),
    ]


def event_rate_columns() -> dict[str, Column]:
    """Return expressions for support tickets and failed payments as fractions of a customer's events."""
    return {
        "support_ticket_rate": per_unit(col("support_ticket"), col("total_events")),
        "payment_failure_rate": per_unit(col("payment_failed"), col("total_events")),
    }


def engagement(
    events_df: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each customer's event counts, exact number of active days and last event time.

    Active days are encoded as one bitmap per 64-day block, so each task shuffles a few rows per customer
    instead of one per day.
    """
    epoch_day = unix_date(day_of("event_timestamp"))
    day_bit = call_function("shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63))
    block_counts_df = (
        events_df.filter(col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL, *by, shiftright(epoch_day, 6))
        .agg(
            *event_aggregations(event_types),
            bit_count(bit_or(day_bit)).alias("active_days"),
        )
    )
    return block_counts_df.groupBy(CUSTOMER_ID_COL, *by).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _counts(event_types)),
        F.max("last_event_at").alias("last_event_at"),
    )


def get_latest_subscriptions(subscriptions_df: DataFrame) -> DataFrame:
    """Return the single latest subscription per customer, ranking null start dates lowest. Supports streaming."""
    return max_row_per_key(
        subscriptions_df.filter(col(CUSTOMER_ID_COL).isNotNull()),
        [CUSTOMER_ID_COL],
        SUBSCRIPTION_ORDER,
    )


def get_latest_subscriptions_with_ties(subscriptions_df: DataFrame) -> DataFrame:
    """Return all subscriptions with each customer's latest start date, with their count as ``tied_rows``."""
    valid_df = subscriptions_df.filter(
        col(CUSTOMER_ID_COL).isNotNull() & col("subscription_start").isNotNull()
    )
    start_counts_df = valid_df.groupBy(
        CUSTOMER_ID_COL, col("subscription_start").alias("_start")
    ).agg(count("*").alias("tied_rows"))
    joined_df = salted_left_join(
        valid_df,
        CUSTOMER_ID_COL,
        max_row_per_key(start_counts_df, [CUSTOMER_ID_COL], ["_start"]),
    )
    return joined_df.filter(col("subscription_start") >= col("_start")).select(
        *valid_df.columns, "tied_rows"
    )


def churn_features(
    customers_df: DataFrame,
    subscriptions_df: DataFrame,
    events_df: DataFrame,
    as_of: datetime,
    extra_event_types: Sequence[str] = (),
    hot: HotKeys | None = None,
    fill_extra_counts: bool = True,
) -> DataFrame:
    """Add subscription, engagement, tenure, friction and revenue features to every customer row.

    ``as_of`` is used as the current time and does not filter the input; use ``feature_history`` for
    point-in-time features. If ``fill_extra_counts`` is false, the ``extra_event_types`` counts stay null
    for customers with no events.
    """
    event_types = (*EVENT_TYPES, *extra_event_types)
    latest_subscriptions_df = get_latest_subscriptions(
        subscriptions_df.select(CUSTOMER_ID_COL, *SUBSCRIPTION_ORDER)
    )
    joined_df = salted_left_join(
        customers_df,
        CUSTOMER_ID_COL,
        latest_subscriptions_df.select(CUSTOMER_ID_COL, *SUBSCRIPTION_DEFAULTS),
        engagement(events_df, event_types),
        hot=hot,
    )
    zero_fill_types = event_types if fill_extra_counts else EVENT_TYPES
    return _with_derived_features(
        joined_df.fillna(SUBSCRIPTION_DEFAULTS),
        timestamp_literal(as_of),
        zero_fill_types,
    )


def build_unique_customer_features(
    customers_df: DataFrame,
    subscriptions_df: DataFrame,
    events_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build ``churn_features`` for customers whose id is non-null and occurs exactly once."""
    return churn_features(
        filter_unique_keys(customers_df, CUSTOMER_ID_COL),
        subscriptions_df,
        events_df,
        as_of,
        hot=NO_HOT_KEYS,
    )


def build_usage_features(
    customers_df: DataFrame, events_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build ``churn_features`` without the subscription columns. Assumes customer ids are unique."""
    return _with_derived_features(
        customers_df.join(engagement(events_df), CUSTOMER_ID_COL, "left"),
        timestamp_literal(as_of),
    )


def stale_only(features_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the feature rows that need a refresh, with a ``refresh_reason``.

    A refresh is needed when the stored row is missing, has no timestamp or predates the customer's last event.
    """
    stored_times_df = stored_df.select(
        CUSTOMER_ID_COL,
        col(SNAPSHOT_TIME_COL).alias("_stamp"),
        lit(True).alias("_stored"),
    )
    refresh_reason = (
        when(col("_stored").isNull(), "new")
        .when(col("_stamp").isNull(), "unstamped")
        .when(col("last_event_at") > col("_stamp"), "new_events")
    )
    joined_df = features_df.join(stored_times_df, CUSTOMER_ID_COL, "left").select(
        *features_df.columns, refresh_reason.alias("refresh_reason")
    )
    return joined_df.dropna(subset="refresh_reason")


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(col(LABEL_COL).isin(0, 1))


def select_training_data(features_df: DataFrame) -> DataFrame:
    """Select the customer id, model inputs and label from labelled rows, replacing NaN with null."""
    input_cols = (nan_to_null(features_df, name).alias(name) for name in MODEL_INPUTS)
    return labelled(features_df).select(
        CUSTOMER_ID_COL, *input_cols, col(LABEL_COL).cast("int")
    )


def feature_history(
    customers_df: DataFrame,
    subscriptions_df: DataFrame,
    events_df: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Compute point-in-time features as of the start of each cutoff date. Assumes unique, non-null customer ids.

    Each cutoff uses only earlier data. Events are scanned once regardless of the number of cutoffs: each is
    assigned to the period ending at the next cutoff, and the periods are summed cumulatively.
    """
    cutoff_dates = sorted(set(cutoffs))

    def get_next_cutoff(date_col: Column) -> Column:
        return coalesce(*(when(date_col < cutoff, cutoff) for cutoff in cutoff_dates))

    past_events_df = events_df.filter(
        col("event_timestamp") < lit(cutoff_dates[-1]).cast("timestamp_ntz")
    )
    engagement_df = engagement(
        past_events_df.withColumn(
            "_cutoff", get_next_cutoff(day_of("event_timestamp"))
        ),
        by=["_cutoff"],
    )
    billing_df = (
        subscriptions_df.filter(
            col(CUSTOMER_ID_COL).isNotNull()
            & (col("subscription_start") < cutoff_dates[-1])
        )
        .groupBy(
            CUSTOMER_ID_COL, get_next_cutoff(col("subscription_start")).alias("_cutoff")
        )
        .agg(
            F.max(
                struct("subscription_start", "subscription_id", "billing_interval")
            ).alias("_billing")
        )
    )
    spine_df = customers_df.select(
        CUSTOMER_ID_COL,
        "signup_date",
        REVENUE_COL,
        explode(lit(cutoff_dates)).alias("_cutoff"),
    ).filter(col("signup_date") < col("_cutoff"))

    # Each customer has at most three rows per cutoff here, so every window partition is small.
    running_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("_cutoff")
    running_df = union_by_name([spine_df, engagement_df, billing_df]).withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in _counts(EVENT_TYPES)},
            "billing_interval": F.max("_billing").over(running_window)[
                "billing_interval"
            ],
        }
    )
    history_df = _with_derived_features(
        running_df.filter(col("signup_date").isNotNull()),
        col("_cutoff").cast("timestamp_ntz"),
    )
    return history_df.fillna(
        SUBSCRIPTION_DEFAULTS["billing_interval"], "billing_interval"
    ).select(
        CUSTOMER_ID_COL,
        SNAPSHOT_TIME_COL,
        "days_since_signup",
        "total_events",
        "active_days",
        "support_ticket_rate",
        "payment_failure_rate",
        "mrr_per_active_day",
        "billing_interval",
    )


def generate_column_aliases(prefix: str, raw_names: Iterable[str]) -> dict[str, str]:
    """Return a mapping of unique, sanitized column aliases to raw names, numbered in sorted order."""
    return {
        f"{prefix}_{index}_{re.sub('[^a-z0-9]+', '_', name.lower()[:64])}".rstrip(
            "_"
        ): name
        for index, name in enumerate(sorted(raw_names), 1)
    }


def pivot_event_types(
    events_df: DataFrame, max_columns: int = MAX_PIVOT_COLUMNS
) -> DataFrame:
    """Pivot events to one row per customer, with a count column for each distinct event type.

    Event types can be empty or differ only in case or whitespace, so column names include an index. Each
    column stores its original event type under the ``event_type`` metadata key.
    """
    type_rows = collect_bounded(
        events_df.select("event_type").dropna().distinct(), max_columns, "event types"
    )
    event_types = sorted(row["event_type"] for row in type_rows)
    aliases = list(generate_column_aliases("type", event_types))
    type_index = array_position(
        lit(event_types).cast("array<string>"), col("event_type")
    ).alias("_type_no")
    pivoted_df = (
        events_df.filter(col(CUSTOMER_ID_COL).isNotNull())
        .select(CUSTOMER_ID_COL, "event_id", type_index)
        .groupBy(CUSTOMER_ID_COL)
        .pivot("_type_no", list(range(1, len(event_types) + 1)))
        .agg(count("event_id"))
    )
    return pivoted_df.select(
        CUSTOMER_ID_COL,
        *(
            coalesce(col(str(index)), lit(0)).alias(
                name, metadata={"event_type": event_type}
            )
            for index, (name, event_type) in enumerate(zip(aliases, event_types), 1)
        ),
    )


def _counts(event_types: Sequence[str]) -> list[str]:
    return [*event_types, "total_events", "active_days"]


def _with_derived_features(
    df: DataFrame, as_of: Column, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    return df.fillna(0, _counts(event_types)).withColumns(
        {
            "days_since_signup": datediff(as_of.cast("date"), "signup_date"),
            **event_rate_columns(),
            "mrr_per_active_day": per_unit(col(REVENUE_COL), col("active_days")),
            SNAPSHOT_TIME_COL: as_of,
        }
    )
