"""Queries that build current and point-in-time customer features."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from churnwell.jobs.features import build_from_raw_zone, source_from_objects
from churnwell.jobs.open_features import (
    EVENT_TYPE,
    SOURCE_COLUMN,
    parse_customer_objects,
    get_discovered_columns,
    build_dynamic_features,
)
from churnwell.operators import features
from churnwell.operators.groups import filter_unique_keys
from churnwell.operators.labels import with_point_in_time_features
from churnwell.plans import AS_OF
from churnwell.schemas import CUSTOMER_ID_COL, SOURCE_SCHEMAS
from churnwell.session import run_in_parallel, materialize, new_run_dir
from churnwell.sources.tables import (
    publish,
    publish_snapshots,
    read_sources,
    read_table,
    read_tables,
)


def churn_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the curated dataset: each CRM row with its subscription, engagement, tenure and friction features."""
    features_df = features.churn_features(*read_sources(spark, data_dir), as_of)
    return publish(features_df, output or new_run_dir(spark, "features"))


def features_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the curated dataset from the CSV exports, handling different encodings and column orders."""
    objects = read_table(spark, data_dir, "source_objects")
    sources = [source_from_objects(objects, name) for name in SOURCE_SCHEMAS]
    return publish(
        features.churn_features(*sources, as_of),
        output or new_run_dir(spark, "features"),
    )


def open_schema_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish ``features_from_csv`` with a column for each additional customer field and event type in the exports.

    The returned DataFrame packs those columns into arrays of their original names and their values.
    """
    objects = read_table(spark, data_dir, "source_objects")
    subscriptions, parsed_events = (
        source_from_objects(objects, name)
        for name in ("subscriptions", "product_events")
    )
    # Materialize the events because they are read twice, first to discover the event types.
    customers, events = run_in_parallel(
        spark,
        [lambda: parse_customer_objects(objects), lambda: materialize(parsed_events)],
    )
    features_df = publish(
        build_dynamic_features(customers, subscriptions, events, as_of),
        output or new_run_dir(spark, "features"),
    )
    customer_columns = get_discovered_columns(features_df, SOURCE_COLUMN)
    event_columns = get_discovered_columns(features_df, EVENT_TYPE)
    return features_df.withColumns(
        {
            "extra_columns": lit(list(customer_columns.values())).cast("array<string>"),
            "extra_values": array(*customer_columns).cast("array<string>"),
            "extra_event_types": lit(list(event_columns.values())).cast(
                "array<string>"
            ),
            "extra_event_counts": array(*event_columns).cast("array<bigint>"),
        }
    ).drop(*customer_columns, *event_columns)


def features_from_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the curated dataset from each source's latest valid raw snapshot, treating sources with none as empty."""
    lines = read_table(spark, data_dir, "staged_lines")
    return build_from_raw_zone(
        lines, lines, output or new_run_dir(spark, "features"), as_of, allow_gaps=True
    )


def training_frame(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten model inputs and the label for each labelled customer with a unique ID."""
    return features.select_training_data(
        features.build_unique_customer_features(*read_sources(spark, data_dir), as_of)
    )


def event_type_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-customer event counts pivoted by type, and return them unpivoted with the original type names."""
    pivoted = features.pivot_event_types(read_table(spark, data_dir, "product_events"))
    published = publish(pivoted, output or new_run_dir(spark, "event_counts"))
    count_fields = [
        field for field in published.schema if field.name != CUSTOMER_ID_COL
    ]
    counts_by_type = map_from_arrays(
        lit([field.metadata["event_type"] for field in count_fields]).cast(
            "array<string>"
        ),
        array(*(field.name for field in count_fields)).cast("array<bigint>"),
    )
    return published.select(
        CUSTOMER_ID_COL, explode(counts_by_type).alias("event_type", "event_count")
    )


def customer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, active days and last event time per customer, including those missing from the CRM."""
    return features.engagement(read_table(spark, data_dir, "product_events"))


def latest_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest subscription for each customer, as used to build the features."""
    return features.get_latest_subscriptions(
        read_table(spark, data_dir, "subscriptions")
    )


def latest_subscription_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recently started subscriptions, including ties, which can cause join fan-out."""
    return features.get_latest_subscriptions_with_ties(
        read_table(spark, data_dir, "subscriptions")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observed label to the features available as of its observation time."""
    return with_point_in_time_features(
        *read_tables(spark, data_dir, "observed_labels", "scored_snapshots")
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 6,
) -> DataFrame:
    """Backfill features at the start of each of the last ``months`` months, using only data before each cutoff."""
    as_of_month_index = as_of.year * 12 + as_of.month - 1
    cutoffs = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(as_of_month_index - months + 1, as_of_month_index + 1)
    ]
    customers, subscriptions, events = read_sources(spark, data_dir)
    history = features.feature_history(
        filter_unique_keys(customers, CUSTOMER_ID_COL), subscriptions, events, cutoffs
    )
    snapshot_times = [datetime.combine(cutoff, time.min) for cutoff in cutoffs]
    return publish_snapshots(
        history, output or new_run_dir(spark, "feature_history"), snapshot_times
    )
