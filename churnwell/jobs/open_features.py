"""Feature job for evolving schemas: extra customer columns and event types automatically become features.

Source names can be empty, or collide with each other or with a feature, even if they differ in case. Each discovered
column therefore gets a numbered alias, and its original name is stored in the column metadata.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnwell.functions.parsing import parse_as
from churnwell.jobs.features import exports_in_folder, source_from_folder
from churnwell.operators.features import (
    MAX_PIVOT_COLUMNS,
    churn_features,
    generate_column_aliases,
)
from churnwell.schemas import EVENT_TYPES, SOURCE_SCHEMAS, SOURCE_TABLES, STRING
from churnwell.session import collect_bounded, materialize
from churnwell.sources import csv_files, files
from churnwell.sources.tables import publish, read_parquet, read_table

# Metadata keys that store a discovered column's original name.
SOURCE_COLUMN = "source_column"
EVENT_TYPE = "event_type"


def run_open_feature_job(
    spark: SparkSession,
    input_root: str,
    output: str,
    as_of: datetime,
    allow_gaps: bool = False,
) -> DataFrame:
    """Run ``build_dynamic_features`` on the tables or CSV exports under ``input_root`` and overwrite ``output``."""
    exports = exports_in_folder(spark, input_root, "customers", allow_gaps)
    customers = (
        _read_customers_table(spark, input_root)
        if exports is None
        else parse_customer_objects(exports)
    )
    other_sources = (
        source_from_folder(spark, input_root, name, allow_gaps)
        for name in ("subscriptions", "product_events")
    )
    return publish(build_dynamic_features(customers, *other_sources, as_of), output)


def parse_customer_objects(
    objects: DataFrame, max_columns: int = MAX_PIVOT_COLUMNS
) -> DataFrame:
    """Parse customers from CSV objects, adding a string column for each undeclared name in any header."""
    objects = objects.filter(col("source_name") == "customers")
    schema = SOURCE_SCHEMAS["customers"]
    extra_headers = csv_files.header_names(objects).filter(
        ~col("column_name").isin(schema.names)
    )
    aliases = generate_column_aliases(
        "column",
        (name for (name,) in collect_bounded(extra_headers, max_columns, "columns")),
    )
    raw_records = csv_files.text_records(
        csv_files.split_into_blocks(objects), [*schema.names, *aliases], aliases
    )
    extra_columns = (parse_as(col(column), STRING).alias(column) for column in aliases)
    records = csv_files.with_types(raw_records, schema).select(
        *schema.names, *extra_columns
    )
    return materialize(_with_original_names(records, SOURCE_COLUMN, aliases))


def build_dynamic_features(
    customers: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    as_of: datetime,
    max_columns: int = MAX_PIVOT_COLUMNS,
) -> DataFrame:
    """Build ``churn_features`` plus a count per extra event type. These counts are null for customers without events."""
    extra_types = (
        events.select("event_type")
        .filter(~col("event_type").isin(*EVENT_TYPES))
        .distinct()
    )
    aliases = generate_column_aliases(
        "type",
        (name for (name,) in collect_bounded(extra_types, max_columns, "event types")),
    )
    aliased_events = events.replace(
        {name: column for column, name in aliases.items()}, subset="event_type"
    )
    features = churn_features(
        customers,
        subscriptions,
        aliased_events,
        as_of,
        list(aliases),
        fill_extra_counts=False,
    )
    return _with_original_names(features, EVENT_TYPE, aliases)


def get_discovered_columns(features: DataFrame, metadata_key: str) -> dict[str, str]:
    """Map each ``SOURCE_COLUMN`` or ``EVENT_TYPE`` column to its original name, ordered by original name."""
    return {
        field.name: field.metadata[metadata_key]
        for field in features.schema
        if metadata_key in field.metadata
    }


def _read_customers_table(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the customers table, preserving the types of any extra columns."""
    table = SOURCE_TABLES["customers"]
    declared_columns = SOURCE_SCHEMAS["customers"].names
    stored_columns = read_parquet(
        spark, f"{files.escape_glob(input_root)}/{table}.parquet"
    ).columns
    aliases = generate_column_aliases(
        "column", (name for name in stored_columns if name not in declared_columns)
    )
    return _with_original_names(
        read_table(spark, input_root, table, stored_as=aliases), SOURCE_COLUMN, aliases
    )


def _with_original_names(
    df: DataFrame, metadata_key: str, original_names: dict[str, str]
) -> DataFrame:
    annotated = {
        column: col(column).alias(column, metadata={metadata_key: name})
        for column, name in original_names.items()
    }
    return df.select([annotated.get(column, column) for column in df.columns])
