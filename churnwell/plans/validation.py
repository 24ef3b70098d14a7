"""Data quality queries for source tables, raw snapshots, feature snapshots and scoring requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from churnwell import schemas
from churnwell.functions.numbers import array_sum
from churnwell.jobs.validation import quarantine_rows, quarantine_snapshots
from churnwell.operators import quality
from churnwell.operators.groups import union_by_name
from churnwell.operators.ordering import with_row_number
from churnwell.operators.quality import AcceptedValues, NotNull, NumericRange, UniqueKey
from churnwell.operators.requests import summarize_requests, with_validation_outcome
from churnwell.session import new_run_dir, spread
from churnwell.sources.tables import read_table

PRIMARY_KEYS = {
    schemas.SOURCE_TABLES[source]: key for source, key in schemas.SOURCE_KEYS.items()
}

CATEGORY_CHECKS = {
    "crm_customers": (
        AcceptedValues("plan_type", schemas.PLAN_TYPES),
        AcceptedValues("region", schemas.REGIONS),
        AcceptedValues("company_size", schemas.COMPANY_SIZES),
    ),
    "subscriptions": (
        AcceptedValues("billing_interval", schemas.BILLING_INTERVALS),
        AcceptedValues("subscription_status", schemas.SUBSCRIPTION_STATUSES),
    ),
    "product_events": (AcceptedValues("event_type", schemas.EVENT_TYPES),),
}

FEATURE_RANGES = (
    NumericRange("monthly_recurring_revenue", minimum=0),
    NumericRange("days_since_signup", minimum=0),
    NumericRange("support_ticket_rate", minimum=0, maximum=1),
    NumericRange("payment_failure_rate", minimum=0, maximum=1),
    NumericRange("mrr_per_active_day", minimum=0),
    NumericRange("total_events", minimum=0),
    NumericRange("active_days", minimum=0),
    NumericRange("churn_probability", minimum=0, maximum=1),
)

TABLES_ABOUT_CUSTOMERS = (
    "subscriptions",
    "product_events",
    "prediction_logs",
    "observed_labels",
)


def validate_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every default check on CRM customers. ``quality.enforce_quality_gate`` enforces them."""
    return quality.run_checks(read_table(spark, data_dir, "crm_customers"))


def quarantine_bad_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split CRM customers into accepted and quarantined rows, listing each row's failed checks."""
    return quarantine_rows(
        read_table(spark, data_dir, "crm_customers"),
        output or new_run_dir(spark, "customers"),
    )


def snapshot_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each staged customer snapshot, quarantine those that fail, and mark the active snapshot."""
    lines = read_table(spark, data_dir, "staged_lines")

    def count_violations(check_type: type[quality.Check]) -> Column:
        failures = F.filter(
            "failed_checks", lambda failure: failure["check_name"] == check_type.name
        )
        return array_sum(failures["violations"]).cast("long")

    return quarantine_snapshots(
        lines, "customers", output or new_run_dir(spark, "snapshot_verdicts")
    ).select(
        "loaded_at_utc",
        "records",
        "malformed_lines",
        count_violations(NotNull).alias("missing_values"),
        count_violations(UniqueKey).alias("duplicate_count"),
        count_violations(AcceptedValues).alias("unexpected_plans"),
        count_violations(NumericRange).alias("negative_revenue"),
        "quarantined",
        "in_use",
    )


def source_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values in every column of the three source tables."""
    return _union_table_results(
        {
            name: quality.missing_values(read_table(spark, data_dir, name))
            for name in PRIMARY_KEYS
        }
    )


def source_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's primary key for nulls, exact duplicates and conflicting rows."""
    return _union_table_results(
        {
            name: quality.profile_primary_key(read_table(spark, data_dir, name), key)
            for name, key in PRIMARY_KEYS.items()
        }
    )


def unexpected_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside each categorical source column's accepted set, with their row counts."""
    unexpected_by_table = {
        name: quality.unexpected_values(read_table(spark, data_dir, name), checks)
        for name, checks in CATEGORY_CHECKS.items()
    }
    numbered_values = with_row_number(
        _union_table_results(unexpected_by_table),
        "value_no",
        ["unexpected_value"],
        ["table_name", "column_name"],
    )
    return numbered_values.select(
        "table_name", "column_name", "unexpected_value", "value_no", "row_count"
    )


def feature_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range values per scored snapshot and numeric column."""
    return quality.profile_ranges(
        read_table(spark, data_dir, "scored_snapshots"),
        FEATURE_RANGES,
        [schemas.SNAPSHOT_TIME_COL],
    )


def source_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and customers with no matching rows for each table that references customers."""
    tables = {
        name: read_table(spark, data_dir, name) for name in TABLES_ABOUT_CUSTOMERS
    }
    return quality.compute_join_coverage(
        read_table(spark, data_dir, "crm_customers"), tables
    )


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction request and count its records that need imputation."""
    return summarize_requests(
        with_validation_outcome(spread(read_table(spark, data_dir, "scoring_requests")))
    )


def _union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        [
            result.select(lit(name).alias("table_name"), "*")
            for name, result in results.items()
        ]
    )
