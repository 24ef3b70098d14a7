"""The data model: column names, accepted values and the schemas of the standard tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from churnwell.errors import SchemaError

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()

CUSTOMER_ID_COL = "customer_id"
LABEL_COL = "churned"
SCORE_COL = "churn_probability"
PREDICTION_COL = "churn_prediction"
REVENUE_COL = "monthly_recurring_revenue"
SNAPSHOT_TIME_COL = "feature_created_at"
MODEL_KEY_COLS = ("model_name", "model_version")

# Accepted values for each categorical source column.
PLAN_TYPES = ("basic", "pro", "enterprise")
REGIONS = ("na", "emea", "apac", "latam")
COMPANY_SIZES = ("small", "mid_market", "enterprise")
BILLING_INTERVALS = ("monthly", "annual")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "past_due")
EVENT_TYPES = ("feature_use", "login", "payment_failed", "support_ticket")

# Scorecard metrics: classification metrics, followed by the cost and results of retention outreach.
MODEL_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
BUSINESS_METRICS = (
    "customers_flagged_for_retention",
    "true_churners_captured",
    "false_positive_outreach",
    "missed_churners",
    "estimated_retention_spend",
)
SCORECARD_METRICS = MODEL_METRICS + BUSINESS_METRICS


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The model's ten input features, in feature vector order.
INPUT_TYPES = {
    "monthly_recurring_revenue": DOUBLE,
    "days_since_signup": INT,
    "support_ticket_rate": DOUBLE,
    "payment_failure_rate": DOUBLE,
    "mrr_per_active_day": DOUBLE,
    "total_events": LONG,
    "active_days": LONG,
    "plan_type": STRING,
    "billing_interval": STRING,
    "subscription_status": STRING,
}
MODEL_INPUTS = tuple(INPUT_TYPES)
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if INPUT_TYPES[name] != STRING)
CATEGORICAL_INPUTS = tuple(name for name in MODEL_INPUTS if INPUT_TYPES[name] == STRING)

METRICS_SCHEMA = struct(**dict.fromkeys(SCORECARD_METRICS, DOUBLE))

SOURCE_SCHEMAS = {
    "customers": struct(
        customer_id=STRING,
        signup_date=DATE,
        plan_type=STRING,
        monthly_recurring_revenue=DOUBLE,
        region=STRING,
        company_size=STRING,
        churned=INT,
    ),
    "subscriptions": struct(
        subscription_id=STRING,
        customer_id=STRING,
        subscription_start=DATE,
        subscription_end=DATE,
        billing_interval=STRING,
        auto_renew=BOOLEAN,
        subscription_status=STRING,
    ),
    "product_events": struct(
        event_id=STRING,
        customer_id=STRING,
        event_timestamp=TIMESTAMP,
        event_type=STRING,
        event_value=DOUBLE,
    ),
}

# Feature table schema. Descriptions are persisted as column comments.
FEATURE_TABLE_SCHEMA = StructType(
    [
        StructField(name, data_type, metadata={"comment": description})
        for name, data_type, description in (
            (
                "customer_id",
                STRING,
                "The customer's id in the CRM; the key of the table",
            ),
            ("monthly_recurring_revenue", DOUBLE, "What the customer pays per month"),
            (
                "days_since_signup",
                INT,
                "Days from signup to the day the row was computed",
            ),
            ("support_ticket_rate", DOUBLE, "Support tickets per product event"),
            ("payment_failure_rate", DOUBLE, "Failed payments per product event"),
            (
                "mrr_per_active_day",
                DOUBLE,
                "Monthly revenue divided by the days with any activity",
            ),
            ("feature_created_at", TIMESTAMP, "When the row was computed, in UTC"),
        )
    ]
)

# Maps each source to its standard table.
SOURCE_TABLES = {
    "customers": "crm_customers",
    "subscriptions": "subscriptions",
    "product_events": "product_events",
}
SOURCE_KEYS = {
    "customers": CUSTOMER_ID_COL,
    "subscriptions": "subscription_id",
    "product_events": "event_id",
}

TABLE_SCHEMAS = {
    **{table: SOURCE_SCHEMAS[source] for source, table in SOURCE_TABLES.items()},
    "source_objects": struct(
        object_key=STRING, source_name=STRING, text_encoding=STRING, csv_bytes=BINARY
    ),
    "staged_lines": struct(source_file=STRING, line_no=LONG, line_text=STRING),
    "offline_features": FEATURE_TABLE_SCHEMA,
    "scored_snapshots": struct(
        customer_id=STRING,
        feature_created_at=TIMESTAMP,
        **INPUT_TYPES,
        churn_probability=DOUBLE,
    ),
    "prediction_logs": struct(
        request_id=STRING,
        customer_id=STRING,
        churn_probability=DOUBLE,
        model_name=STRING,
        model_version=STRING,
        scored_at=TIMESTAMP,
    ),
    "observed_labels": struct(
        customer_id=STRING, churned=INT, label_observed_at=TIMESTAMP
    ),
    "scoring_requests": struct(
        request_id=STRING, received_at=TIMESTAMP, request_body=STRING
    ),
    "model_terms": struct(
        term_id=LONG,
        model_name=STRING,
        model_version=STRING,
        feature=STRING,
        category=STRING,
        fill_value=DOUBLE,
        center=DOUBLE,
        spread=DOUBLE,
        weight=DOUBLE,
    ),
    "training_runs": struct(
        run_id=LONG,
        training_id=LONG,
        model_name=STRING,
        params=STRING,
        metrics=METRICS_SCHEMA,
        data_version=STRING,
        finished_at=TIMESTAMP,
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise if ``df`` is missing any of ``columns``, which Spark would often silently fill with nulls."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"{description} lacks the columns: {', '.join(missing_cols)}")


def quoted(column: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including any dots."""
    return "`" + column.replace("`", "``") + "`"
