"""SQL equivalents of the feature queries."""

from churnwell.plans.common_sql import MODEL_INPUTS_SQL, AS_OF_SQL, UNIQUE_CUSTOMERS
from churnwell.plans.ingestion_sql import (
    SNAPSHOT_LINES,
    DATE_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    safe_cast_sql,
)
from churnwell.plans.validation_sql import SNAPSHOT_QUARANTINE
from churnwell.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP,
)

_TYPE_PATTERNS = {
    STRING: ("'(?s).+'", "VARCHAR"),
    INT: (r"'[+-]?\d+'", "INT"),
    DOUBLE: (NUMBER_PATTERN, "DOUBLE"),
    BOOLEAN: ("'(?i)true|false'", "BOOLEAN"),
    DATE: (DATE_PATTERN, "DATE"),
    TIMESTAMP: (TIMESTAMP_PATTERN, "TIMESTAMP"),
}


def churn_features_sql(
    customers: str,
    subscriptions: str = "subscriptions",
    events: str = "product_events",
    as_of: str = AS_OF_SQL,
) -> str:
    """Build SQL that computes the curated features from the customer, subscription and event relations."""
    return f"""
SELECT c.*, coalesce(s.billing_interval, 'unknown') AS billing_interval, coalesce(s.auto_renew, false) AS auto_renew,
       coalesce(s.subscription_status, 'unknown') AS subscription_status,
       coalesce(uses, 0) AS feature_use, coalesce(logins, 0) AS login, coalesce(failures, 0) AS payment_failed,
       coalesce(tickets, 0) AS support_ticket, coalesce(total, 0) AS total_events, coalesce(dates, 0) AS active_days,
       last_event_at, (({as_of})::DATE - signup_date)::INT AS days_since_signup,
       support_ticket / greatest(total_events, 1) AS support_ticket_rate,
       payment_failed / greatest(total_events, 1) AS payment_failure_rate,
       monthly_recurring_revenue / greatest(active_days, 1) AS mrr_per_active_day, {as_of} AS feature_created_at
FROM {customers} c
LEFT JOIN (SELECT * FROM {subscriptions} QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
               subscription_start DESC, subscription_id DESC, billing_interval DESC, auto_renew DESC,
               subscription_status DESC) = 1) s USING (customer_id)
LEFT JOIN (SELECT customer_id, count(event_id) AS total, count(DISTINCT event_timestamp::DATE) AS dates,
                  max(event_timestamp) AS last_event_at,
                  count(event_id) FILTER (event_type = 'feature_use') AS uses,
                  count(event_id) FILTER (event_type = 'login') AS logins,
                  count(event_id) FILTER (event_type = 'payment_failed') AS failures,
                  count(event_id) FILTER (event_type = 'support_ticket') AS tickets
           FROM {events} GROUP BY customer_id) e USING (customer_id)
"""


def _latest_valid_snapshot_sql(source: str) -> str:
    well_formed_loads = f"""
        SELECT loaded_at_utc FROM {SNAPSHOT_LINES} WHERE source_name = '{source}'
        GROUP BY ALL HAVING count(document) = count(*) FILTER (is_record)"""
    valid_loads = (
        f"SELECT loaded_at_utc FROM ({SNAPSHOT_QUARANTINE}) WHERE in_use"
        if source == "customers"
        else well_formed_loads
    )
    columns = ", ".join(
        safe_cast_sql(f"document ->> '{field.name}'", *_TYPE_PATTERNS[field.dataType])
        + f" AS {field.name}"
        for field in SOURCE_SCHEMAS[source]
    )
    return f"""(
    SELECT {columns} FROM {SNAPSHOT_LINES}
    WHERE source_name = '{source}' AND is_record AND loaded_at_utc = (SELECT max(loaded_at_utc) FROM ({valid_loads})))"""


def _features_as_of_sql(cutoff: str) -> str:
    historical_features = churn_features_sql(
        f"(SELECT * FROM {UNIQUE_CUSTOMERS} WHERE signup_date < {cutoff})",
        f"(SELECT * FROM subscriptions WHERE subscription_start < {cutoff})",
        f"(SELECT * FROM product_events WHERE event_timestamp < {cutoff})",
        cutoff,
    )
    return f"""
SELECT customer_id, feature_created_at, days_since_signup, total_events, active_days, support_ticket_rate,
       payment_failure_rate, mrr_per_active_day, billing_interval
FROM ({historical_features})"""


CHURN_FEATURES = churn_features_sql("crm_customers")

FEATURES_FROM_RAW_ZONE = churn_features_sql(
    *map(_latest_valid_snapshot_sql, SOURCE_SCHEMAS)
)

TRAINING_FRAME = f"""
SELECT customer_id, {MODEL_INPUTS_SQL}, churned
FROM (SELECT * REPLACE (
          CASE WHEN NOT isnan(monthly_recurring_revenue) THEN monthly_recurring_revenue END
              AS monthly_recurring_revenue,
          CASE WHEN NOT isnan(mrr_per_active_day) THEN mrr_per_active_day END AS mrr_per_active_day)
      FROM ({churn_features_sql(UNIQUE_CUSTOMERS)}))
WHERE churned IN (0, 1)
"""

EVENT_TYPE_PIVOT = """
SELECT customer_id, event_type, count(event_id) AS event_count
FROM (SELECT customer_id, unnest((SELECT list_distinct(list(DISTINCT event_type)) FROM product_events)) AS event_type
      FROM (SELECT DISTINCT customer_id FROM product_events WHERE customer_id IS NOT NULL))
LEFT JOIN product_events USING (customer_id, event_type)
GROUP BY customer_id, event_type
"""

CUSTOMER_ENGAGEMENT = """
SELECT customer_id, count(event_id) FILTER (event_type = 'feature_use') AS feature_use,
       count(event_id) FILTER (event_type = 'login') AS login,
       count(event_id) FILTER (event_type = 'payment_failed') AS payment_failed,
       count(event_id) FILTER (event_type = 'support_ticket') AS support_ticket, count(event_id) AS total_events,
       count(DISTINCT event_timestamp::DATE) AS active_days, max(event_timestamp) AS last_event_at
FROM product_events WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LATEST_SUBSCRIPTION = """
SELECT * FROM subscriptions WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY subscription_start DESC, subscription_id DESC,
    billing_interval DESC, auto_renew DESC, subscription_status DESC, subscription_end DESC) = 1
"""

LATEST_SUBSCRIPTION_WITH_TIES = """
SELECT *, count(*) OVER (PARTITION BY customer_id, subscription_start) AS tied_rows
FROM subscriptions WHERE customer_id IS NOT NULL
QUALIFY subscription_start = max(subscription_start) OVER (PARTITION BY customer_id)
"""

POINT_IN_TIME_FEATURES = f"""
SELECT l.*, f.*
FROM observed_labels l LEFT JOIN LATERAL (
    SELECT feature_created_at, {MODEL_INPUTS_SQL} FROM scored_snapshots s
    WHERE s.customer_id = l.customer_id AND s.feature_created_at <= l.label_observed_at
    ORDER BY feature_created_at DESC LIMIT 1) f ON true
"""

FEATURE_BACKFILL = " UNION ALL ".join(
    _features_as_of_sql(f"TIMESTAMP '2025-{month:02d}-01'") for month in range(2, 8)
)
