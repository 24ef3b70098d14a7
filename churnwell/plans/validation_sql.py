"""Reference SQL for the validation queries."""

from churnwell.plans.ingestion_sql import (
    SNAPSHOT_LINES,
    NUMBER_PATTERN,
    json_string_sql,
    safe_cast_sql,
)
from churnwell.schemas import (
    CATEGORICAL_INPUTS,
    DOUBLE,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    TABLE_SCHEMAS,
)

_PRIMARY_KEYS = (
    ("crm_customers", "customer_id"),
    ("subscriptions", "subscription_id"),
    ("product_events", "event_id"),
)
_ACCEPTED_VALUES = (
    ("crm_customers", "plan_type", "'basic', 'pro', 'enterprise'"),
    ("crm_customers", "region", "'na', 'emea', 'apac', 'latam'"),
    ("crm_customers", "company_size", "'small', 'mid_market', 'enterprise'"),
    ("subscriptions", "billing_interval", "'monthly', 'annual'"),
    ("subscriptions", "subscription_status", "'active', 'cancelled', 'past_due'"),
    (
        "product_events",
        "event_type",
        "'login', 'feature_use', 'support_ticket', 'payment_failed'",
    ),
)
_UNIT_INTERVAL_COLUMNS = (
    "support_ticket_rate",
    "payment_failure_rate",
    "churn_probability",
)

VALIDATE_RAW_CUSTOMERS = """
WITH results (check_name, column_name, violations, unexpected_values) AS (
    SELECT 'not_null', 'customer_id', count(*) - count(customer_id), []::VARCHAR[] FROM crm_customers
    UNION ALL SELECT 'not_null', 'signup_date', count(*) - count(signup_date), [] FROM crm_customers
    UNION ALL SELECT 'not_null', 'plan_type', count(*) - count(plan_type), [] FROM crm_customers
    UNION ALL SELECT 'not_null', 'monthly_recurring_revenue', count(*), [] FROM crm_customers
              WHERE monthly_recurring_revenue IS NULL OR isnan(monthly_recurring_revenue)
    UNION ALL SELECT 'unique_key', 'customer_id', count(*) - count(DISTINCT [customer_id]), [] FROM crm_customers
    UNION ALL SELECT 'accepted_values', 'plan_type', count(DISTINCT plan_type),
                     coalesce(list(DISTINCT plan_type ORDER BY plan_type), [])
              FROM crm_customers WHERE plan_type NOT IN ('basic', 'pro', 'enterprise')
    UNION ALL SELECT 'numeric_range', 'monthly_recurring_revenue', count(*), [] FROM crm_customers
              WHERE monthly_recurring_revenue < 0)
SELECT *, violations = 0 AS passed, bool_and(violations = 0) OVER () AS gate_passed FROM results
"""

QUARANTINE_BAD_CUSTOMERS = """
SELECT * EXCLUDE (checks), [name FOR name IN checks IF name IS NOT NULL] AS failed_checks,
       list_count(checks) > 0 AS quarantined
FROM (SELECT *, [
    CASE WHEN customer_id IS NULL OR signup_date IS NULL OR plan_type IS NULL
              OR monthly_recurring_revenue IS NULL OR isnan(monthly_recurring_revenue) THEN 'not_null' END,
    CASE WHEN count(customer_id) OVER (PARTITION BY customer_id) > 1 THEN 'unique_key' END,
    CASE WHEN plan_type NOT IN ('basic', 'pro', 'enterprise') THEN 'accepted_values' END,
    CASE WHEN monthly_recurring_revenue < 0 THEN 'numeric_range' END] AS checks FROM crm_customers)
"""

SNAPSHOT_QUARANTINE = f"""
WITH fields AS (
    SELECT loaded_at_utc, is_record, document IS NOT NULL AS sound, nullif(document ->> 'customer_id', '') AS id,
           nullif(document ->> 'signup_date', '') AS signup, nullif(document ->> 'plan_type', '') AS plan,
           nullif(document ->> 'monthly_recurring_revenue', '') AS revenue
    FROM {SNAPSHOT_LINES} WHERE source_name = 'customers'),
counts AS (
    SELECT loaded_at_utc, count(*) FILTER (sound) AS records,
           count(*) FILTER (is_record AND NOT sound) AS malformed_lines,
           4 * records - count(id) - count(signup) - count(plan) - count(revenue) AS missing_values,
           records - count(DISTINCT [id]) FILTER (sound) AS duplicate_count,
           count(DISTINCT plan) FILTER (plan NOT IN ('basic', 'pro', 'enterprise')) AS unexpected_plans,
           count(*) FILTER ({safe_cast_sql("revenue", NUMBER_PATTERN, "DOUBLE")} < 0) AS negative_revenue,
           malformed_lines + missing_values + duplicate_count + unexpected_plans + negative_revenue > 0 AS quarantined
    FROM fields GROUP BY loaded_at_utc)
SELECT *, loaded_at_utc IS NOT DISTINCT FROM max(loaded_at_utc) FILTER (NOT quarantined) OVER () AS in_use FROM counts
"""

SOURCE_MISSING_VALUES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS total_rows,
       count(*) FILTER ({field.name} IS NULL {f"OR isnan({field.name})" if field.dataType == DOUBLE else ""})
           AS missing_count,
       missing_count = 0 AS passed
FROM {table}""" for table, _ in _PRIMARY_KEYS for field in TABLE_SCHEMAS[table])

SOURCE_PRIMARY_KEYS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows, count(*) - count({key}) AS null_keys,
       count(*) - count(DISTINCT [{key}]) AS duplicate_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_copies,
       (SELECT count({key}) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1))
           AS conflicting_keys,
       null_keys = 0 AND duplicate_count = 0 AS passed
FROM {table}""" for table, key in _PRIMARY_KEYS)

UNEXPECTED_CATEGORY_VALUES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS unexpected_value,
       row_number() OVER (ORDER BY {column}) AS value_no, count(*) AS row_count
FROM {table} WHERE {column} NOT IN ({values}) GROUP BY {column}"""
    for table, column, values in _ACCEPTED_VALUES
)

FEATURE_RANGE_CHECKS = " UNION ALL ".join(f"""
SELECT feature_created_at, '{column}' AS column_name, count(value) AS checked_values,
       count(*) - count(value) AS missing_count, count(*) FILTER (value < 0) AS below_min,
       count(*) FILTER (value > 1 AND {column in _UNIT_INTERVAL_COLUMNS}) AS above_max, below_min + above_max = 0 AS passed
FROM (SELECT feature_created_at, CASE WHEN NOT isnan({column}::DOUBLE) THEN {column} END AS value FROM scored_snapshots)
GROUP BY feature_created_at""" for column in (*NUMERIC_INPUTS, "churn_probability"))

SOURCE_JOIN_COVERAGE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) FILTER (known AND present) AS matched_rows,
       count(*) FILTER (customer_id IS NULL) AS null_key_rows,
       count(customer_id) FILTER (known IS NULL) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (known IS NULL) AS orphan_customers,
       count(*) FILTER (present IS NULL) AS customers_without_rows
FROM (SELECT customer_id, true AS present FROM {table})
FULL JOIN (SELECT DISTINCT customer_id, true AS known FROM crm_customers WHERE customer_id IS NOT NULL)
    USING (customer_id)"""
    for table in (
        "subscriptions",
        "product_events",
        "prediction_logs",
        "observed_labels",
    )
)

VALIDATED_REQUESTS = """(
    SELECT *, CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN json_type(body, '$.records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
                   WHEN json_array_length(body, '$.records') = 0 THEN 'empty'
                   WHEN list_distinct(json_type(body, '$.records[*]')) <> ['OBJECT'] THEN 'bad_record'
                   ELSE 'valid' END AS outcome
    FROM (SELECT request_id, received_at, CASE WHEN json_valid(request_body) THEN request_body END AS body,
                 count(*) AS deliveries
          FROM scoring_requests GROUP BY ALL))"""

_NUMERIC_FIELDS = ", ".join(
    f"CASE WHEN json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN (record ->> '$.{name}')::DOUBLE END AS {name}"
    for name in NUMERIC_INPUTS
)
_STRING_FIELDS = ", ".join(
    f"{json_string_sql('record', name)} AS {name}"
    for name in ("customer_id", *CATEGORICAL_INPUTS)
)

REQUEST_RECORDS = f"""(
    SELECT request_id, received_at, record_no::INT AS record_no, {_NUMERIC_FIELDS}, {_STRING_FIELDS}
    FROM (SELECT *, unnest(body -> '$.records[*]') AS record,
                 generate_subscripts(json_extract(body, '$.records[*]'), 1) AS record_no
          FROM {VALIDATED_REQUESTS} WHERE outcome = 'valid'))"""

VALIDATE_SCORING_REQUESTS = f"""
SELECT request_id, deliveries, outcome, record_count, incomplete_records
FROM {VALIDATED_REQUESTS} LEFT JOIN (
    SELECT request_id, count(*)::INT AS record_count,
           (count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in MODEL_INPUTS)}))::INT AS incomplete_records
    FROM {REQUEST_RECORDS} GROUP BY request_id) USING (request_id)
"""
