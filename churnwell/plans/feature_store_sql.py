"""SQL equivalents of the feature store queries."""

from churnwell.plans.common_sql import MODEL_INPUTS_SQL, LATEST_TIME, UNIQUE_CUSTOMERS
from churnwell.plans.features_sql import churn_features_sql
from churnwell.schemas import DOUBLE, FEATURE_TABLE_SCHEMA

_COLUMNS = ", ".join(FEATURE_TABLE_SCHEMA.names)

FEATURE_TABLE_CONTRACT = " UNION ALL ".join(
    f"""
SELECT '{role}' AS table_role, '{field.name}' AS column_name, {column_no} AS column_no,
       '{field.dataType.simpleString()}' AS data_type, {field.name == "customer_id"} AS is_key,
       $${field.metadata["comment"]}$$ AS description, count(*) AS row_count,
       count(*) FILTER ({field.name} IS NULL {f"OR isnan({field.name})" if field.dataType == DOUBLE else ""})
           AS missing_count
FROM offline_features WHERE {role == "offline"}"""
    for role in ("offline", "online")
    for column_no, field in enumerate(FEATURE_TABLE_SCHEMA, 1)
)

FEATURE_STORE_REFRESH = f"""
WITH fresh AS ({churn_features_sql(UNIQUE_CUSTOMERS)})
SELECT {_COLUMNS},
       CASE WHEN customer_id IN (SELECT customer_id FROM offline_features) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM fresh
UNION ALL
SELECT {_COLUMNS}, 'kept' FROM offline_features ANTI JOIN fresh USING (customer_id)
"""

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT {_COLUMNS},
       CASE WHEN is_stored IS NULL THEN 'new' WHEN stamp IS NULL THEN 'unstamped'
            WHEN last_event_at > stamp THEN 'new_events' END AS refresh_reason
FROM ({churn_features_sql(UNIQUE_CUSTOMERS)})
LEFT JOIN (SELECT customer_id, true AS is_stored, feature_created_at AS stamp FROM offline_features) USING (customer_id)
WHERE refresh_reason IS NOT NULL
"""

FEATURE_UPSERT = f"""
SELECT {_COLUMNS}, count(batch) OVER customer AS merges_applied,
       bool_and(batch IS NOT NULL) OVER customer AS was_inserted
FROM (SELECT DISTINCT {_COLUMNS}, feature_created_at AS batch FROM scored_snapshots
      UNION ALL SELECT {_COLUMNS}, NULL FROM offline_features)
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch DESC NULLS LAST) = 1
"""

ONLINE_FEATURE_SNAPSHOT = f"""
SELECT customer_id, {MODEL_INPUTS_SQL}, feature_created_at, feature_created_at = {LATEST_TIME} AS is_current
FROM scored_snapshots QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_created_at DESC) = 1
"""
