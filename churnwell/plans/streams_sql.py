"""Reference SQL for the final output of the streaming queries, computed in batch over the full input."""

from churnwell.plans.common_sql import (
    EARLIEST_SNAPSHOT,
    EARLIEST_TIME,
    IS_PROBABILITY,
    with_score_sql,
)
from churnwell.plans.drift_sql import PAIRWISE_DRIFT
from churnwell.plans.evaluation_sql import LABELLED_PREDICTIONS
from churnwell.plans.features_sql import CUSTOMER_ENGAGEMENT, LATEST_SUBSCRIPTION
from churnwell.plans.ingestion_sql import PARSED_LINES, json_string_sql
from churnwell.plans.monitoring_sql import MEAN_SCORE
from churnwell.plans.validation_sql import REQUEST_RECORDS
from churnwell.schemas import FEATURE_TABLE_SCHEMA

_STORED_COLUMNS = ", ".join(FEATURE_TABLE_SCHEMA.names)

STREAM_RAW_LOAD = f"""
SELECT source_file, count(document) AS loaded_records, count(*) - count(document) AS rejected_lines,
       count(DISTINCT nullif({json_string_sql("document", "customer_id")}, '')) AS distinct_customers
FROM {PARSED_LINES} WHERE is_record GROUP BY source_file
"""

STREAM_EVENT_QUALITY = """
SELECT event_timestamp::DATE AS event_day, count(*) AS total_rows,
       count(*) FILTER (event_id IS NULL OR customer_id IS NULL) AS missing_keys,
       count(event_id) - count(DISTINCT event_id) AS duplicate_ids,
       count(*) FILTER (event_type NOT IN ('login', 'feature_use', 'support_ticket', 'payment_failed'))
           AS unexpected_types,
       count(*) FILTER (event_value < 0) AS negative_values,
       missing_keys + duplicate_ids + unexpected_types + negative_values = 0 AS passed
FROM product_events GROUP BY event_day
"""

STREAM_ENGAGEMENT_FEATURES = f"""
SELECT *, support_ticket / greatest(total_events, 1) AS support_ticket_rate,
       payment_failed / greatest(total_events, 1) AS payment_failure_rate
FROM ({CUSTOMER_ENGAGEMENT})
"""

STREAM_LATEST_SUBSCRIPTION = LATEST_SUBSCRIPTION

STREAM_ONLINE_FEATURES = f"""
SELECT {_STORED_COLUMNS}
FROM (SELECT {_STORED_COLUMNS}, 1 AS arrival FROM offline_features
      UNION ALL SELECT {_STORED_COLUMNS}, 2 FROM scored_snapshots)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_created_at DESC NULLS LAST, arrival) = 1
"""

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, record_no, customer_id, score AS churn_probability, (score >= 0.5)::INT AS churn_prediction,
       '7' AS model_version, received_at AS scored_at
FROM {with_score_sql(REQUEST_RECORDS, "7")}
"""

STREAM_DAILY_PREDICTION_SHIFT = f"""
SELECT *, abs(current_mean - reference_mean) AS absolute_shift,
       coalesce(absolute_shift >= 0.15::DOUBLE, false) AS shifted
FROM (SELECT scored_at::DATE AS scored_day, count(*) AS predictions,
             (SELECT {MEAN_SCORE} FROM {EARLIEST_SNAPSHOT}) AS reference_mean, avg(churn_probability) AS current_mean
      FROM prediction_logs WHERE scored_at IS NOT NULL AND {IS_PROBABILITY} GROUP BY scored_day)
"""

STREAM_DELAYED_ACCURACY = f"""
SELECT scored_at::DATE AS scored_day, count(*) FILTER (score >= 0.5 AND churned = 1) AS true_positives,
       count(*) FILTER (score >= 0.5 AND churned = 0) AS false_positives,
       count(*) FILTER (score < 0.5 AND churned = 1) AS false_negatives,
       count(*) FILTER (score < 0.5 AND churned = 0) AS true_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM {LABELLED_PREDICTIONS} GROUP BY scored_day
"""

STREAM_FEATURE_DRIFT = f"""
WITH {PAIRWISE_DRIFT}
SELECT part AS feature_created_at, feature, current_values, psi, drifted FROM drift WHERE segment = {EARLIEST_TIME}
"""
