"""Reference SQL for the scoring queries."""

from churnwell.plans.common_sql import (
    MODEL_INPUTS_SQL,
    IS_PROBABILITY,
    UNIQUE_CUSTOMERS,
    with_score_sql,
)
from churnwell.plans.features_sql import churn_features_sql

BATCH_SCORE = f"""
SELECT customer_id, feature_created_at, '7' AS model_version, score AS churn_probability,
       (score >= 0.5)::INT AS churn_prediction
FROM {with_score_sql("scored_snapshots", "7")}
"""

SCORE_CURRENT_CUSTOMERS = f"""
SELECT customer_id, feature_created_at, {MODEL_INPUTS_SQL}, score AS churn_probability, (score >= 0.5)::INT AS churn_prediction
FROM {with_score_sql(f"({churn_features_sql(UNIQUE_CUSTOMERS)})", "7")}
"""

RETENTION_OUTREACH_LIST = f"""
SELECT *, row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS outreach_rank,
       outreach_rank * 25::DOUBLE AS cumulative_spend
FROM (SELECT customer_id, churn_probability, scored_at FROM prediction_logs
      WHERE customer_id IS NOT NULL AND scored_at IS NOT NULL AND {IS_PROBABILITY}
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, churn_probability DESC) = 1)
WHERE churn_probability >= 0.5
"""
