"""SQL equivalents of the evaluation queries."""

from churnwell.plans.common_sql import (
    IS_PROBABILITY,
    AS_OF_SQL,
    UNIQUE_CUSTOMERS,
    with_label_sql,
    with_score_sql,
)

LABELLED_PREDICTIONS = f"""(
    SELECT *, churn_probability AS score FROM {with_label_sql("prediction_logs", "scored_at")}
    WHERE {IS_PROBABILITY} AND churned IS NOT NULL)"""

_BUSINESS_METRICS = """
    (count(*) FILTER (flagged))::DOUBLE AS customers_flagged_for_retention,
    (count(*) FILTER (flagged AND churned = 1))::DOUBLE AS true_churners_captured,
    (count(*) FILTER (flagged AND churned = 0))::DOUBLE AS false_positive_outreach,
    (count(*) FILTER (NOT flagged AND churned = 1))::DOUBLE AS missed_churners,
    25 * customers_flagged_for_retention AS estimated_retention_spend"""


def classification_metrics_sql(relation: str, group_by: str, extra_metrics: str) -> str:
    """Build SQL for per-group classification metrics plus ``extra_metrics``. ROC AUC uses the sum of mid-ranks."""
    return f"""
SELECT {group_by}, count(*) AS labelled_rows, avg((flagged = (churned = 1))::INT) AS accuracy,
       coalesce(avg(churned) FILTER (flagged), 0) AS precision,
       coalesce(avg(flagged::INT) FILTER (churned = 1), 0) AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       (avg(mid_rank) FILTER (churned = 1) - (sum(churned) + 1) / 2) / nullif(sum(1 - churned), 0) AS roc_auc, {extra_metrics}
FROM (SELECT *, score >= 0.5 AS flagged, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
      FROM {relation} WINDOW scores AS (PARTITION BY {group_by} ORDER BY score))
GROUP BY {group_by}
"""


DELAYED_LABEL_JOIN = f"""
SELECT request_id, customer_id, churn_probability,
       CASE WHEN {IS_PROBABILITY} THEN (churn_probability >= 0.5)::INT END AS churn_prediction,
       model_name, model_version, scored_at, churned, label_observed_at
FROM {with_label_sql("prediction_logs", "scored_at")}
"""

LABEL_COVERAGE = f"""
SELECT scored_at::DATE AS scored_day, count(*) AS predictions, count(churned) AS labelled,
       count(*) FILTER (churned IS NULL AND scored_at + INTERVAL 720 HOUR > {AS_OF_SQL}) AS pending,
       predictions - labelled - pending AS overdue, labelled / predictions AS coverage
FROM {with_label_sql("prediction_logs", "scored_at")} WHERE scored_at IS NOT NULL GROUP BY scored_day
"""

MODEL_SCORECARD = classification_metrics_sql(
    LABELLED_PREDICTIONS, "model_name, model_version", _BUSINESS_METRICS
)

_SEGMENTED_PREDICTIONS = f"""(
    SELECT score, o.churned, unnest(['plan_type', 'region', 'company_size']) AS segment_column,
           unnest([plan_type, region, company_size]) AS segment_value
    FROM {LABELLED_PREDICTIONS} o LEFT JOIN {UNIQUE_CUSTOMERS} USING (customer_id))"""

SEGMENT_SCORECARD = f"""
SELECT segment_column, segment_value, labelled_rows, flagged_rows, accuracy, precision, recall, f1, roc_auc
FROM ({classification_metrics_sql(_SEGMENTED_PREDICTIONS, "segment_column, segment_value", "count(*) FILTER (flagged) AS flagged_rows")})
"""

_LABELLED_EXAMPLES = f"(SELECT * FROM {with_label_sql('scored_snapshots', 'feature_created_at')} WHERE churned IS NOT NULL)"
_SHADOW_SCORES = f"""(
    SELECT churned, unnest(['7', '8']) AS model_version, unnest([champion, challenger]) AS score,
           (champion >= 0.5) <> (challenger >= 0.5) AS disputed
    FROM {with_score_sql(with_score_sql(_LABELLED_EXAMPLES, "7", "champion"), "8", "challenger")})"""
_EXCLUSIVE_CORRECT_COUNT = (
    "count(*) FILTER (disputed AND flagged = (churned = 1)) AS only_correct"
)

SHADOW_EVALUATION = f"""
SELECT *, row_number() OVER (ORDER BY roc_auc DESC, model_version) = 1 AS preferred
FROM ({classification_metrics_sql(_SHADOW_SCORES, "model_version", _EXCLUSIVE_CORRECT_COUNT)})
"""

ROC_CURVE = f"""
SELECT DISTINCT model_name, model_version, score AS threshold,
       (sum(churned) OVER higher)::BIGINT AS true_positives, (sum(1 - churned) OVER higher)::BIGINT AS false_positives,
       true_positives / nullif(sum(churned) OVER model, 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - churned) OVER model, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision
FROM {LABELLED_PREDICTIONS}
WINDOW model AS (PARTITION BY model_name, model_version),
       higher AS (PARTITION BY model_name, model_version ORDER BY score DESC)
"""

_MONTHLY_PREDICTIONS = f"(SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM {LABELLED_PREDICTIONS})"

EXACT_MONTHLY_ROC_AUC = f"""
SELECT model_name, model_version, month_start, positives, labelled_rows - positives AS negatives, roc_auc
FROM ({classification_metrics_sql(_MONTHLY_PREDICTIONS, "model_name, model_version, month_start", "count(*) FILTER (churned = 1) AS positives")})
"""

SCORE_CALIBRATION = f"""
SELECT model_name, model_version, least(floor(score * 10) + 1, 10)::INT AS bin_no, count(*) AS labelled_rows,
       avg(score) AS mean_score, avg(churned) AS churn_rate, avg((score - churned) ** 2) AS brier_score
FROM {LABELLED_PREDICTIONS} GROUP BY ALL
"""

RETENTION_THRESHOLD_SWEEP = f"""
SELECT model_name, model_version, threshold_percent, {_BUSINESS_METRICS}
FROM (SELECT *, score >= threshold_percent / 100 AS flagged
      FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_percent FROM {LABELLED_PREDICTIONS}))
GROUP BY model_name, model_version, threshold_percent
"""

_LATEST_MONTHLY_SCORES = f"""(
    SELECT *, date_trunc('month', scored_at)::DATE AS month_start, churn_probability >= 0.5 AS flagged
    FROM prediction_logs WHERE {IS_PROBABILITY}
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_start
                               ORDER BY scored_at DESC, churn_probability DESC) = 1)"""

MONTHLY_BUSINESS_IMPACT = f"""
SELECT month_start, count(*) AS customers, {_BUSINESS_METRICS},
       coalesce(sum(revenue) FILTER (churned = 1 AND flagged), 0) AS captured_revenue,
       coalesce(sum(revenue) FILTER (churned = 1 AND NOT flagged), 0) AS missed_revenue
FROM {with_label_sql(_LATEST_MONTHLY_SCORES, "scored_at")}
LEFT JOIN (SELECT customer_id, monthly_recurring_revenue AS revenue FROM {UNIQUE_CUSTOMERS} WHERE isfinite(revenue))
    USING (customer_id)
WHERE churned IS NOT NULL GROUP BY month_start
"""

ACCURACY_DEGRADATION = f"""
SELECT model_name, model_version, week_start, labelled_rows,
       first(current_accuracy) OVER (PARTITION BY model_name, model_version ORDER BY week_start) AS reference_accuracy,
       current_accuracy, reference_accuracy - current_accuracy AS absolute_drop,
       absolute_drop >= 0.05::DOUBLE AS degraded
FROM (SELECT model_name, model_version, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS labelled_rows,
             count(*) FILTER ((score >= 0.5) = (churned = 1)) / count(*) AS current_accuracy
      FROM {LABELLED_PREDICTIONS} GROUP BY ALL)
"""
