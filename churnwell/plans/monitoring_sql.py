"""Reference SQL for the monitoring queries."""

from churnwell.plans.common_sql import (
    EARLIEST_SNAPSHOT,
    EARLIEST_TIME,
    IS_PROBABILITY,
    LATEST_SNAPSHOT,
    with_label_sql,
)
from churnwell.plans.drift_sql import PAIRWISE_DRIFT, LATEST_DRIFT
from churnwell.plans.validation_sql import QUARANTINE_BAD_CUSTOMERS

MEAN_SCORE = f"avg(churn_probability) FILTER {IS_PROBABILITY}"

_DRIFT_LISTS = """(
    SELECT segment, part, list(psi ORDER BY feature_no) AS psi,
           coalesce(list(feature ORDER BY feature_no) FILTER (drifted), []) AS drifted_features
    FROM drift GROUP BY segment, part)"""

_REPORT_CTES = """
verdicts AS (
    SELECT *, abs(current_mean - reference_mean) AS absolute_shift,
           coalesce(absolute_shift >= 0.15::DOUBLE, false) AS shifted,
           reference_accuracy - current_accuracy AS absolute_drop,
           coalesce(absolute_drop >= 0.05::DOUBLE, false) AS degraded, len(drifted_features) > 0 AS drifted
    FROM signals),
reports AS (
    SELECT *, current_records >= 1000 AND (drifted OR degraded OR shifted) AS should_retrain,
           CASE WHEN current_records < 1000 THEN ['minimum scored record threshold not met']
                ELSE list_where(['feature drift detected: ' || array_to_string(drifted_features, ', '),
                                 'accuracy degradation detected', 'prediction distribution shift detected'],
                                [drifted, degraded, shifted]) END AS reasons
    FROM verdicts)"""

_LATEST_REPORT = f"""{LATEST_DRIFT},
signals AS (
    SELECT *, (SELECT count(*) FROM {LATEST_SNAPSHOT}) AS current_records,
           (SELECT {MEAN_SCORE} FROM {EARLIEST_SNAPSHOT}) AS reference_mean, (SELECT {MEAN_SCORE} FROM {LATEST_SNAPSHOT}) AS current_mean,
           0.90::DOUBLE AS reference_accuracy, 0.82::DOUBLE AS current_accuracy
    FROM {_DRIFT_LISTS}), {_REPORT_CTES}"""

_PAIRWISE_REPORTS = f"""{PAIRWISE_DRIFT},
summaries AS (
    SELECT feature_created_at AS taken, count(*) AS records, {MEAN_SCORE} AS mean,
           avg(((churn_probability >= 0.5) = (churned = 1))::INT) FILTER {IS_PROBABILITY}
               AS accuracy,
           lag(feature_created_at) OVER (ORDER BY feature_created_at) AS previous
    FROM {with_label_sql("scored_snapshots", "feature_created_at")} GROUP BY feature_created_at),
signals AS (
    SELECT lists.*, c.previous, c.records AS current_records, r.mean AS reference_mean, c.mean AS current_mean,
           r.accuracy AS reference_accuracy, c.accuracy AS current_accuracy
    FROM {_DRIFT_LISTS} lists JOIN summaries r ON r.taken = segment JOIN summaries c ON c.taken = part), {_REPORT_CTES}"""

MODEL_HEALTH_REPORT = f"""
WITH {_LATEST_REPORT}
SELECT current_records, psi, drifted_features, reference_mean, current_mean, absolute_shift, shifted, absolute_drop,
       degraded, should_retrain, reasons
FROM reports
"""

DRIFT_REPORT_TABLE = f"""
WITH {_LATEST_REPORT}
SELECT feature, feature_no, drift.psi, drift.drifted, should_retrain, reasons FROM drift JOIN reports USING (part)
"""

HEALTH_REPORT_HISTORY = f"""
WITH {_PAIRWISE_REPORTS}
SELECT part AS feature_created_at, current_records, reference_accuracy, current_accuracy, degraded, drifted_features,
       shifted, should_retrain, reasons
FROM reports WHERE segment = {EARLIEST_TIME}
"""

RETRAINING_BACKTEST = f"""
WITH RECURSIVE {_PAIRWISE_REPORTS},
walk AS (
    SELECT * FROM reports WHERE previous = {EARLIEST_TIME}
    UNION ALL
    SELECT next.* FROM walk JOIN reports next ON next.previous = walk.part
        AND next.segment = CASE WHEN walk.should_retrain THEN walk.part ELSE walk.segment END)
SELECT part AS feature_created_at, segment AS baseline_created_at, current_records, drifted, shifted, degraded,
       should_retrain
FROM walk
"""

DAILY_PREDICTION_SHIFT = f"""
WITH scores AS (
    SELECT *, scored_at::DATE AS scored_day,
           scored_day - min(scored_day) OVER (PARTITION BY model_name, model_version) < 28 AS early
    FROM prediction_logs WHERE scored_at IS NOT NULL AND {IS_PROBABILITY})
SELECT model_name, model_version, scored_day, count(*) AS predictions, any_value(early_mean) AS reference_mean,
       avg(churn_probability) AS current_mean, abs(current_mean - reference_mean) AS absolute_shift,
       absolute_shift >= 0.15::DOUBLE AS shifted
FROM (SELECT *, avg(churn_probability) FILTER (early) OVER (PARTITION BY model_name, model_version) AS early_mean
      FROM scores)
WHERE NOT early GROUP BY model_name, model_version, scored_day
"""

EXACT_FLAGGED_CUSTOMERS = f"""
SELECT week_start, count(*) AS predictions, count(DISTINCT customer_id) AS scored_customers,
       count(DISTINCT customer_id) FILTER (churn_probability >= 0.5) AS flagged_customers
FROM (SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM prediction_logs)
WHERE customer_id IS NOT NULL AND scored_at IS NOT NULL AND {IS_PROBABILITY}
GROUP BY ROLLUP (week_start)
"""

DAILY_STAGE_RECORDS = f"""
WITH kept AS (SELECT * FROM ({QUARANTINE_BAD_CUSTOMERS}) WHERE NOT quarantined)
SELECT unnest(range(1, 8))::INT AS stage_no,
       unnest(['ingest', 'validate', 'features', 'train', 'deploy', 'monitor', 'retrain']) AS stage,
       unnest([(SELECT count(*) FROM crm_customers) + (SELECT count(*) FROM subscriptions)
                   + (SELECT count(*) FROM product_events),
               (SELECT count(*) FROM kept),
               (SELECT count(*) FROM (SELECT customer_id FROM kept UNION SELECT customer_id FROM offline_features)),
               (SELECT count(*) FROM kept WHERE churned IN (0, 1)),
               (SELECT count(*) FROM kept),
               current_records,
               should_retrain::BIGINT]) AS records
FROM ({MODEL_HEALTH_REPORT})
"""
