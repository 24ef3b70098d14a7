"""SQL reference implementations of the exact drift queries."""

from churnwell.plans.common_sql import (
    EARLIEST_SNAPSHOT,
    IS_PROBABILITY,
    LATEST_SNAPSHOT,
    NUMERIC_FEATURES,
    unpivot_numeric_sql,
)
from churnwell.plans.validation_sql import REQUEST_RECORDS


def build_drift_ctes(baseline: str, current: str, comparisons: str) -> str:
    """Build the drift CTEs, ending with ``shares`` (one row per bin) and ``drift`` (one row per comparison).

    ``baseline`` provides ``feature`` and ``value`` by ``segment``, and ``current`` provides them by ``part``.
    ``comparisons`` lists the ``(segment, part, feature)`` combinations to compare.
    """
    return f"""
edges AS (
    SELECT segment, feature, count(value) AS baseline_values, min(round(value, 9)) AS low, max(round(value, 9)) AS high,
           list_sort(list_distinct([round(q, 9) FOR q IN
               quantile_cont(round(value, 9), [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])])) AS deciles
    FROM {baseline} WHERE value IS NOT NULL GROUP BY segment, feature),
bins AS (
    SELECT segment, feature, equal_width, generate_subscripts(cuts[2:], 1)::INT AS bin_no,
           unnest(cuts[:-2]) AS lower_edge, unnest(cuts[2:]) AS upper_edge, len(cuts) - 1 AS last_bin
    FROM (SELECT *, len(deciles) <= 2 AS equal_width,
                 CASE WHEN len(deciles) > 2 THEN deciles
                      ELSE [round(low + (high + 1e-6 - low) * k / 10, 9) FOR k IN range(11)] END AS cuts
          FROM edges)),
histograms AS (
    SELECT bins.*, k.part,
           (SELECT count(*) FROM {baseline} v
            WHERE v.segment = k.segment AND v.feature = k.feature AND round(v.value, 9) >= lower_edge
              AND (round(v.value, 9) < upper_edge OR bin_no = last_bin AND round(v.value, 9) = upper_edge))
               AS baseline_count,
           (SELECT count(*) FROM {current} v
            WHERE v.part = k.part AND v.feature = k.feature AND round(v.value, 9) >= lower_edge
              AND (round(v.value, 9) < upper_edge OR bin_no = last_bin AND round(v.value, 9) = upper_edge))
               AS current_count
    FROM {comparisons} k JOIN bins ON bins.segment = k.segment AND bins.feature = k.feature),
shares AS (
    SELECT *, greatest(baseline_count / greatest(sum(baseline_count) OVER pair, 1), 1e-6) AS baseline_share,
           greatest(current_count / greatest(sum(current_count) OVER pair, 1), 1e-6) AS current_share,
           (current_share - baseline_share) * ln(current_share / baseline_share) AS psi_term
    FROM histograms WINDOW pair AS (PARTITION BY segment, part, feature)),
drift AS (
    SELECT k.*, coalesce(baseline_values, 0) AS baseline_values, coalesce(finite_values, 0) AS current_values,
           current_values - binned AS out_of_range, psi, coalesce(psi >= 0.2::DOUBLE, false) AS drifted
    FROM {comparisons} k
    LEFT JOIN edges USING (segment, feature)
    LEFT JOIN (SELECT part, feature, count(value) AS finite_values FROM {current} GROUP BY ALL) USING (part, feature)
    LEFT JOIN (SELECT segment, part, feature, sum(psi_term) AS psi, sum(current_count)::BIGINT AS binned
               FROM shares GROUP BY ALL) USING (segment, part, feature))"""


def _build_baseline_drift_ctes(relation: str) -> str:
    return build_drift_ctes(
        f"(SELECT 0 AS segment, * FROM {unpivot_numeric_sql(EARLIEST_SNAPSHOT)})",
        f"(SELECT 0 AS part, * FROM {unpivot_numeric_sql(relation)})",
        f"(SELECT 0 AS segment, 0 AS part, * FROM {NUMERIC_FEATURES})",
    )


LATEST_DRIFT = _build_baseline_drift_ctes(LATEST_SNAPSHOT)

_SNAPSHOT_TIMES = "(SELECT DISTINCT feature_created_at AS taken FROM scored_snapshots)"

PAIRWISE_DRIFT = build_drift_ctes(
    f"(SELECT feature_created_at AS segment, * FROM {unpivot_numeric_sql('scored_snapshots')})",
    f"(SELECT feature_created_at AS part, * FROM {unpivot_numeric_sql('scored_snapshots')})",
    f"""(SELECT earlier.taken AS segment, later.taken AS part, feature, feature_no
         FROM {_SNAPSHOT_TIMES} earlier JOIN {_SNAPSHOT_TIMES} later ON earlier.taken < later.taken, {NUMERIC_FEATURES})""",
)

DRIFT_BASELINE_BINS = f"""
WITH {LATEST_DRIFT} SELECT feature, bin_no, lower_edge, upper_edge, baseline_count, equal_width FROM shares
"""

DRIFT_HISTOGRAMS = f"""
WITH {LATEST_DRIFT}
SELECT feature, bin_no, baseline_count, current_count, baseline_share, current_share, psi_term FROM shares
"""

FEATURE_DRIFT = f"""
WITH {LATEST_DRIFT} SELECT feature, baseline_values, current_values, out_of_range, psi, drifted FROM drift
"""

SERVING_FEATURE_DRIFT = f"""
WITH {_build_baseline_drift_ctes(REQUEST_RECORDS)} SELECT feature, current_values, psi, drifted FROM drift
"""

_DRIFT_PER_PLAN = build_drift_ctes(
    f"(SELECT [plan_type] AS segment, * FROM {unpivot_numeric_sql(EARLIEST_SNAPSHOT)})",
    f"(SELECT [plan_type] AS part, * FROM {unpivot_numeric_sql(LATEST_SNAPSHOT)})",
    f"""(SELECT [plan_type] AS segment, [plan_type] AS part, plan_type, feature
         FROM (SELECT plan_type FROM {EARLIEST_SNAPSHOT} UNION SELECT plan_type FROM {LATEST_SNAPSHOT}), {NUMERIC_FEATURES})""",
)

SEGMENT_FEATURE_DRIFT = f"""
WITH {_DRIFT_PER_PLAN} SELECT plan_type, feature, baseline_values, current_values, psi, drifted FROM drift
"""

CATEGORICAL_FEATURE_DRIFT = f"""
WITH counts AS (
    SELECT feature, count(*) FILTER (NOT is_current) AS b, count(*) FILTER (is_current) AS c
    FROM (SELECT *, false AS is_current FROM {EARLIEST_SNAPSHOT} UNION ALL SELECT *, true FROM {LATEST_SNAPSHOT})
         UNPIVOT (category FOR feature IN (plan_type, billing_interval, subscription_status))
    GROUP BY feature, category)
SELECT feature, sum(b)::BIGINT AS baseline_values, sum(c)::BIGINT AS current_values,
       coalesce(sum(c) FILTER (b = 0), 0)::BIGINT AS unseen_values,
       CASE WHEN baseline_values > 0 THEN sum((now - was) * ln(now / was)) END AS psi,
       coalesce(psi >= 0.2::DOUBLE, false) AS drifted
FROM (SELECT *, greatest(b / greatest(sum(b) OVER (PARTITION BY feature), 1), 1e-6) AS was,
             greatest(c / greatest(sum(c) OVER (PARTITION BY feature), 1), 1e-6) AS now
      FROM counts)
GROUP BY feature
"""

FEATURE_DRIFT_HISTORY = f"""
WITH {PAIRWISE_DRIFT}
SELECT part AS feature_created_at, feature, first(psi ORDER BY segment) AS psi,
       first(drifted ORDER BY segment) AS drifted, last(psi ORDER BY segment) AS psi_vs_previous
FROM drift GROUP BY part, feature
"""

_SERVED_SCORES = f"""(
    SELECT model_name, model_version, date_trunc('week', scored_at)::DATE AS week_start,
           [model_name, model_version, week_start::VARCHAR] AS part, 'score' AS feature, churn_probability AS value
    FROM prediction_logs WHERE scored_at IS NOT NULL AND {IS_PROBABILITY})"""
_DRIFT_PER_WEEK = build_drift_ctes(
    f"""(SELECT 0 AS segment, 'score' AS feature, churn_probability AS value
         FROM {EARLIEST_SNAPSHOT} WHERE {IS_PROBABILITY})""",
    _SERVED_SCORES,
    f"(SELECT DISTINCT 0 AS segment, * EXCLUDE (value) FROM {_SERVED_SCORES})",
)

SCORE_DISTRIBUTION_DRIFT = f"""
WITH {_DRIFT_PER_WEEK}
SELECT model_name, model_version, week_start, current_values AS predictions, psi, drifted FROM drift
"""
