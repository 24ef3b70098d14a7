"""Reference SQL for the preparation queries.

Splits and folds are omitted because more than one row assignment is valid.
"""

from churnwell.plans.common_sql import (
    EARLIEST_TIME,
    UNIQUE_CUSTOMERS,
    unpivot_numeric_sql,
)
from churnwell.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS

BALANCED_CLASS_WEIGHTS = f"""
SELECT customer_id, churned, count(*) OVER (PARTITION BY churned) AS class_rows,
       count(*) OVER () / (count(DISTINCT churned) OVER () * class_rows) AS class_weight
FROM {UNIQUE_CUSTOMERS} WHERE churned IN (0, 1)
"""

NUMERIC_PREPROCESSING_STATS = f"""
SELECT feature_created_at, feature, count(value) AS present_count, count(*) - count(value) AS missing_count,
       median(value) AS median_value, avg(filled) AS mean_value,
       CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale_value
FROM (SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature_created_at, feature)) AS filled
      FROM {unpivot_numeric_sql("scored_snapshots")})
GROUP BY feature_created_at, feature
"""

CATEGORY_VOCABULARY = " UNION ALL ".join(f"""
SELECT feature_created_at, '{name}' AS feature, category, indicator_no, observed_rows,
       observed_rows + CASE WHEN is_mode THEN gaps ELSE 0 END AS imputed_rows, is_mode
FROM (SELECT feature_created_at, {name} AS category, count(*) AS observed_rows,
             (row_number() OVER (PARTITION BY feature_created_at ORDER BY {name}))::INT AS indicator_no,
             row_number() OVER (PARTITION BY feature_created_at ORDER BY count(*) DESC, {name}) = 1 AS is_mode
      FROM scored_snapshots WHERE {name} IS NOT NULL GROUP BY feature_created_at, {name})
JOIN (SELECT feature_created_at, count(*) - count({name}) AS gaps FROM scored_snapshots GROUP BY ALL)
    USING (feature_created_at)""" for name in CATEGORICAL_INPUTS)

_SCALED_FEATURES = [
    f"""[(CASE WHEN isfinite({name}::DOUBLE) THEN {name} ELSE s.median_value END - s.mean_value) / s.scale_value
         FOR s IN statistics IF s.feature = '{name}' AND s.present_count > 0]"""
    for name in NUMERIC_INPUTS
]
_ONE_HOT_FEATURES = [
    f"[coalesce({name} = c.category, c.is_mode)::INT::DOUBLE FOR c IN categories IF c.feature = '{name}']"
    for name in CATEGORICAL_INPUTS
]

PREPROCESS_MATRIX = f"""
SELECT customer_id, feature_created_at, flatten([{", ".join(_SCALED_FEATURES + _ONE_HOT_FEATURES)}]) AS model_vector
FROM (SELECT *,
             (SELECT list(s) FROM ({NUMERIC_PREPROCESSING_STATS}) s WHERE feature_created_at = {EARLIEST_TIME})
                 AS statistics,
             (SELECT list(c ORDER BY indicator_no) FROM ({CATEGORY_VOCABULARY}) c
              WHERE feature_created_at = {EARLIEST_TIME}) AS categories
      FROM scored_snapshots)
"""
