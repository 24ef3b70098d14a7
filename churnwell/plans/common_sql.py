"""DuckDB SQL fragments shared by the ``_sql`` modules. Each table is exposed as a view with the same name.

The SQL is written for clarity, not for scale: it makes free use of pairwise joins and unpartitioned windows.
"""

from churnwell.schemas import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

AS_OF_SQL = "TIMESTAMP '2025-07-01 00:00:00'"
MODEL_INPUTS_SQL = ", ".join(MODEL_INPUTS)

# Parquet min/max statistics exclude NaN, so DuckDB may optimize away a plain range predicate as always true.
IS_PROBABILITY = "(NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1)"

EARLIEST_TIME = "(SELECT min(feature_created_at) FROM scored_snapshots)"
LATEST_TIME = "(SELECT max(feature_created_at) FROM scored_snapshots)"
EARLIEST_SNAPSHOT = (
    f"(SELECT * FROM scored_snapshots WHERE feature_created_at = {EARLIEST_TIME})"
)
LATEST_SNAPSHOT = (
    f"(SELECT * FROM scored_snapshots WHERE feature_created_at = {LATEST_TIME})"
)

NUMERIC_FEATURES = f"""(
    SELECT unnest({list(NUMERIC_INPUTS)}) AS feature, unnest(range(1, {len(NUMERIC_INPUTS) + 1}))::INT AS feature_no)"""

UNIQUE_CUSTOMERS = """(
    SELECT * FROM crm_customers WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)"""


def unpivot_numeric_sql(relation: str) -> str:
    """Build SQL that unpivots numeric inputs into ``feature`` and ``value``. Non-finite values become null."""
    cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in NUMERIC_INPUTS)
    return f"""(
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM (SELECT *, CASE feature {cases} END AS value
          FROM (SELECT *, unnest({list(NUMERIC_INPUTS)}) AS feature FROM {relation})))"""


def with_label_sql(relation: str, time_col: str) -> str:
    """Build SQL that left-joins each row to the first label observed within 30 days after ``time_col``."""
    return f"""(
    SELECT r.*, l.churned, l.label_observed_at
    FROM {relation} r LEFT JOIN LATERAL (
        SELECT o.churned, o.label_observed_at FROM observed_labels o
        WHERE o.customer_id = r.customer_id AND o.churned IN (0, 1)
          AND o.label_observed_at > r.{time_col} AND o.label_observed_at <= r.{time_col} + INTERVAL 720 HOUR
        ORDER BY o.label_observed_at, o.churned DESC LIMIT 1) l ON true)"""


def with_score_sql(relation: str, version: str, output_col: str = "score") -> str:
    """Build SQL that adds the probability predicted by the given model version in ``model_terms``."""
    numeric_cases = " ".join(
        f"WHEN '{column}' THEN {column}::DOUBLE" for column in NUMERIC_INPUTS
    )
    categorical_cases = " ".join(
        f"WHEN '{column}' THEN {column}" for column in CATEGORICAL_INPUTS
    )
    value_expr = f"""CASE WHEN t.category IS NULL THEN CASE t.feature {numeric_cases} END
                     ELSE (CASE t.feature {categorical_cases} END = t.category)::INT END"""
    return f"""(
    SELECT * EXCLUDE (terms), 1 / (1 + exp(-list_sum([
        t.weight * (CASE WHEN isfinite({value_expr}) THEN {value_expr} ELSE t.fill_value END - t.center)
            / CASE WHEN t.spread = 0 THEN 1 ELSE t.spread END
        FOR t IN terms]))) AS {output_col}
    FROM (SELECT *, (SELECT list(m ORDER BY term_id) FROM model_terms m WHERE model_version = '{version}') AS terms
          FROM {relation}))"""
