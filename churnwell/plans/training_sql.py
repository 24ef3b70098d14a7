"""Reference SQL for the queries on recorded training runs. Model fitting has no SQL equivalent."""

_RANKED_RUNS = """(
    SELECT *, (row_number() OVER (PARTITION BY training_id ORDER BY metrics.roc_auc DESC, run_id))::INT AS model_rank,
           count(*) OVER (PARTITION BY training_id) AS usable
    FROM training_runs WHERE NOT isnan(metrics.roc_auc))"""

CHAMPION_SELECTION = f"""
SELECT training_id, coalesce(usable, 0) AS usable_runs, run_id AS best_run_id, model_name AS best_model_name,
       metrics.roc_auc AS best_roc_auc,
       CASE WHEN run_id IS NULL THEN 'no_runs' WHEN best_roc_auc >= 0.78::DOUBLE THEN 'promoted'
            ELSE 'below_minimum' END AS outcome
FROM (SELECT DISTINCT training_id FROM training_runs)
LEFT JOIN (SELECT * FROM {_RANKED_RUNS} WHERE model_rank = 1) USING (training_id)
"""

MODEL_COMPARISON_TABLE = f"""
SELECT run_id, training_id, model_name, model_rank, model_rank = 1 AS is_headline, metrics.* FROM {_RANKED_RUNS}
"""
