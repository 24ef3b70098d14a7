"""Reference SQL for the gated release simulation."""

from churnwell.plans.common_sql import LATEST_SNAPSHOT, with_score_sql
from churnwell.plans.evaluation_sql import SHADOW_EVALUATION
from churnwell.plans.features_sql import TRAINING_FRAME

_VERSION_METRICS = " UNION ALL ".join(
    f"""(
    WITH scored AS (SELECT churned, score FROM {with_score_sql(f"({TRAINING_FRAME})", version)})
    SELECT '{version}' AS version,
        (SELECT avg((sign(a.score - b.score) + 1) / 2) FROM scored a, scored b WHERE a.churned > b.churned) AS offline,
        (SELECT roc_auc FROM shadows WHERE model_version = '{version}') AS shadow,
        (SELECT count(DISTINCT customer_id) FROM {with_score_sql(LATEST_SNAPSHOT, version)} WHERE score >= 0.5) AS flagged)"""
    for version in "78"
)

# Version 7 never passes the shadow gate: it is compared with either itself or a version with a higher shadow AUC.
GATED_MODEL_RELEASE = f"""
WITH shadows AS ({SHADOW_EVALUATION}), versions AS ({_VERSION_METRICS}),
gates AS (
    SELECT *, CASE WHEN (offline >= 0.78) IS NOT TRUE THEN 'failed_offline'
                   WHEN (shadow > (SELECT shadow FROM versions WHERE version = '7')) IS NOT TRUE THEN 'failed_shadow'
              END AS failure
    FROM versions),
actions(action_no, candidate_version, if_passed) AS (
    VALUES (1, '8', 'awaiting_approval'), (2, '8', 'deployed'), (3, '7', NULL), (4, NULL, 'rolled_back')),
drill AS (SELECT *, (SELECT failure IS NULL FROM gates WHERE version = '8') AS deployed FROM actions)
SELECT action_no, candidate_version, g.offline AS offline_auc, g.shadow AS shadow_auc,
       coalesce(g.failure, if(deployed, if_passed, 'nothing_to_undo')) AS outcome,
       s.version AS serving_version, s.flagged AS flagged_customers
FROM drill LEFT JOIN gates g ON g.version = candidate_version
JOIN versions s ON s.version = if(deployed AND action_no IN (2, 3), '8', '7')
"""
