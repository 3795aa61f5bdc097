"""DuckDB queries for `models`. Fitted parameters have no SQL equivalent; tests compute them."""

from cartcast.plans.features_sql import (
    BASELINE,
    MODELS,
    TRAINING_DATASET,
    user_product_features_sql,
)
from cartcast.plans.inputs_sql import USABLE_EVENTS
from cartcast.schemas import FEATURES

_TERMS = " + ".join(
    f"model.{name}.coef * ({name} - model.{name}.mean) / model.{name}.std"
    for name in FEATURES
)
SCORE = f"1 / (1 + exp(-(model.intercept + {_TERMS})))"

_GRID = user_product_features_sql(f"({USABLE_EVENTS})")

BATCH_PREDICT_JOB = f"""
SELECT * EXCLUDE (model), {SCORE} AS recommendation_score
FROM (SELECT *, ({BASELINE}) AS model FROM ({_GRID}))
"""

SCORE_PAIRS = BATCH_PREDICT_JOB

VERSIONED_PREDICTIONS = f"""
SELECT model.model_version, user_id, product_id, {SCORE} AS recommendation_score
FROM (
    SELECT *, unnest((SELECT list(model) FROM ({MODELS}) WHERE approval_status = 'Approved'))
              AS model
    FROM ({_GRID})
)
"""

INCREMENTAL_RESCORE = f"""
SELECT n.user_id, n.product_id, if(s.user_id IS NULL, 'new', 'changed') AS reason,
       n.recommendation_score
FROM ({BATCH_PREDICT_JOB}) n
LEFT JOIN serving_predictions s ON s.user_id = n.user_id AND s.product_id = n.product_id
WHERE s.user_id IS NULL OR s.is_cold_start OR s.interactions <> n.interactions
   OR s.user_affinity_match <> n.user_affinity_match
   OR abs(s.price::DOUBLE - n.price) > 1e-9
   OR abs(s.avg_rating::DOUBLE - n.avg_rating) > 1e-9
   OR abs(s.popularity_score::DOUBLE - n.popularity_score) > 1e-9
"""


def classification_metrics_sql(group_key: str, scores_sql: str) -> str:
    """Build a classification metrics query over labelled scores, using rank-sum ROC-AUC."""
    return f"""
    SELECT {group_key}, count(*) AS evaluated_rows,
           count(*) FILTER (predicted AND purchased = 1) AS true_positives,
           count(*) FILTER (predicted AND purchased = 0) AS false_positives,
           count(*) FILTER (NOT predicted AND purchased = 1) AS false_negatives,
           count(*) FILTER (NOT predicted AND purchased = 0) AS true_negatives,
           (true_positives + true_negatives) / count(*) AS accuracy,
           coalesce(true_positives / nullif(count_if(predicted), 0), 0) AS precision_score,
           coalesce(true_positives / nullif(sum(purchased), 0), 0) AS recall_score,
           (sum(purchased * mid_rank) - sum(purchased) * (sum(purchased) + 1) / 2)
               / nullif(sum(purchased) * sum(1 - purchased), 0) AS roc_auc
    FROM (
        SELECT *, recommendation_score > 0.5 AS predicted,
               (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM ({scores_sql}) WINDOW by_score AS (PARTITION BY {group_key} ORDER BY recommendation_score)
    ) GROUP BY {group_key}
    """


_SCORED_BY_ALL_MODELS = f"""
SELECT model.model_version, purchased, {SCORE} AS recommendation_score
FROM (SELECT *, unnest((SELECT list(model) FROM ({MODELS}))) AS model FROM ({TRAINING_DATASET}))
"""

MODEL_VERSION_COMPARISON = f"""
WITH judged AS (
    SELECT model_version, approval_status, coalesce(evaluated_rows, 0) AS evaluated_rows,
           coalesce(accuracy, 0) AS accuracy, coalesce(precision_score, 0) AS precision_score,
           coalesce(recall_score, 0) AS recall_score, roc_auc
    FROM model_versions LEFT JOIN ({classification_metrics_sql("model_version", _SCORED_BY_ALL_MODELS)})
    USING (model_version)
)
SELECT *, model_version IN (
    SELECT model_version FROM judged WHERE approval_status = 'Approved' AND roc_auc IS NOT NULL
    ORDER BY roc_auc DESC, model_version LIMIT 1
) AS is_best
FROM judged
"""

PROMOTE_MODEL_JOB = f"""
WITH model_versions AS (
    SELECT * REPLACE (if(approval_status = 'PendingManualApproval', 'Approved', approval_status)
                      AS approval_status),
           v.approval_status AS previous_status
    FROM main.model_versions v
), scored AS (
    SELECT model_version, count(*) AS size, avg(recommendation_score) AS mean_score,
           avg(round(recommendation_score, 9)) AS stored_mean
    FROM ({VERSIONED_PREDICTIONS}) GROUP BY model_version
)
SELECT model_version, previous_status, v.approval_status, roc_auc, is_best AS is_served,
       coalesce(size, 0) AS scored_rows, mean_score, if(is_best, size, NULL) AS served_rows,
       if(is_best, stored_mean, NULL) AS served_mean_score
FROM model_versions v JOIN ({MODEL_VERSION_COMPARISON}) USING (model_version)
LEFT JOIN scored USING (model_version)
"""

MODEL_ARTIFACT_ROUNDTRIP = """
SELECT model_version, f.feature, feature_position::INT AS feature_position, f.mean, f.std, f.coef,
       intercept, f.coef / f.std AS unit_coef
FROM (
    SELECT *, unnest(features) AS f, generate_subscripts(features, 1) AS feature_position
    FROM model_versions
)
"""
