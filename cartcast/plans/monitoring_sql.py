"""DuckDB queries for `monitoring`. Sketches and alert messages have no SQL equivalent."""

from cartcast.plans.features_sql import (
    PAIR_INTERACTIONS,
    TRAINING_DATASET,
    unpivot_features_sql,
)
from cartcast.plans.models_sql import classification_metrics_sql
from cartcast.plans.snapshots_sql import (
    VALID_ROWS,
    IS_LATEST,
    DEDUPLICATED_VALID_ROWS,
    SNAPSHOT_VALIDATION,
    VALIDLY_NAMED_RUNS,
)

_EVALUATED_ROWS = f"""
SELECT s.*, purchased
FROM ({VALID_ROWS}) s JOIN ({PAIR_INTERACTIONS}) USING (user_id, product_id)
"""

EVALUATION_FRAME = f"""
SELECT line_no, user_id, product_id, recommendation_score, purchased AS actual_purchase,
       (recommendation_score > 0.5)::INT AS predicted_purchase
FROM ({_EVALUATED_ROWS}) WHERE {IS_LATEST}
"""

_CLASSIFICATION_METRICS = classification_metrics_sql("snapshot_file", _EVALUATED_ROWS)

SNAPSHOT_PERFORMANCE = (
    f"SELECT * EXCLUDE (evaluated_rows) FROM ({_CLASSIFICATION_METRICS})"
)

THRESHOLD_SWEEP = f"""
SELECT snapshot_file, threshold_pct,
       count(*) FILTER (recommendation_score > threshold_pct / 100) AS predicted_positives,
       count(*) FILTER (recommendation_score > threshold_pct / 100 AND purchased = 1)
           AS true_positives,
       coalesce(true_positives / nullif(predicted_positives, 0), 0) AS precision_score,
       coalesce(true_positives / nullif(sum(purchased), 0), 0) AS recall_score,
       precision_score < 0.5 OR recall_score < 0.5 AS performance_drift_detected
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({_EVALUATED_ROWS}))
GROUP BY snapshot_file, threshold_pct
"""

RECOMMENDATION_HIT_RATE = f"""
WITH runs AS (
    SELECT * FROM ({VALIDLY_NAMED_RUNS}) WHERE run_at IS NOT NULL
), lists AS (
    SELECT snapshot_file, user_id,
           list(product_id ORDER BY recommendation_score DESC, product_id)[:10] AS by_model,
           list(product_id ORDER BY popularity_score DESC, product_id)[:10] AS by_popularity
    FROM ({DEDUPLICATED_VALID_ROWS}) GROUP BY snapshot_file, user_id
), later AS (
    SELECT * FROM lists JOIN runs USING (snapshot_file) JOIN shop_events USING (user_id)
    WHERE event_type = 'purchase' AND product_id <> '' AND epoch_us(event_time) > epoch_us(run_at)
)
SELECT snapshot_file, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (list_contains(by_model, product_id)) AS model_hits,
       count(DISTINCT user_id) FILTER (list_contains(by_popularity, product_id))
           AS popularity_hits,
       model_hits / nullif(buyers, 0) AS model_hit_rate,
       popularity_hits / nullif(buyers, 0) AS popularity_hit_rate
FROM runs LEFT JOIN later USING (snapshot_file) GROUP BY snapshot_file
"""

_FEATURE_VALUE_CTES = f"""
training AS (SELECT feature, feature_value FROM ({unpivot_features_sql(TRAINING_DATASET)})),
predicted AS (SELECT snapshot_file, feature, feature_value FROM ({unpivot_features_sql(VALID_ROWS)})),
sizes AS (
    SELECT * FROM (SELECT snapshot_file, feature, count(*) AS prediction_rows
                   FROM predicted GROUP BY ALL)
    JOIN (SELECT feature, count(*) AS training_rows FROM training GROUP BY ALL) USING (feature)
)
"""

MEDIAN_DRIFT = f"""
WITH {_FEATURE_VALUE_CTES}
SELECT snapshot_file, feature, training_median, prediction_median,
       abs(prediction_median - training_median) / greatest(abs(training_median), 1e-9)
           AS median_relative_diff,
       median_relative_diff > 0.5 AS median_drift_detected
FROM (SELECT snapshot_file, feature, median(feature_value) AS prediction_median
      FROM predicted GROUP BY ALL)
JOIN (SELECT feature, median(feature_value) AS training_median FROM training GROUP BY ALL)
USING (feature)
"""

_IN_BIN = """v.feature = b.feature AND v.feature_value >= b.lower_edge
    AND (v.feature_value < b.upper_edge OR b.is_last AND v.feature_value = b.upper_edge)"""

_HISTOGRAM = f"""
{_FEATURE_VALUE_CTES},
sorted AS (
    SELECT feature, feature_value, row_number() OVER ascending - 1 AS place,
           coalesce(lead(feature_value) OVER ascending, feature_value) AS next_value
    FROM training WINDOW ascending AS (PARTITION BY feature ORDER BY feature_value)
), deciles AS (
    SELECT feature, unnest(range(11)) * (n - 1) AS tenths
    FROM (SELECT feature, count(*) AS n FROM training GROUP BY ALL)
), edges AS (
    SELECT DISTINCT d.feature,
           feature_value + (tenths % 10) / 10 * (next_value - feature_value) AS edge
    FROM deciles d JOIN sorted s ON s.feature = d.feature AND s.place = d.tenths // 10
), bins AS (
    SELECT feature, (row_number() OVER ascending)::INT AS bin_no, edge AS lower_edge,
           lead(edge) OVER ascending AS upper_edge, lead(edge, 2) OVER ascending IS NULL AS is_last
    FROM edges WINDOW ascending AS (PARTITION BY feature ORDER BY edge)
    QUALIFY upper_edge IS NOT NULL
), histogram AS (
    SELECT snapshot_file, feature, bin_no, lower_edge, upper_edge,
           (SELECT count(*) FROM training v WHERE {_IN_BIN}) AS training_count,
           (SELECT count(*) FROM predicted v
            WHERE v.snapshot_file = b.snapshot_file AND {_IN_BIN}) AS prediction_count
    FROM (SELECT * FROM bins JOIN sizes USING (feature)) b
)
"""

PSI_HISTOGRAM = f"WITH {_HISTOGRAM} SELECT * FROM histogram"

_STABILITY = f"""
WITH {_HISTOGRAM}
SELECT snapshot_file, feature, count(bin_no)::INT AS bin_count, prediction_rows,
       prediction_rows - coalesce(sum(prediction_count), (
           SELECT count(*) FROM predicted p SEMI JOIN training USING (feature, feature_value)
           WHERE p.snapshot_file = shares.snapshot_file AND p.feature = shares.feature
       ))::BIGINT AS outside_rows,
       sum((a - e) * ln(a / e)) AS psi, psi > 0.25 AS psi_drift_detected
FROM (
    SELECT *, greatest(training_count / training_rows, 1e-6) AS e,
           greatest(prediction_count / prediction_rows, 1e-6) AS a
    FROM sizes LEFT JOIN histogram USING (snapshot_file, feature)
) shares GROUP BY snapshot_file, feature, prediction_rows
"""

PSI_DRIFT = f"SELECT * EXCLUDE (prediction_rows, outside_rows) FROM ({_STABILITY})"

STREAM_FEATURE_DRIFT = f"SELECT * EXCLUDE (bin_count) FROM ({_STABILITY})"

FEATURE_ECDF = f"""
WITH {_FEATURE_VALUE_CTES}, counted AS (
    SELECT snapshot_file, feature, feature_value,
           sum(t)::BIGINT AS training_count, sum(p)::BIGINT AS prediction_count
    FROM (
        SELECT snapshot_file, feature, feature_value, 1 AS t, 0 AS p
        FROM training JOIN sizes USING (feature)
        UNION ALL SELECT *, 0, 1 FROM predicted
    ) GROUP BY ALL
)
SELECT counted.*, sum(training_count) OVER ascending / training_rows AS training_cdf,
       sum(prediction_count) OVER ascending / prediction_rows AS prediction_cdf
FROM counted JOIN sizes USING (snapshot_file, feature)
WINDOW ascending AS (PARTITION BY snapshot_file, feature ORDER BY feature_value)
"""

KS_DRIFT = f"""
WITH gaps AS (
    SELECT snapshot_file, feature, sum(training_count)::BIGINT AS training_rows,
           sum(prediction_count)::BIGINT AS prediction_rows,
           max(abs(training_cdf - prediction_cdf)) AS ks_statistic,
           ks_statistic / sqrt(1 / training_rows + 1 / prediction_rows) AS scaled
    FROM ({FEATURE_ECDF}) GROUP BY snapshot_file, feature
), summed AS (
    SELECT *, 2 * list_sum(list_transform(
        range(1, 300), lambda k: pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled))) AS series
    FROM gaps
)
SELECT * EXCLUDE (scaled, series),
       CASE WHEN scaled < 0.2 THEN 1 WHEN series < 1e-300 THEN 0 ELSE least(series, 1) END
           AS ks_p_value,
       ks_p_value < 0.05 AS ks_drift_detected
FROM summed
"""

FEATURE_DRIFT_REPORT = f"""
SELECT * EXCLUDE (bin_count, training_rows, prediction_rows),
       median_drift_detected OR psi_drift_detected OR ks_drift_detected AS drift_detected
FROM ({MEDIAN_DRIFT})
JOIN ({PSI_DRIFT}) USING (snapshot_file, feature)
JOIN ({KS_DRIFT}) USING (snapshot_file, feature)
"""

_RUN_METRICS = f"""
SELECT snapshot_file, run_hash, coalesce(q.evaluated_rows, 0) AS evaluated_rows,
       coalesce(true_positives + false_negatives, 0) AS positive_labels,
       coalesce(true_positives + false_positives, 0) AS predicted_positives,
       coalesce(q.precision_score, 0) AS precision_score,
       coalesce(q.recall_score, 0) AS recall_score,
       coalesce(q.precision_score < 0.5 OR q.recall_score < 0.5, true)
           AS performance_drift_detected
FROM ({VALIDLY_NAMED_RUNS}) LEFT JOIN ({_CLASSIFICATION_METRICS}) q USING (snapshot_file)
"""

DRIFT_MONITOR_JOB = f"""
SELECT *, len(drifted_features) > 0 AS data_drift_detected,
       performance_drift_detected OR data_drift_detected AS retrain_triggered
FROM ({_RUN_METRICS}) JOIN (
    SELECT snapshot_file,
           coalesce(list(feature ORDER BY feature) FILTER (drift_detected), []) AS drifted_features
    FROM ({FEATURE_DRIFT_REPORT}) GROUP BY snapshot_file
) USING (snapshot_file)
"""

STREAM_SNAPSHOT_MONITOR = f"""
SELECT snapshot_file, row_count, row_count - accepted_rows AS rejected_rows, evaluated_rows,
       precision_score, recall_score, performance_drift_detected
FROM ({_RUN_METRICS}) JOIN ({SNAPSHOT_VALIDATION}) USING (snapshot_file)
"""
