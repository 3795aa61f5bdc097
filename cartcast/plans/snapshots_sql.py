"""DuckDB statements for `snapshots`."""

from cartcast.plans.features_sql import BASELINE
from cartcast.plans.inputs_sql import USABLE_EVENTS, VALID_PRODUCTS, up_to
from cartcast.plans.models_sql import SCORE

IS_VALID = f"""coalesce(
    user_id <> '' AND product_id <> '' AND {up_to("recommendation_score", 1)}
    AND interactions >= 0 AND isfinite(price) AND price > 0 AND {up_to("avg_rating", 5)}
    AND {up_to("popularity_score", 1)} AND user_affinity_match IN (0, 1), false)"""

VALID_ROWS = f"SELECT * FROM prediction_snapshots WHERE {IS_VALID}"

VALIDLY_NAMED_RUNS = r"""
SELECT snapshot_file, snapshot_file[28:35] AS run_hash,
       try_strptime(snapshot_file[13:26], '%Y%m%d%H%M%S') AS run_at
FROM (SELECT DISTINCT snapshot_file FROM prediction_snapshots)
WHERE regexp_full_match(snapshot_file, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv')
"""

IS_LATEST = f"snapshot_file = (SELECT max(snapshot_file) FROM ({VALIDLY_NAMED_RUNS}))"

DEDUPLICATED_VALID_ROWS = f"""
{VALID_ROWS}
QUALIFY line_no = max(line_no) OVER (PARTITION BY snapshot_file, user_id, product_id)
"""

_RUN_COUNTS = """
SELECT snapshot_file, count(*) AS row_count,
       count(DISTINCT user_id) FILTER (user_id <> '') AS user_count,
       count(DISTINCT product_id) FILTER (product_id <> '') AS product_count,
       min(recommendation_score) FILTER (isfinite(recommendation_score)) AS min_score,
       max(recommendation_score) FILTER (isfinite(recommendation_score)) AS max_score
FROM prediction_snapshots GROUP BY snapshot_file
"""

PUBLISH_SNAPSHOTS = f"""
SELECT snapshot_file, run_hash IS NOT NULL AS well_named, runs.* EXCLUDE (snapshot_file)
FROM (SELECT DISTINCT snapshot_file FROM prediction_snapshots)
LEFT JOIN (SELECT * FROM ({VALIDLY_NAMED_RUNS}) JOIN ({_RUN_COUNTS}) USING (snapshot_file)) runs
USING (snapshot_file)
"""

SNAPSHOT_VALIDATION = f"""
SELECT snapshot_file, count(*) AS row_count,
       row_count - count(*) FILTER (user_id <> '' AND product_id <> '') AS bad_ids,
       row_count - count(*) FILTER ({up_to("recommendation_score", 1)}) AS bad_score,
       row_count - count(*) FILTER (interactions >= 0) AS bad_interactions,
       row_count - count(*) FILTER (isfinite(price) AND price > 0) AS bad_price,
       row_count - count(*) FILTER ({up_to("avg_rating", 5)}) AS bad_rating,
       row_count - count(*) FILTER ({up_to("popularity_score", 1)}) AS bad_popularity,
       row_count - count(*) FILTER (user_affinity_match IN (0, 1)) AS bad_affinity,
       count(*) FILTER ({IS_VALID}) AS accepted_rows,
       accepted_rows = row_count AS is_valid
FROM prediction_snapshots GROUP BY snapshot_file
"""

SNAPSHOT_COVERAGE_CHECK = f"""
SELECT snapshot_file, expected_users, expected_products,
       expected_users * expected_products AS expected_rows,
       user_count AS actual_users, product_count AS actual_products, row_count AS actual_rows,
       actual_users = expected_users AS users_ok,
       actual_products = expected_products AS products_ok,
       actual_rows = expected_rows AS rows_ok,
       users_ok AND products_ok AND rows_ok AS passed
FROM (
    SELECT *, (SELECT count(*) FROM ({VALID_PRODUCTS})) AS expected_products,
           (SELECT count(DISTINCT user_id) FROM ({USABLE_EVENTS})
            WHERE epoch_us(event_time) <= epoch_us(run_at)) AS expected_users
    FROM ({VALIDLY_NAMED_RUNS}) WHERE run_at IS NOT NULL
) JOIN ({_RUN_COUNTS}) USING (snapshot_file)
"""

SNAPSHOT_DIFF = f"""
WITH steps AS (
    SELECT snapshot_file, lag(snapshot_file) OVER (ORDER BY snapshot_file) AS previous_file
    FROM ({VALIDLY_NAMED_RUNS}) QUALIFY previous_file IS NOT NULL
), contents AS (
    SELECT * EXCLUDE (line_no) REPLACE (coalesce(is_cold_start, false) AS is_cold_start)
    FROM prediction_snapshots
), newer AS (
    SELECT * FROM contents
), older AS (
    SELECT s.snapshot_file, c.* EXCLUDE (snapshot_file)
    FROM contents c JOIN steps s ON s.previous_file = c.snapshot_file
), common AS (SELECT * FROM newer INTERSECT ALL SELECT * FROM older
), added AS (SELECT * FROM newer EXCEPT ALL SELECT * FROM older
), dropped AS (SELECT * FROM older EXCEPT ALL SELECT * FROM newer
), changed AS (
    SELECT DISTINCT snapshot_file, user_id, product_id
    FROM (SELECT * FROM added UNION ALL SELECT * FROM dropped)
    SEMI JOIN newer USING (snapshot_file, user_id, product_id)
    SEMI JOIN older USING (snapshot_file, user_id, product_id)
)
SELECT *, only_current = 0 AND only_previous = 0 AS identical
FROM (
    SELECT s.*,
           (SELECT count(*) FROM common WHERE snapshot_file = s.snapshot_file) AS common_rows,
           (SELECT count(*) FROM added WHERE snapshot_file = s.snapshot_file) AS only_current,
           (SELECT count(*) FROM dropped WHERE snapshot_file = s.snapshot_file) AS only_previous,
           (SELECT count(*) FROM changed WHERE snapshot_file = s.snapshot_file) AS changed_pairs
    FROM steps s
)
"""

SNAPSHOT_SCORE_AUDIT = f"""
SELECT snapshot_file, count(*) AS checked_rows, count(*) FILTER (differs) AS mismatched_rows,
       coalesce(avg(gap) FILTER (differs), 0) AS mean_gap,
       coalesce(max(gap) FILTER (differs), 0) AS max_gap,
       count(*) FILTER ((score > 0.5) <> (recommendation_score > 0.5)) AS decision_flips,
       NOT bool_or(differs) AS reproduced
FROM (
    SELECT *, {SCORE} AS score, abs(score - recommendation_score) AS gap,
           gap > 1e-8 + 1e-5 * recommendation_score AS differs
    FROM (SELECT *, ({BASELINE}) AS model FROM ({VALID_ROWS}))
) GROUP BY snapshot_file
"""

REPLACE_SERVING_TABLE = f"""
SELECT user_id, product_id, coalesce(is_cold_start, false) AS is_cold_start, interactions,
       price::VARCHAR::DECIMAL(18, 9) AS price,
       avg_rating::VARCHAR::DECIMAL(18, 9) AS avg_rating,
       popularity_score::VARCHAR::DECIMAL(18, 9) AS popularity_score,
       user_affinity_match,
       recommendation_score::VARCHAR::DECIMAL(18, 9) AS recommendation_score
FROM ({DEDUPLICATED_VALID_ROWS}) WHERE {IS_LATEST}
"""

SERVING_CHANGE_SET = f"""
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.user_id IS NULL THEN 'insert'
            WHEN n.user_id IS NULL THEN 'delete'
            WHEN o = n THEN 'unchanged'
            ELSE 'update' END AS change_type,
       o.recommendation_score::DOUBLE AS old_score, n.recommendation_score::DOUBLE AS new_score
FROM serving_predictions o
FULL JOIN ({REPLACE_SERVING_TABLE}) n ON n.user_id = o.user_id AND n.product_id = o.product_id
"""

STALE_KEYS = f"SELECT user_id, product_id FROM ({SERVING_CHANGE_SET}) WHERE change_type = 'delete'"
