"""DuckDB reference queries for `features`."""

from cartcast.plans.inputs_sql import (
    DISTINCT_PRODUCTS,
    FAILED_PRODUCT_RULES,
    USABLE_EVENTS,
    VALID_PRODUCTS,
)
from cartcast.schemas import FEATURES

PAIR_INTERACTIONS = f"""
SELECT user_id, product_id, count(*) AS interactions,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       interactions - view_count - click_count - cart_count - purchase_count AS other_count,
       (purchase_count > 0)::INT AS purchased
FROM ({USABLE_EVENTS}) GROUP BY user_id, product_id
"""

STREAM_PAIR_INTERACTIONS = f"""
SELECT user_id, product_id, count(*) AS interactions,
       max(if(event_type = 'purchase', 1, 0)) AS purchased,
       make_timestamp(epoch_us(max(event_time))) AS last_event_time
FROM ({USABLE_EVENTS}) GROUP BY user_id, product_id
"""

_CATEGORISED_EVENTS = f"""
SELECT * FROM ({USABLE_EVENTS}) JOIN ({DISTINCT_PRODUCTS}) USING (product_id)
WHERE category IS NOT NULL
"""

USER_CATEGORY_COUNTS = f"""
SELECT user_id, category, count(*) AS interaction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM ({_CATEGORISED_EVENTS}) GROUP BY user_id, category
"""

USER_TOP_AFFINITY = f"""
SELECT user_id, category AS top_affinity_category, interaction_count,
       (count(*) OVER (PARTITION BY user_id, interaction_count))::INT AS tied_categories
FROM ({USER_CATEGORY_COUNTS})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY interaction_count DESC, category) = 1
"""

AFFINITY_VARIANTS = f"""
WITH aged AS (
    SELECT *, (max(epoch_us(event_time)) OVER (PARTITION BY user_id) - epoch_us(event_time))
              / 86400e6 AS age
    FROM ({_CATEGORISED_EVENTS})
), totals AS (
    SELECT user_id, category, count(*) AS events, sum(pow(0.5, age / 30)) AS weight,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           weight >= max(weight) OVER (PARTITION BY user_id) - 1e-9 AS is_heaviest
    FROM aged GROUP BY user_id, category
)
SELECT user_id,
       first(category ORDER BY events DESC, category) AS top_category,
       first(category ORDER BY purchases DESC, category) FILTER (purchases > 0)
           AS purchase_category,
       min(category) FILTER (is_heaviest) AS recent_category,
       first(weight ORDER BY category) FILTER (is_heaviest) AS recent_weight
FROM totals GROUP BY user_id
"""

_AFFINITY_MATCH = (
    "coalesce(category = top_affinity_category, false)::INT AS user_affinity_match"
)

TRAINING_DATASET = f"""
SELECT user_id, product_id, interactions, price, avg_rating, popularity_score,
       {_AFFINITY_MATCH}, purchased
FROM ({PAIR_INTERACTIONS})
JOIN ({VALID_PRODUCTS}) USING (product_id)
LEFT JOIN ({USER_TOP_AFFINITY}) USING (user_id)
"""

FEATURE_VALIDATION = f"""
SELECT * FROM (
    SELECT e.user_id, e.product_id, e.interactions,
           CASE WHEN coalesce(e.user_id, '') = '' OR coalesce(e.product_id, '') = ''
                    THEN ['missing_id']
                WHEN p.product_id IS NULL THEN ['unknown_product']
                ELSE {FAILED_PRODUCT_RULES} END AS reasons
    FROM (SELECT user_id, product_id, count(*) AS interactions FROM shop_events GROUP BY ALL) e
    LEFT JOIN ({DISTINCT_PRODUCTS}) p ON p.product_id = e.product_id
) WHERE len(reasons) > 0
"""


def user_product_features_sql(table: str) -> str:
    """Build SQL for the features of each user in `table` paired with every valid product."""
    return f"""
    SELECT user_id, product_id,
           user_id NOT IN (SELECT user_id FROM ({USABLE_EVENTS})) AS is_cold_start,
           coalesce(interactions, 0) AS interactions, price, avg_rating, popularity_score,
           {_AFFINITY_MATCH}
    FROM (
        SELECT user_id, unnest((SELECT list(product_id) FROM ({VALID_PRODUCTS}))) AS product_id
        FROM (SELECT DISTINCT user_id FROM {table} WHERE user_id <> '')
    )
    JOIN ({VALID_PRODUCTS}) USING (product_id)
    LEFT JOIN ({PAIR_INTERACTIONS}) USING (user_id, product_id)
    LEFT JOIN ({USER_TOP_AFFINITY}) USING (user_id)
    """


REQUESTED_USER_FEATURES = user_product_features_sql("filter_requests")


def unpivot_features_sql(subquery: str) -> str:
    """Build SQL that unpivots the features of `subquery` into `feature` and `feature_value`."""
    return f"""
    SELECT *, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS feature_value
    FROM ({subquery})
    """


SCALER_FIT = f"""
SELECT feature, count(*) AS row_count, avg(feature_value) AS mean,
       if(count(DISTINCT feature_value) = 1, 1, stddev_pop(feature_value)) AS std,
       count(DISTINCT feature_value) = 1 AS is_constant
FROM ({unpivot_features_sql(TRAINING_DATASET)}) GROUP BY feature
"""

# One `model` struct per version, with one field per feature holding its parameters.
MODELS = f"""
SELECT model_version, approval_status, struct_pack(
    model_version, intercept,
    {", ".join(f"{n} := list_filter(features, lambda f: f.feature = '{n}')[1]" for n in FEATURES)}
) AS model
FROM model_versions
"""

BASELINE = f"SELECT model FROM ({MODELS}) ORDER BY model_version LIMIT 1"

_STANDARDISED = ", ".join(
    f"(if(isnan({n}::DOUBLE), 0, coalesce({n}, 0)) - model.{n}.mean) / model.{n}.std AS {n}"
    for n in FEATURES
)

SCALED_FEATURES = f"""
SELECT user_id, product_id, {_STANDARDISED}
FROM (
    SELECT *, {_AFFINITY_MATCH}, ({BASELINE}) AS model
    FROM ({PAIR_INTERACTIONS})
    LEFT JOIN ({DISTINCT_PRODUCTS}) USING (product_id)
    LEFT JOIN ({USER_TOP_AFFINITY}) USING (user_id)
)
"""
