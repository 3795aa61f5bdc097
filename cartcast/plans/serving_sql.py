"""DuckDB statements for `serving`."""

from cartcast.plans.features_sql import (
    BASELINE,
    USER_TOP_AFFINITY,
    user_product_features_sql,
)
from cartcast.plans.inputs_sql import (
    DISTINCT_PRODUCTS,
    USABLE_EVENTS,
    VALID_PRODUCTS,
    up_to,
)
from cartcast.plans.models_sql import BATCH_PREDICT_JOB, SCORE

_ROUNDED_SCORE_RANK = """(row_number() OVER (
    PARTITION BY user_id ORDER BY round(recommendation_score, 9) DESC, product_id))::INT"""

RECOMMEND_FOR_USERS = f"""
SELECT user_id, {_ROUNDED_SCORE_RANK} AS item_rank, product_id, is_cold_start, interactions,
       user_affinity_match, recommendation_score
FROM (
    SELECT *, if(is_cold_start, popularity_score, {SCORE}) AS recommendation_score
    FROM (SELECT *, ({BASELINE}) AS model FROM ({user_product_features_sql("api_requests")}))
) QUALIFY item_rank <= 10
"""

STREAM_USER_RECOMMENDATIONS = f"""
SELECT user_id, {_ROUNDED_SCORE_RANK} AS item_rank, product_id, recommendation_score, top_affinity_category
FROM ({BATCH_PREDICT_JOB}) LEFT JOIN ({USER_TOP_AFFINITY}) USING (user_id)
QUALIFY item_rank <= 10
"""

_IS_VALID_USER_ID = "coalesce(regexp_full_match(user_id, 'u_[0-9]{4,}'), false)"
_GET_REQUESTS = (
    "SELECT DISTINCT request_id, user_id FROM api_requests WHERE http_method = 'GET'"
)
_REQUESTED_USERS = (
    f"SELECT DISTINCT user_id FROM ({_GET_REQUESTS}) WHERE {_IS_VALID_USER_ID}"
)

_IS_COLD = """user_id NOT IN (
    SELECT user_id FROM serving_predictions
    GROUP BY user_id HAVING NOT first(is_cold_start ORDER BY product_id))"""

_STORED_PREDICTIONS = f"""
SELECT user_id, product_id, is_cold_start, interactions, s.price::DOUBLE AS price,
       s.avg_rating::DOUBLE AS avg_rating, s.popularity_score::DOUBLE AS popularity_score,
       user_affinity_match, recommendation_score::DOUBLE AS recommendation_score, category
FROM serving_predictions s LEFT JOIN ({DISTINCT_PRODUCTS}) USING (product_id)
"""

_POPULAR_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY popularity_score DESC, product_id))::INT AS item_rank,
       product_id, true AS is_cold_start, 0::BIGINT AS interactions, price, avg_rating,
       popularity_score, 0 AS user_affinity_match, popularity_score AS recommendation_score,
       category
FROM ({VALID_PRODUCTS})
"""

TOP_N_PER_USER = """
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY recommendation_score DESC, product_id))::INT AS item_rank,
       product_id, recommendation_score::DOUBLE AS recommendation_score
FROM serving_predictions QUALIFY item_rank <= 10
"""

COLD_START_FALLBACK = f"""
SELECT * FROM (
    SELECT user_id, unnest(range(1, 11))::INT AS item_rank
    FROM ({_REQUESTED_USERS}) WHERE {_IS_COLD}
) JOIN ({_POPULAR_PRODUCTS}) USING (item_rank)
"""

STREAM_ANSWER_REQUESTS = f"""
SELECT request_id, item_rank, user_id, {_IS_COLD} AS cold_start_flag, product_id,
       recommendation_score AS score
FROM ({_GET_REQUESTS}) JOIN (
    SELECT * FROM ({TOP_N_PER_USER}) WHERE NOT ({_IS_COLD})
    UNION ALL
    SELECT user_id, item_rank, product_id, recommendation_score FROM ({COLD_START_FALLBACK})
) USING (user_id)
WHERE {_IS_VALID_USER_ID}
"""

SERVE_RECOMMENDATIONS_JOB = f"""
SELECT request_id, user_id, if({_IS_VALID_USER_ID}, 200, 400) AS status_code,
       if({_IS_VALID_USER_ID}, {_IS_COLD}, NULL) AS cold_start_flag,
       if({_IS_VALID_USER_ID}, coalesce(len(items), 0), NULL)::INT AS item_count,
       if({_IS_VALID_USER_ID}, coalesce(items, []), NULL) AS recommendations
FROM ({_GET_REQUESTS}) LEFT JOIN (
    SELECT request_id, list(struct_pack(product_id, score) ORDER BY item_rank) AS items
    FROM ({STREAM_ANSWER_REQUESTS}) GROUP BY request_id
) USING (request_id)
"""

PRODUCT_EXPOSURE = f"""
SELECT product_id, count(*) AS times_shown, count(*) FILTER (cold_start_flag) AS cold_shown,
       count(*) FILTER (item_rank = 1) AS times_first, count(DISTINCT user_id) AS users_reached,
       avg(item_rank) AS avg_rank
FROM ({STREAM_ANSWER_REQUESTS}) GROUP BY product_id
"""

RECOMMENDATION_CLICK_THROUGH = f"""
WITH shown AS (
    SELECT * FROM ({STREAM_ANSWER_REQUESTS})
    JOIN (SELECT DISTINCT request_id, epoch_us(received_at) AS shown_at FROM api_requests)
    USING (request_id)
), credited AS (
    SELECT DISTINCT request_id, item_rank, event_type
    FROM (SELECT DISTINCT *, epoch_us(event_time) AS event_at FROM shop_events)
    JOIN shown USING (user_id, product_id)
    WHERE event_type IN ('click', 'purchase') AND event_at - shown_at BETWEEN 1 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id, event_type, event_at
                               ORDER BY shown_at DESC, request_id DESC) = 1
)
SELECT make_timestamp(shown_at)::DATE AS request_date, cold_start_flag, item_rank,
       count(DISTINCT request_id) AS impressions,
       count(*) FILTER (event_type = 'click') AS clicked,
       count(*) FILTER (event_type = 'purchase') AS purchased,
       clicked / impressions AS click_rate, purchased / impressions AS purchase_rate
FROM shown LEFT JOIN credited USING (request_id, item_rank)
GROUP BY request_date, cold_start_flag, item_rank
"""

KNOWN_COLD_SPLIT = f"""
SELECT *, CASE WHEN has_history THEN if(served_cold, 'awaiting_scores', 'known')
               ELSE if(served_cold, 'new', 'stale') END AS user_group
FROM (
    SELECT user_id, count(*) AS requests,
           user_id IN (SELECT user_id FROM ({USABLE_EVENTS})) AS has_history,
           {_IS_COLD} AS served_cold
    FROM ({_GET_REQUESTS}) WHERE {_IS_VALID_USER_ID} GROUP BY user_id
)
"""

USER_PREDICTION_LOOKUP = (
    f"SELECT * FROM ({_STORED_PREDICTIONS}) WHERE user_id IN ({_REQUESTED_USERS})"
)

USER_EVENT_HISTORY = f"""
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY
           event_time NULLS LAST, product_id NULLS LAST, event_type NULLS LAST))::INT AS event_rank,
       product_id, event_type, make_timestamp(epoch_us(event_time)) AS event_time,
       count(*) OVER (PARTITION BY user_id) AS event_count
FROM shop_events WHERE user_id IN ({_REQUESTED_USERS}) QUALIFY event_rank <= 3
"""

RECOMMENDATION_DIVERSITY = f"""
SELECT user_id, count(*)::INT AS item_count, count(DISTINCT category)::INT AS category_count,
       first(category ORDER BY same_category DESC, category) AS main_category,
       max(same_category) / count(*) AS main_share,
       (count(*) FILTER (user_affinity_match = 1))::INT AS affinity_items
FROM (
    SELECT *, count(category) OVER (PARTITION BY user_id, category) AS same_category
    FROM ({_STORED_PREDICTIONS}) SEMI JOIN ({TOP_N_PER_USER}) USING (user_id, product_id)
) GROUP BY user_id
"""

_CATEGORIES = "('beleza', 'casa', 'eletronicos', 'esporte', 'livros', 'moda')"
_TRIMMED_CATEGORY = r"regexp_replace(category, '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')"


def _first_failed_rule(type_errors: str) -> str:
    """Build a CASE expression that returns the first failed validation rule.

    `type_errors` is a SQL list of the rules that failed due to a JSON type mismatch.
    """
    failure_conditions = {
        "user_id": f"NOT {_IS_VALID_USER_ID}",
        "limit": "result_limit <= 0",
        "exclude_product_ids": """list_bool_or(list_transform(exclude_product_ids,
            lambda id: id IS NULL OR NOT regexp_full_match(id, 'p_[0-9]{3}')))""",
        "category_lists": f"""list_bool_or(list_transform(list_concat(categories,
            exclude_categories), lambda c: c IS NULL OR c NOT IN {_CATEGORIES}))""",
        "category": f"{_TRIMMED_CATEGORY} NOT IN {_CATEGORIES}",
        "price_range": "isnan(min_price) OR isnan(max_price) OR min_price > max_price",
        "min_avg_rating": f"NOT {up_to('min_avg_rating', 5)}",
        "min_popularity_score": f"NOT {up_to('min_popularity_score', 1)}",
        "min_recommendation_score": f"NOT {up_to('min_recommendation_score', 1)}",
    }
    branches = (
        f"WHEN {condition} OR '{rule}' IN {type_errors} THEN '{rule}'"
        for rule, condition in failure_conditions.items()
    )
    return f"CASE {' '.join(branches)} END"


FILTER_REQUEST_VALIDATION = f"""
SELECT request_id, reason IS NULL AS accepted, reason
FROM (SELECT request_id, {_first_failed_rule("['']")} AS reason FROM filter_requests)
"""

_JSON_TYPES = {
    "VARCHAR": "('VARCHAR')",
    "BOOLEAN": "('BOOLEAN')",
    "BIGINT": "('BIGINT', 'UBIGINT')",
    "DOUBLE": "('BIGINT', 'UBIGINT', 'DOUBLE')",
}


def strict_json_object(text_col: str) -> str:
    """Build SQL that parses `text_col` as a single JSON object, yielding NULL if invalid.

    Rejects NaN and trailing commas, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({text_col}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text_col}) AND regexp_matches({text_col}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')
        THEN try_cast({text_col} AS JSON) END"""


def json_field(key: str, sql_type: str) -> str:
    """Build SQL that extracts the top-level `key` from the `doc` column.

    The result is NULL unless the value's JSON type is compatible with `sql_type`.
    """
    value = f"(doc -> '{key}')"
    if sql_type == "VARCHAR[]":
        elements = f"json_extract(doc, '$.{key}[*]')"
        non_strings = f"list_filter({elements}, lambda e: json_type(e) <> 'VARCHAR')"
        type_matches = f"json_type({value}) = 'ARRAY' AND len({non_strings}) = 0"
        return f"if({type_matches}, try_cast({value} AS VARCHAR[]), NULL)"
    type_matches = f"json_type({value}) IN {_JSON_TYPES[sql_type]}"
    return f"if({type_matches}, try_cast(doc ->> '{key}' AS {sql_type}), NULL)"


# Request body fields as (column name, JSON key, SQL type, validation rule).
_BODY_FIELDS = (
    ("user_id", "user_id", "VARCHAR", "user_id"),
    ("result_limit", "limit", "BIGINT", "limit"),
    ("exclude_product_ids", "exclude_product_ids", "VARCHAR[]", "exclude_product_ids"),
    ("category", "category", "VARCHAR", "category"),
    ("categories", "categories", "VARCHAR[]", "category_lists"),
    ("exclude_categories", "exclude_categories", "VARCHAR[]", "category_lists"),
    ("min_price", "min_price", "DOUBLE", "price_range"),
    ("max_price", "max_price", "DOUBLE", "price_range"),
    ("min_avg_rating", "min_avg_rating", "DOUBLE", "min_avg_rating"),
    ("min_popularity_score", "min_popularity_score", "DOUBLE", "min_popularity_score"),
    (
        "min_recommendation_score",
        "min_recommendation_score",
        "DOUBLE",
        "min_recommendation_score",
    ),
)
_BODY_VALUES = ", ".join(
    f"{json_field(key, sql_type)} AS {name}" for name, key, sql_type, _ in _BODY_FIELDS
)
_TYPE_ERROR_EXPRS = ", ".join(
    f"if({name} IS NULL AND json_type(doc -> '{key}') <> 'NULL', '{rule}', '')"
    for name, key, _, rule in _BODY_FIELDS
)
_BOOLEAN_FLAG_EXPRS = ", ".join(
    f"""coalesce({json_field(key, "DOUBLE")} <> 0,
        (doc -> '{key}')::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}'), false) AS {key}"""
    for key in ("only_affinity_match", "exclude_cold_start")
)

REQUEST_BODY_PARSING = f"""
WITH bodies AS (
    SELECT request_id, {strict_json_object("request_body")} AS doc
    FROM (SELECT DISTINCT * FROM api_requests WHERE http_method = 'POST')
), typed AS (
    SELECT request_id, doc, {_BODY_VALUES}, {_BOOLEAN_FLAG_EXPRS} FROM bodies
), judged AS (
    SELECT *, if(doc IS NULL, 'body', {_first_failed_rule("mistyped")}) AS reason
    FROM (SELECT *, [{_TYPE_ERROR_EXPRS}] AS mistyped FROM typed)
)
SELECT * FROM (SELECT request_id, reason FROM judged) LEFT JOIN (
    SELECT * EXCLUDE (doc, mistyped, reason) REPLACE (
        {_TRIMMED_CATEGORY} AS category,
        coalesce(exclude_product_ids, []) AS exclude_product_ids,
        coalesce(categories, []) AS categories,
        coalesce(exclude_categories, []) AS exclude_categories)
    FROM judged WHERE reason IS NULL
) USING (request_id)
"""

_TYPED_REQUESTS = f"""
SELECT * REPLACE ({_TRIMMED_CATEGORY} AS category) FROM filter_requests
WHERE request_id IN (SELECT request_id FROM ({FILTER_REQUEST_VALIDATION}) WHERE accepted)
"""

# Maps each filter to two predicates: (active for request `r`, satisfied by candidate `c`).
_FILTERS = {
    "categories": ("len(r.categories) > 0", "list_contains(r.categories, c.category)"),
    "category": ("r.category IS NOT NULL", "c.category = r.category"),
    "exclude_categories": (
        "len(r.exclude_categories) > 0",
        "c.category IS NULL OR NOT list_contains(r.exclude_categories, c.category)",
    ),
    "exclude_cold_start": ("r.exclude_cold_start", "NOT c.is_cold_start"),
    "exclude_product_ids": (
        "len(r.exclude_product_ids) > 0",
        "NOT list_contains(r.exclude_product_ids, c.product_id)",
    ),
    "max_price": ("r.max_price IS NOT NULL", "c.price <= r.max_price"),
    **{
        f"min_{name}": (f"r.min_{name} IS NOT NULL", f"c.{name} >= r.min_{name}")
        for name in ("avg_rating", "popularity_score", "price", "recommendation_score")
    },
    "only_affinity_match": ("r.only_affinity_match", "c.user_affinity_match = 1"),
}
_ACTIVE_FILTER_EXPRS = ", ".join(
    f"if({is_active}, '{name}', NULL)" for name, (is_active, _) in _FILTERS.items()
)
_FAILED_FILTER_EXPRS = ", ".join(
    f"if({is_active} AND NOT coalesce({predicate}, false), '{name}', NULL)"
    for name, (is_active, predicate) in _FILTERS.items()
)


def _build_filter_ctes(requests_sql: str) -> str:
    """Build the CTEs `asked` (requests), `checked` (all candidates) and `returned` (results)."""
    return f"""
    asked AS (
        SELECT *, coalesce(result_limit, 10) AS n, {_IS_COLD} AS cold_start_flag,
               list_sort(list_distinct([{_ACTIVE_FILTER_EXPRS}])) AS active_filters
        FROM ({requests_sql}) r
    ), candidates AS (
        SELECT request_id, s.* FROM asked JOIN ({_STORED_PREDICTIONS}) s USING (user_id)
        WHERE NOT cold_start_flag
        UNION ALL
        SELECT request_id, user_id, p.* EXCLUDE (item_rank)
        FROM asked JOIN ({_POPULAR_PRODUCTS}) p ON p.item_rank <= n WHERE cold_start_flag
    ), checked AS (
        SELECT c.*, n, active_filters, list_distinct([{_FAILED_FILTER_EXPRS}]) AS failed_filters
        FROM candidates c JOIN asked r USING (request_id)
    ), returned AS (
        SELECT request_id, (row_number() OVER (
                   PARTITION BY request_id ORDER BY recommendation_score DESC, product_id))::INT
                   AS item_rank,
               * EXCLUDE (request_id, n, active_filters, failed_filters)
        FROM checked WHERE len(failed_filters) = 0 QUALIFY item_rank <= n
    )
    """


FILTERED_RECOMMENDATIONS = (
    f"WITH {_build_filter_ctes(_TYPED_REQUESTS)} SELECT * FROM returned"
)

FILTER_AUDIT = f"""
WITH {_build_filter_ctes(_TYPED_REQUESTS)}
SELECT request_id, cold_start_flag, asked.active_filters, count(product_id) AS initial_rows,
       count(*) FILTER (len(failed_filters) = 0) AS passing_rows,
       least(passing_rows, asked.n) AS returned_rows
FROM asked LEFT JOIN checked USING (request_id)
GROUP BY request_id, cold_start_flag, asked.active_filters, asked.n
"""

FILTER_SELECTIVITY = f"""
WITH {_build_filter_ctes(_TYPED_REQUESTS)}
SELECT filter_name, count(request_id) AS checked_rows,
       count(*) FILTER (list_contains(failed_filters, filter_name)) AS removed_rows,
       removed_rows / nullif(checked_rows, 0) AS removed_share
FROM (SELECT unnest({list(_FILTERS)}) AS filter_name)
LEFT JOIN (SELECT *, unnest(active_filters) AS filter_name FROM checked) USING (filter_name)
GROUP BY filter_name
"""

SERVE_FILTERED_JOB = f"""
WITH parsed AS ({REQUEST_BODY_PARSING}),
{_build_filter_ctes("SELECT * FROM parsed WHERE reason IS NULL")},
lists AS (
    SELECT request_id, list(struct_pack(
        user_id, product_id, is_cold_start, interactions, price, avg_rating, popularity_score,
        user_affinity_match, recommendation_score, category) ORDER BY item_rank) AS items
    FROM returned GROUP BY request_id
)
SELECT request_id, user_id, 200 AS status_code, cold_start_flag,
       coalesce(len(items), 0)::INT AS item_count, category, coalesce(items, []) AS recommendations
FROM asked LEFT JOIN lists USING (request_id)
UNION ALL BY NAME
SELECT request_id, 400 AS status_code FROM parsed WHERE reason IS NOT NULL
"""
