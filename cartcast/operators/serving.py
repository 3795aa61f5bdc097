"""Batch serving of unfiltered recommendation requests from the serving table.

A user is treated as cold-start if the table has no row for them, or if their first row by product
id has `is_cold_start` set. Cold-start users get the most popular products. Recommendation lists
are built once per user, regardless of the number of requests.
"""

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.functions.rules import IS_VALID_USER_ID, violates_rule
from cartcast.functions.sql import columns
from cartcast.operators.affinity import top_category_expr
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import usable_events
from cartcast.operators.scoring import DEFAULT_LIST_LENGTH, explode_ranked_items
from cartcast.operators.serving_changes import decimals_to_doubles
from cartcast.operators.skew import Salting, prefilter_by_keys, top_k
from cartcast.schemas import PRODUCT_FEATURES

# Projects a catalog product onto the prediction schema for the cold-start fallback.
FALLBACK_COLUMNS = (
    "product_id",
    "true AS is_cold_start",
    "0L AS interactions",
    *PRODUCT_FEATURES,
    "0 AS user_affinity_match",
    "popularity_score AS recommendation_score",
    "category",
)


def select_get_requests(api_requests: DataFrame) -> DataFrame:
    """Return the request id and user id of every GET request, including duplicate deliveries."""
    return api_requests.filter("http_method = 'GET'").select("request_id", "user_id")


def requested_users(api_requests: DataFrame) -> DataFrame:
    """Return the distinct valid user ids in GET requests."""
    return (
        select_get_requests(api_requests)
        .filter(IS_VALID_USER_ID)
        .select("user_id")
        .distinct()
    )


def distinct_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-empty user ids in any request table, including malformed ones."""
    return requests.filter("user_id <> ''").select("user_id").distinct()


def requests_per_user(api_requests: DataFrame) -> DataFrame:
    valid_requests = (
        select_get_requests(api_requests).filter(IS_VALID_USER_ID).distinct()
    )
    return valid_requests.groupBy("user_id").agg(*columns(requests="count(*)"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests with a malformed user id, with a `reason` column."""
    return (
        requests.filter(violates_rule(IS_VALID_USER_ID))
        .distinct()
        .selectExpr("*", "'user_id' AS reason")
    )


def _cold_start_users(serving: DataFrame) -> DataFrame:
    """Return the cold-start users in the serving table, prefiltering to users with a flagged row."""
    candidates = prefilter_by_keys(serving, serving.filter("is_cold_start"), "user_id")
    first_rows = candidates.groupBy("user_id").agg(
        *columns(cold="min_by(is_cold_start, product_id)")
    )
    return first_rows.filter("cold").select("user_id")


def warm_users(serving: DataFrame) -> DataFrame:
    """Return the users who are served from their stored predictions."""
    users = serving.select("user_id").distinct()
    return users.join(_cold_start_users(serving), "user_id", "left_anti")


def top_n_stored_predictions(
    serving: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return each user's top `n` rows by score with `item_rank`, breaking ties by product id."""
    return decimals_to_doubles(
        top_k(serving, ["user_id"], "recommendation_score DESC, product_id", n)
    )


def stored_recommendation_lists(
    serving: DataFrame, n: int = DEFAULT_LIST_LENGTH, wanted: DataFrame | None = None
) -> DataFrame:
    """Collect each warm user's top `n` products into the array `own`, limiting before the shuffle.

    If `wanted` is given, users outside it may be filtered out.
    """
    predictions, cold_users = run_concurrently(
        serving.sparkSession,
        lambda: (
            serving if wanted is None else prefilter_by_keys(serving, wanted, "user_id")
        ),
        lambda: _cold_start_users(serving),
    )
    item_expr = "struct(product_id, recommendation_score AS score)"
    return (
        top_n_stored_predictions(predictions, n)
        .groupBy("user_id")
        .agg(
            *columns(
                own=f"sort_array(collect_list(struct(item_rank, {item_expr} AS item))).item"
            )
        )
        .join(cold_users, "user_id", "left_anti")
    )


def with_fallback(df: DataFrame, catalog: Catalog, n: int) -> DataFrame:
    """Replace `own` with the response columns, using the most popular products where it is null."""
    fallback_expr = (
        "transform(popular, p -> struct(p.product_id, p.popularity_score AS score))"
    )
    return df.withColumn("popular", catalog.most_popular(n)).selectExpr(
        "* EXCEPT (own, popular)",
        "own IS NULL AS cold_start_flag",
        "if(own IS NULL, size(popular), size(own)) AS item_count",
        f"coalesce(own, {fallback_expr}) AS recommendations",
    )


def build_responses(
    requests: DataFrame,
    recommendation_lists: DataFrame,
    catalog: Catalog,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Build one response per distinct request with a valid user id from `stored_recommendation_lists`."""
    requests = requests.filter(IS_VALID_USER_ID)
    joined = Salting(requests, ["user_id"], work_per_row=n).join(
        requests.distinct(), recommendation_lists, ["request_id"], "left"
    )
    return with_fallback(joined.select("request_id", "user_id", "own"), catalog, n)


def fallback_rows(
    users: DataFrame, serving: DataFrame, catalog: Catalog, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the `n` most popular products as prediction rows for each cold-start user in `users`."""
    cold_users = users.join(warm_users(serving), "user_id", "left_anti")
    ranked_items = explode_ranked_items(
        cold_users.withColumn("items", catalog.most_popular(n))
    )
    return ranked_items.selectExpr("user_id", "item_rank", *FALLBACK_COLUMNS)


def stored_predictions(
    users: DataFrame, serving: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return all stored predictions for `users`, with decimals cast to doubles and categories added."""
    matched = Salting(serving, ["user_id"]).join(
        serving, users, ["product_id"], "left_semi"
    )
    return catalog.with_category(decimals_to_doubles(matched))


def classify_users(
    users: DataFrame, serving: DataFrame, events: DataFrame
) -> DataFrame:
    """Classify distinct `users` by whether they have event history and are served by the model."""
    active = usable_events(events).selectExpr("user_id", "true AS active").distinct()
    warm = warm_users(serving).selectExpr("user_id", "true AS warm")
    return (
        users.join(active, "user_id", "left")
        .join(warm, "user_id", "left")
        .selectExpr(
            *users.columns,
            "active IS NOT NULL AS has_history",
            "warm IS NULL AS served_cold",
            """CASE WHEN active AND warm THEN 'known'
                    WHEN active THEN 'awaiting_scores'
                    WHEN warm THEN 'stale'
                    ELSE 'new'
               END AS user_group""",
        )
    )


def first_events(users: DataFrame, events: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` earliest events and the total event count for each user in `users`."""
    events = prefilter_by_keys(events, users, "user_id")
    order_by = "event_time NULLS LAST, product_id NULLS LAST, event_type NULLS LAST"
    counts = (
        events.groupBy("user_id")
        .agg(*columns(event_count="count(*)"))
        .join(users, "user_id")
    )
    return (
        top_k(events, ["user_id"], order_by, n, rank="event_rank")
        .join(counts, "user_id")
        .select(
            "user_id",
            "event_rank",
            "product_id",
            "event_type",
            "event_time",
            "event_count",
        )
    )


def list_diversity(
    serving: DataFrame, catalog: Catalog, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Compute the category count and most frequent category of each user's top `n` stored products."""
    return (
        catalog.with_category(top_n_stored_predictions(serving, n))
        .groupBy("user_id", "category")
        .agg(
            *columns(
                items="count(*)",
                categorised="count(category)",
                matches="count_if(user_affinity_match = 1)",
            )
        )
        .groupBy("user_id")
        .agg(
            *columns(
                item_count="int(sum(items))",
                category_count="int(count(category))",
                main_category=top_category_expr("categorised"),
                main_share="max(categorised) / sum(items)",
                affinity_items="int(sum(matches))",
            )
        )
    )


def product_exposure(
    api_requests: DataFrame,
    serving: DataFrame,
    catalog: Catalog,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Compute impressions, average rank and user reach per product.

    Each user's list is weighted by their request count instead of being duplicated per request.
    """
    users = requests_per_user(api_requests).join(
        stored_recommendation_lists(serving, n), "user_id", "left"
    )
    return (
        explode_ranked_items(with_fallback(users, catalog, n), "recommendations")
        .groupBy("product_id")
        .agg(
            *columns(
                times_shown="sum(requests)",
                cold_shown="sum(if(cold_start_flag, requests, 0))",
                times_first="sum(if(item_rank = 1, requests, 0))",
                users_reached="count(*)",
                avg_rank="sum(item_rank * requests) / sum(requests)",
            )
        )
    )
