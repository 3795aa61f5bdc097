"""Build responses for a batch of accepted filter requests, applying each request's own filters.

A request's candidates are the user's stored predictions. Cold-start users get the most popular
products, truncated to the request's limit before filtering, so the response may be shorter.
"""

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.functions.sql import (
    aliased,
    all_of,
    array,
    columns,
    names_where,
    evaluate_once,
    struct,
    text,
)
from cartcast.operators.catalog import Catalog
from cartcast.operators.scoring import DEFAULT_LIST_LENGTH, explode_ranked_items
from cartcast.operators.serving import FALLBACK_COLUMNS, warm_users
from cartcast.operators.serving_changes import decimals_to_doubles
from cartcast.operators.skew import Salting, max_group_rows, prefilter_by_keys
from cartcast.schemas import FILTER_REQUESTS, PREDICTIONS

# The predicate for each filter, where `c` is the candidate and `asked` holds the filter values.
_CONDITIONS = {
    "categories": "array_contains(asked.categories, c.category)",
    "category": "c.category = asked.category",
    "exclude_categories": "array_contains(asked.exclude_categories, c.category) IS NOT TRUE",
    "exclude_cold_start": "NOT c.is_cold_start",
    "exclude_product_ids": "NOT array_contains(asked.exclude_product_ids, c.product_id)",
    "max_price": "c.price <= asked.max_price",
    "min_avg_rating": "c.avg_rating >= asked.min_avg_rating",
    "min_popularity_score": "c.popularity_score >= asked.min_popularity_score",
    "min_price": "c.price >= asked.min_price",
    "min_recommendation_score": "c.recommendation_score >= asked.min_recommendation_score",
    "only_affinity_match": "c.user_affinity_match = 1",
}

_REQUEST_COLUMNS = ("request_id", "user_id", "result_limit", "asked", "cold_start_flag")
_ITEM_FIELDS = [name for name in (*PREDICTIONS, "category") if name != "user_id"]
_CANDIDATE = f"struct(-recommendation_score AS sort_key, {', '.join(_ITEM_FIELDS)})"
_SORTED_CANDIDATES = f"sort_array(collect_list({_CANDIDATE}))"

# Filtering a request's candidates costs about as much as processing this many ordinary rows.
_WORK_PER_REQUEST = 20
_MAX_ARRAY_LENGTH = 2**31 - 1


def _is_active(name: str) -> str:
    """Build a predicate that is true unless the filter is null, an empty list or false."""
    if FILTER_REQUESTS[name] == "boolean":
        return f"asked.{name} IS TRUE"
    if FILTER_REQUESTS[name].startswith("array"):
        return f"(array_size(asked.{name}) > 0) IS TRUE"
    return f"asked.{name} IS NOT NULL"


def _filter_candidates_expr(*names: str) -> str:
    """Build an expression for the candidates that pass the named filters."""
    predicate = all_of(
        f"NOT ({_is_active(n)}) OR ({_CONDITIONS[n]}) IS TRUE" for n in names
    )
    return f"filter(candidates, c -> {predicate})"


def _pack_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's effective limit and pack its filters into the `asked` struct."""
    limit = f"int(least(coalesce(result_limit, {DEFAULT_LIST_LENGTH}), {_MAX_ARRAY_LENGTH}))"
    filters = f"struct({', '.join(_CONDITIONS)})"
    return requests.selectExpr(
        "request_id", "user_id", *aliased(result_limit=limit, asked=filters)
    )


def _warm_user_pages(
    serving: DataFrame, catalog: Catalog, salting: Salting
) -> DataFrame:
    """Collect each warm user's predictions into ranked arrays.

    The result is too large to broadcast, however well it compresses. If every user has a single
    page, cold-start status is derived in the same aggregation.
    """
    predictions = catalog.with_category(decimals_to_doubles(serving))
    if salting:
        warm = salting.join(
            predictions, warm_users(serving), ["product_id"], "left_semi"
        )
        salted = salting.deal(warm, ["product_id"]).repartition("user_id", "salt")
        pages = salted.groupBy("user_id", "salt").agg(*columns(own=_SORTED_CANDIDATES))
    else:
        aggs = columns(own=_SORTED_CANDIDATES, cold="min_by(is_cold_start, product_id)")
        pages = (
            predictions.repartition("user_id")
            .groupBy("user_id")
            .agg(*aggs)
            .filter("NOT cold")
        )
    return pages.select("user_id", "own").hint("merge")


def _popular_pages(catalog: Catalog, page_size: int) -> DataFrame:
    """Paginate the catalog in popularity order as the fallback for cold-start users."""
    return catalog.broadcast_if_small(
        catalog.by_popularity()
        .selectExpr(
            f"int((popularity_rank - 1) div {page_size}) AS page", *FALLBACK_COLUMNS
        )
        .groupBy("page")
        .agg(*columns(popular=_SORTED_CANDIDATES))
    )


class FilteredRequests:
    """Accepted requests joined to their candidates.

    Candidates are ranked once per user and collected into an array, which each request filters and
    slices within its own row. This avoids building or shuffling a row per request and candidate.
    A user with many stored rows gets several arrays, called pages, whose results are merged.
    """

    def __init__(
        self, requests: DataFrame, serving: DataFrame, catalog: Catalog
    ) -> None:
        request_salting, serving_salting, predictions, catalog_size = run_concurrently(
            requests.sparkSession,
            lambda: Salting(requests, ["user_id"], work_per_row=_WORK_PER_REQUEST),
            lambda: Salting(serving, ["user_id"]),
            lambda: prefilter_by_keys(serving, requests, "user_id"),
            lambda: max(catalog.max_products, 1),
        )
        page_size = max_group_rows(requests.sparkSession)
        self._is_paged = bool(serving_salting) or catalog_size > page_size

        limit = f"least(result_limit, {catalog_size})"
        page_numbers = f"sequence(0, int(({limit} - 1) div {page_size}))"
        user_pages = _warm_user_pages(predictions, catalog, serving_salting)
        joined = (
            request_salting.join(
                _pack_requests(requests), user_pages, ["request_id"], "left"
            )
            .selectExpr("*", "own IS NULL AS cold_start_flag")
            .selectExpr(
                "*", f"explode_outer(if(cold_start_flag, {page_numbers}, NULL)) AS page"
            )
        )
        popular_pages = _popular_pages(catalog, page_size)
        if catalog.is_small:
            pages = joined.join(popular_pages, "page", "left")
        else:
            cold = joined.filter("cold_start_flag")
            warm = joined.filter("NOT cold_start_flag")
            page_salting = Salting(cold, ["page"], work_per_row=_WORK_PER_REQUEST)
            pages = page_salting.join(cold, popular_pages, ["request_id"], "left")
            pages = pages.unionByName(warm, allowMissingColumns=True)

        fallback = (
            f"slice(popular, 1, least({limit} - page * {page_size}, {page_size}))"
        )
        candidates = f"coalesce(own, {fallback}, array())"
        self._pages = pages.selectExpr(
            *_REQUEST_COLUMNS, evaluate_once(candidates, "candidates")
        )

    def items(self) -> DataFrame:
        """Return the top candidates that pass each request's filters, one ranked row per item."""
        lists = self._results().select("request_id", "user_id", "items")
        return explode_ranked_items(lists).select(
            "request_id", "item_rank", "user_id", *_ITEM_FIELDS
        )

    def answers(self) -> DataFrame:
        """Return one response per request, even if empty, with the full record of every item."""
        record = struct(
            user_id="user_id", **{name: f"c.{name}" for name in _ITEM_FIELDS}
        )
        return self._results().selectExpr(
            "request_id",
            "user_id",
            "cold_start_flag",
            "size(items) AS item_count",
            "asked.category",
            f"transform(items, c -> {record}) AS recommendations",
        )

    def audit(self) -> DataFrame:
        """Return each request's active filters and its candidate count at each step."""
        return self._results().selectExpr(
            "request_id",
            "cold_start_flag",
            f"{names_where({name: _is_active(name) for name in _CONDITIONS})} AS active_filters",
            "initial_rows",
            "passing_rows",
            "least(passing_rows, result_limit) AS returned_rows",
        )

    def selectivity(self) -> DataFrame:
        """Count the candidates each filter checked and how many it would remove on its own."""

        def sum_if_active(name: str, count_expr: str) -> str:
            return f"coalesce(sum(if({_is_active(name)}, {count_expr}, 0)), 0)"

        per_filter = array(
            struct(
                filter_name=text(name),
                checked_rows=sum_if_active(name, "size(candidates)"),
                removed_rows=sum_if_active(
                    name, f"size(candidates) - size({_filter_candidates_expr(name)})"
                ),
            )
            for name in _CONDITIONS
        )
        counts = self._pages.selectExpr(f"inline({per_filter})")
        return counts.selectExpr(
            "*", "try_divide(removed_rows, checked_rows) AS removed_share"
        )

    def _results(self) -> DataFrame:
        per_page = self._pages.selectExpr(
            "*", f"{_filter_candidates_expr(*_CONDITIONS)} AS passing"
        ).selectExpr(
            *_REQUEST_COLUMNS,
            "bigint(size(candidates)) AS initial_rows",
            "bigint(size(passing)) AS passing_rows",
            "slice(passing, 1, least(result_limit, size(passing))) AS items",
        )
        if not self._is_paged:
            return per_page
        merged = "sort_array(flatten(collect_list(items)))"
        return per_page.groupBy(*_REQUEST_COLUMNS).agg(
            *columns(
                initial_rows="sum(initial_rows)",
                passing_rows="sum(passing_rows)",
                items=f"slice({merged}, 1, int(least(result_limit, sum(passing_rows))))",
            )
        )
