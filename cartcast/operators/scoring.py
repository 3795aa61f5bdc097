"""Score user-product pairs with one or more models and select each user's top products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.functions.sql import array, columns, number, struct
from cartcast.functions.statistics import logistic_score
from cartcast.model import ModelVersion, PurchaseModel
from cartcast.operators.catalog import Catalog
from cartcast.operators.features import pair_features
from cartcast.operators.ordered import running_totals
from cartcast.operators.skew import Salting, top_k
from cartcast.schemas import FEATURES, PAIR_KEY
from cartcast.sources.scratch import materialize

DEFAULT_LIST_LENGTH = 10

# Decimal places in stored scores; new scores that match to this precision can be ranked as ties.
SCORE_DECIMALS = 9

_ITEM = "struct(sort_key, product_id, interactions, user_affinity_match, recommendation_score)"


def with_score(features: DataFrame, model: PurchaseModel) -> DataFrame:
    return features.selectExpr("*", f"{model.score} AS recommendation_score")


def with_score_per_version(
    features: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Return each row once per model, with `model_version` and that model's score."""
    if not versions:
        empty_df = features.limit(0)
        return empty_df.selectExpr(
            "*", "0L AS model_version", "0D AS recommendation_score"
        )
    attrs = ("mean", "std", "coef")
    model_params = array(
        struct(
            model_version=f"{version.model_version}L",
            intercept=number(version.model.intercept),
            **{
                f"{feature}_{attr}": number(
                    getattr(version.model.weight(feature), attr)
                )
                for feature in FEATURES
                for attr in attrs
            },
        )
        for version in versions
    )
    terms = {
        feature: tuple(f"model.{feature}_{attr}" for attr in attrs)
        for feature in FEATURES
    }
    return features.selectExpr("*", f"explode({model_params}) AS model").selectExpr(
        *features.columns,
        "model.model_version",
        f"{logistic_score('model.intercept', terms)} AS recommendation_score",
    )


def _round_score_expr(score: str, tie_decimals: int | None) -> str:
    return (
        score
        if tie_decimals is None
        else f"double(floor({score} * 1e{tie_decimals} + 0.5D))"
    )


def _with_score_and_sort_key(
    features: DataFrame, model: PurchaseModel, tie_decimals: int | None
) -> DataFrame:
    sort_key = f"-{_round_score_expr('recommendation_score', tie_decimals)} AS sort_key"
    return with_score(features, model).selectExpr("*", sort_key)


def top_n_products(
    pairs: DataFrame,
    catalog: Catalog,
    model: PurchaseModel,
    n: int = DEFAULT_LIST_LENGTH,
    tie_decimals: int | None = None,
) -> DataFrame:
    """Return each user's exact top `n` valid products as `items`, without a full cross join.

    An unseen product (one the user never interacted with) has one of two scores shared by all
    users: with or without the affinity match. The only candidates are therefore the user's seen
    products and the top products inside and outside their top affinity category. Cost scales
    with the observed pairs rather than the catalog size.

    If interactions lower the score, each seen product may fall out of the top products, so a
    user's candidate lists are extended by the number of products they have seen.

    Scores that match to `tie_decimals` places are tied, and ties are broken by product ID.
    """
    history = _with_score_and_sort_key(
        pair_features(pairs, catalog), model, tie_decimals
    )
    unseen = catalog.valid.selectExpr(
        "*", "0L AS interactions", "explode(array(0, 1)) AS user_affinity_match"
    )
    unseen = _with_score_and_sort_key(unseen, model, tie_decimals)
    if model.weight("interactions").coef < 0:
        history = materialize(history)
        top_unseen = _top_unseen_products(history, unseen, catalog.max_products, n)
        candidates = history.unionByName(top_unseen, allowMissingColumns=True)
        return _top_n_per_user(candidates, n)

    top_seen = _top_n_per_user(history, n)
    top_by_category = top_k(
        unseen, ["category", "user_affinity_match"], "sort_key, product_id", n
    )
    in_category = (
        top_by_category.filter("user_affinity_match = 1")
        .groupBy(*columns(top_affinity_category="category"))
        .agg(*columns(inside=f"collect_list({_ITEM})"))
    )
    # Each category has at most n candidates, so the top 2n leave n after excluding any category.
    out_of_category = (
        top_by_category.filter("user_affinity_match = 0")
        .orderBy("sort_key", "product_id")
        .limit(2 * n)
        .selectExpr(f"collect_list(struct(category, {_ITEM} AS item))")
    )
    other_items = (
        "filter(outside, o -> (o.category = top_affinity_category) IS NOT TRUE).item"
    )
    # Only the top seen products need excluding: any other seen candidate ranks below those n.
    top_unseen = f"""filter(concat(coalesce(inside, array()), {other_items}),
                       i -> NOT array_contains(items.product_id, i.product_id))"""
    return (
        top_seen.join(
            catalog.broadcast_if_small(in_category), "top_affinity_category", "left"
        )
        .withColumn("outside", out_of_category.scalar())
        .selectExpr(
            "user_id",
            "top_affinity_category",
            f"slice(sort_array(concat(items, {top_unseen})), 1, {n:d}) AS items",
        )
    )


def _top_unseen_products(
    history: DataFrame, unseen: DataFrame, max_products: int, n: int
) -> DataFrame:
    """Return at least the top `n` unseen products inside and outside each user's top category.

    Candidate list depths are powers of two. Each user gets a list deep enough to allow for
    removing all of their seen products.
    """
    required_depth = f"{n:d} + count_if(is_valid)"
    users = history.groupBy("user_id").agg(
        *columns(
            favourite="max(top_affinity_category)",
            depth=f"shiftleft(1L, length(bin(least({required_depth}, {max_products}))))",
        )
    )
    depths = array(f"{2 << level}L" for level in range(max_products.bit_length() + 1))
    order = ["sort_key", "product_id"]
    size_hint = {"group_rows": max_products}
    group_cols = ["category", "user_affinity_match"]
    top_products = (
        running_totals(unseen, group_cols, order, {"place": "1"}, **size_hint)
        .selectExpr("*", f"explode(filter({depths}, depth -> place <= depth)) AS depth")
        .drop("place")
    )
    inside = top_products.filter("user_affinity_match = 1").selectExpr(
        "*", "category AS favourite"
    )
    outside = running_totals(
        top_products.filter("user_affinity_match = 0"),
        ["depth"],
        order,
        {"place": "1"},
        **size_hint,
    ).filter("place <= 2 * depth")

    def join_to_users(candidate_lists: DataFrame, *join_keys: str) -> DataFrame:
        return (
            Salting(users, join_keys, work_per_row=n)
            .join(users, candidate_lists, ["user_id"])
            .filter("user_affinity_match = if(category = favourite, 1, 0)")
            .selectExpr("user_id", f"inline(array({_ITEM}))", "true AS is_valid")
        )

    candidates = join_to_users(inside, "depth", "favourite").union(
        join_to_users(outside, "depth")
    )
    return candidates.join(history, list(PAIR_KEY), "left_anti")


def _top_n_per_user(scored: DataFrame, n: int) -> DataFrame:
    """Return each user's top affinity category and their top `n` valid rows as sorted `items`."""
    # Rank invalid rows last instead of dropping them, to keep users who have no valid rows.
    order = "if(is_valid, sort_key, NULL) NULLS LAST, product_id"
    items_expr = f"sort_array(collect_list(if(is_valid, {_ITEM}, NULL)))"
    return (
        top_k(scored, ["user_id", "unlisted_id"], order, n)
        .groupBy("user_id")
        .agg(
            *columns(
                top_affinity_category="max(top_affinity_category)", items=items_expr
            )
        )
    )


def explode_ranked_items(df: DataFrame, items_col: str = "items") -> DataFrame:
    """Explode `items_col` into one row per item, with its fields and a 1-based `item_rank`."""
    other_cols = [name for name in df.columns if name != items_col]
    # A non-outer explode would make Spark evaluate the array again to filter out empty ones.
    return (
        df.selectExpr(*other_cols, f"posexplode_outer({items_col}) AS (place, item)")
        .filter("place IS NOT NULL")
        .selectExpr(*other_cols, "place + 1 AS item_rank", "item.*")
    )


def recommend(
    users: DataFrame,
    pairs: DataFrame,
    catalog: Catalog,
    model: PurchaseModel,
    n: int = DEFAULT_LIST_LENGTH,
    tie_decimals: int | None = None,
) -> DataFrame:
    """Rank products for distinct `users` by model score, or by popularity for cold-start users."""
    history = pairs.join(users, "user_id", "left_semi")
    personalized = top_n_products(history, catalog, model, n, tie_decimals)
    fallback_item = struct(
        sort_key="p.sort_key",
        product_id="p.product_id",
        interactions="0L",
        user_affinity_match="0",
        recommendation_score="p.popularity_score",
    )
    recommendations = (
        users.join(personalized, "user_id", "left")
        .withColumn(
            "popular",
            catalog.most_popular(
                n, _round_score_expr("popularity_score", tie_decimals)
            ),
        )
        .selectExpr(
            "user_id",
            "items IS NULL AS is_cold_start",
            f"coalesce(items, transform(popular, p -> {fallback_item})) AS items",
        )
    )
    return explode_ranked_items(recommendations).select(
        "user_id",
        "item_rank",
        "product_id",
        "is_cold_start",
        "interactions",
        "user_affinity_match",
        "recommendation_score",
    )
