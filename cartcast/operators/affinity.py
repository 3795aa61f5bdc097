"""User-category affinity. Ties are broken by category name in ascending order."""

from pyspark.sql import DataFrame

from cartcast.functions.sql import columns
from cartcast.functions.times import DAY
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import IS_PURCHASE, usable_events
from cartcast.schemas import PAIR_KEY

HALF_LIFE_DAYS = 30
_WEIGHT_TOLERANCE = 1e-9
_HALF_LIVES_PER_ERA = 32


def top_category_expr(count_col: str, over_clause: str = "") -> str:
    """Return a SQL aggregate for the category with the highest positive `count_col`, or null."""
    return f"(min(if({count_col} > 0, struct(-{count_col}, category), NULL)) {over_clause}).category"


def _join_categories(df: DataFrame, catalog: Catalog) -> DataFrame:
    categories = catalog.products.select("product_id", "category").filter(
        "category IS NOT NULL"
    )
    return df.join(categories, "product_id")


def _category_counts(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    return (
        _join_categories(pairs, catalog)
        .groupBy("user_id", "category")
        .agg(*columns(interaction_count="sum(interactions)"))
    )


def category_shares(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Count events per user and category, with their share of the user's categorised events."""
    return _category_counts(pairs, catalog).selectExpr(
        "*",
        "interaction_count / sum(interaction_count) OVER (PARTITION BY user_id) AS share",
    )


def top_affinity(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each user's top category, its event count, and how many categories tie for first."""
    rank_expr = "rank() OVER (PARTITION BY user_id ORDER BY interaction_count DESC)"
    return (
        _category_counts(pairs, catalog)
        .selectExpr("*", f"{rank_expr} AS place")
        .filter("place = 1")
        .groupBy("user_id")
        .agg(
            *columns(
                top_affinity_category="min(category)",
                interaction_count="max(interaction_count)",
                tied_categories="int(count(*))",
            )
        )
    )


def affinity_variants(
    events: DataFrame, catalog: Catalog, half_life_days: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each user's top category by event count, purchase count and time-decayed weight.

    Weights decay exponentially with `half_life_days`, relative to the user's latest event. That
    timestamp is unknown during aggregation, so weights are summed relative to the start of fixed
    time buckets (eras), short enough to avoid overflow, and then rescaled. Events are scanned once.
    """
    half_life_micros = half_life_days * DAY * 1_000_000
    bucket_offset = f"pmod(micros, {half_life_micros * _HALF_LIVES_PER_ERA}L)"
    per_bucket = (
        usable_events(events)
        .selectExpr("*", "unix_micros(event_time) AS micros")
        .groupBy(*PAIR_KEY, *columns(era_start=f"micros - {bucket_offset}"))
        .agg(
            *columns(
                events="count(*)",
                purchases=f"count_if({IS_PURCHASE})",
                latest="max(micros)",
                weight=f"sum(pow(2, {bucket_offset} / {half_life_micros}D))",
            )
        )
    )
    rescaled = f"weight * pow(2, (era_start - user_latest) / {half_life_micros}D)"
    per_category = (
        _join_categories(per_bucket, catalog)
        .groupBy("user_id", "category", "era_start")
        .agg(
            *columns(
                events="sum(events)",
                purchases="sum(purchases)",
                latest="max(latest)",
                weight="sum(weight)",
            )
        )
        .selectExpr("*", "max(latest) OVER (PARTITION BY user_id) AS user_latest")
        .groupBy("user_id", "category")
        .agg(
            *columns(
                events="sum(events)",
                purchases="sum(purchases)",
                weight=f"sum({rescaled})",
            )
        )
    )
    top_weight_category = (
        f"if(weight >= top_weight - {_WEIGHT_TOLERANCE}, category, NULL)"
    )
    return (
        per_category.selectExpr(
            "*", "max(weight) OVER (PARTITION BY user_id) AS top_weight"
        )
        .groupBy("user_id")
        .agg(
            *columns(
                top_category=top_category_expr("events"),
                purchase_category=top_category_expr("purchases"),
                recent_category=f"min({top_weight_category})",
                recent_weight=f"min_by(weight, {top_weight_category})",
            )
        )
    )
