"""Shop event aggregations. An event is usable if it has both a user id and a product id.

Events are first counted per (user, product). Partial aggregation runs before the shuffle, so the
downstream cost of a very active user is bounded by their number of distinct products.
"""

from pyspark.sql import DataFrame

from cartcast.functions.rules import HAS_IDS
from cartcast.functions.sql import columns
from cartcast.functions.times import utc_date
from cartcast.schemas import PAIR_KEY

IS_PURCHASE = "event_type = 'purchase'"
PAIR_AGGS = {"interactions": "count(*)", "purchased": f"max(if({IS_PURCHASE}, 1, 0))"}

# Maps each count column to the event type it counts.
_TYPE_COUNTS = {
    "view_count": "view",
    "click_count": "click",
    "cart_count": "add_to_cart",
    "purchase_count": "purchase",
}

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def usable_events(events: DataFrame) -> DataFrame:
    return events.filter(HAS_IDS)


def aggregate_pairs(events: DataFrame) -> DataFrame:
    """Compute `interactions` and `purchased` (0 or 1) per (user, product), keeping missing ids."""
    return events.groupBy(*PAIR_KEY).agg(*columns(**PAIR_AGGS))


def observed_pairs(events: DataFrame) -> DataFrame:
    """Return the `aggregate_pairs` rows that have both ids."""
    return aggregate_pairs(usable_events(events))


def pair_counts_by_type(events: DataFrame) -> DataFrame:
    """Count events by type for each observed pair."""
    type_aggs = {
        name: f"count_if(event_type = '{event_type}')"
        for name, event_type in _TYPE_COUNTS.items()
    }
    return (
        usable_events(events)
        .groupBy(*PAIR_KEY)
        .agg(*columns(interactions="count(*)", **type_aggs))
        .selectExpr(
            "*",
            f"interactions - ({' + '.join(type_aggs)}) AS other_count",
            "int(purchase_count > 0) AS purchased",
        )
    )


def first_seen(events: DataFrame) -> DataFrame:
    """Return the time of each user's earliest usable event, or null if none has a timestamp."""
    return (
        usable_events(events)
        .groupBy("user_id")
        .agg(*columns(first_seen="min(event_time)"))
    )


def overview(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of exact event and catalog counts, scanning the events once."""
    catalog_ids = products.selectExpr("product_id", "true AS listed").distinct()
    per_user = (
        aggregate_pairs(events)
        .join(catalog_ids, "product_id", "left")
        .selectExpr("*", f"({HAS_IDS}) IS TRUE AS usable")
        .groupBy("user_id")
        .agg(
            *columns(
                event_rows="sum(interactions)",
                usable_events="sum(if(usable, interactions, 0))",
                user_count="max(int(usable))",
                observed_pairs="count_if(usable)",
                purchased_pairs="count_if(usable AND purchased = 1)",
                orphan_events="sum(if(usable AND listed IS NULL, interactions, 0))",
            )
        )
    )
    catalog_stats = products.selectExpr(
        """struct(count(*) AS product_rows, count(DISTINCT product_id) AS product_count,
                  sort_array(collect_set(category)) AS categories)"""
    )
    count_cols = per_user.columns[1:]
    return (
        per_user.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)
        )
        .withColumn("catalog", catalog_stats.scalar())
        .select(*count_cols, "catalog.*")
    )


def approximate_coverage(events: DataFrame) -> DataFrame:
    """Estimate distinct users, products and pairs per UTC day and overall.

    The overall row merges the daily HyperLogLog sketches instead of rescanning the events.
    """
    hashes = {
        "user_estimate": "xxhash64(user_id)",
        "product_estimate": "xxhash64(product_id)",
        "pair_estimate": "xxhash64(user_id, product_id)",
    }
    sketches = {
        n: f"hll_sketch_agg({key}, {_SKETCH_PRECISION})" for n, key in hashes.items()
    }
    estimates = {name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in hashes}
    # A zero-count placeholder ensures the rollup emits the overall row even for empty input.
    placeholder = events.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS event_count"
    )
    return (
        usable_events(events)
        .groupBy(*columns(event_date=utc_date("event_time")))
        .agg(*columns(event_count="count(*)", **sketches))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("event_date")
        .agg(
            *columns(
                is_overall="grouping_id() = 1",
                event_count="sum(event_count)",
                **estimates,
            )
        )
        .filter("is_overall OR event_count > 0")
        .select("is_overall", "event_date", "event_count", *hashes)
    )
