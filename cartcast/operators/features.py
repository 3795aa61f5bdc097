"""Build the five model features shared by training, scoring and drift monitoring."""

import math
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.rules import (
    HAS_IDS,
    PRODUCT_RULES,
    violates_rule,
    violated_rules,
)
from cartcast.functions.sql import columns, number
from cartcast.model import PurchaseModel
from cartcast.operators.affinity import top_category_expr
from cartcast.operators.catalog import Catalog
from cartcast.operators.skew import max_group_rows
from cartcast.schemas import FEATURES, PAIR_KEY, PRODUCT_FEATURES
from cartcast.session import get_parallelism
from cartcast.sources.scratch import materialize, materialize_with_metrics

AFFINITY_MATCH = "if(category = top_affinity_category, 1, 0) AS user_affinity_match"

_PRODUCTS_PER_BLOCK = 256


def pair_features(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Add product columns, `top_affinity_category` and the affinity match flag to observed pairs.

    A product missing from the catalog neither affects nor matches the user's top category. Its id
    is copied to `unlisted_id`, giving the pair its own window partition and a null top category.
    This bounds every window partition by the catalog size, whatever ids a user sends.

    Pairs that already have features, e.g. from `materialize_pair_features`, are returned unchanged.
    """
    if "user_affinity_match" in pairs.columns:
        return pairs
    user_window = "PARTITION BY user_id, unlisted_id"
    category_total = (
        f"sum(if(category IS NULL, 0, interactions)) OVER ({user_window}, category)"
    )
    top_category = top_category_expr("votes", f"OVER ({user_window})")
    return (
        pairs.join(catalog.products, "product_id", "left")
        .selectExpr("*", "if(is_valid IS NULL, product_id, NULL) AS unlisted_id")
        .repartition("user_id", "unlisted_id")
        .selectExpr("*", f"{category_total} AS votes")
        .selectExpr("*", f"{top_category} AS top_affinity_category")
        .selectExpr("* EXCEPT (votes)", AFFINITY_MATCH)
    )


def materialize_pair_features(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Materialize `pair_features` for reuse as `pairs` in `training_rows` and `FeatureGrid`."""
    return materialize(pair_features(pairs, catalog).drop("category", "unlisted_id"))


def training_rows(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the features and `purchased` label of every observed pair with a valid product."""
    return (
        pair_features(pairs, catalog)
        .filter("is_valid")
        .select(*PAIR_KEY, *FEATURES, "purchased")
    )


def rejected_pairs(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Those of `all_pairs` that cannot become training rows, with their `reasons`."""
    reasons = f"""CASE
        WHEN {violates_rule(HAS_IDS)} THEN array('missing_id')
        WHEN is_valid IS NULL THEN array('unknown_product')
        ELSE {violated_rules(PRODUCT_RULES)}
    END"""
    return (
        pairs.join(catalog.products, "product_id", "left")
        .filter(violates_rule(f"{HAS_IDS} AND is_valid"))
        .selectExpr(*PAIR_KEY, "interactions", f"{reasons} AS reasons")
    )


def standardise_features(rows: DataFrame, model: PurchaseModel) -> DataFrame:
    """Standardise features with the model's scaler, imputing missing values as 0 first."""
    scaled = (
        f"(coalesce(nanvl(double({w.feature}), 0D), 0D) - {number(w.mean)}) / {number(w.std)}"
        f" AS {w.feature}"
        for w in map(model.weight, FEATURES)
    )
    return rows.selectExpr(*PAIR_KEY, *scaled)


class FeatureGrid:
    """User-by-product features for all users with history, or for the given distinct `users`.

    This is the largest table in the pipeline, so it is built last and never shuffled. Products are
    hashed into blocks of bounded size, and each user's history is collected into one map per block.
    These compact rows are partitioned first and only then joined to the block's products.
    A catalog too large to broadcast is replicated to each partition through a separate shuffle.
    """

    def __init__(
        self, pairs: DataFrame, catalog: Catalog, users: DataFrame | None = None
    ) -> None:
        self._catalog = catalog
        self._blocks = max(1, math.ceil(catalog.max_products / _PRODUCTS_PER_BLOCK))
        self._block = f"int(pmod(xxhash64(product_id), {self._blocks})) AS block"
        if users is not None:
            pairs = users.select("user_id").join(pairs, "user_id", "left")
        entry = "if(is_valid, struct(product_id, interactions), NULL)"
        profile_aggs = columns(
            is_cold_start="count(interactions) = 0",
            top_affinity_category="max(top_affinity_category)",
            history=f"map_from_entries(collect_list({entry}))",
        )
        profiles, metrics = materialize_with_metrics(
            pair_features(pairs, catalog)
            .groupBy("user_id", F.expr(self._block))
            .agg(*profile_aggs),
            rows="count(*)",
        )
        spark = pairs.sparkSession
        max_rows = metrics["rows"] * catalog.max_products
        self._tasks = min(1 + max_rows // max_group_rows(spark), get_parallelism(spark))
        self._layout = self._lay_out(profiles)

    def materialized(self) -> "FeatureGrid":
        """Return a copy with the partitioned histories materialized, for repeated reads."""
        grid = copy(self)
        grid._layout = materialize(self._layout)
        return grid

    def rows(self, *extra_cols: str) -> DataFrame:
        """Return the grid, range-partitioned by descending user so sorted exports skip a shuffle."""
        return self._with_products(self._user_blocks(), *extra_cols)

    def rows_beside(self, other: DataFrame, column: str) -> DataFrame:
        """Left join `column` onto the grid from `other`, which has at most one row per pair.

        `other` is collected into maps and joined to the histories to avoid shuffling the grid.
        """
        entries = f"map_from_entries(collect_list(struct(product_id, {column})))"
        other_maps = (
            other.join(self._products(), "product_id")
            .groupBy("user_id", "block")
            .agg(*columns(other=entries))
            .hint("merge")
        )
        user_blocks = self._user_blocks().join(other_maps, ["user_id", "block"], "left")
        return self._with_products(user_blocks, f"other[product_id] AS {column}")

    def _products(self) -> DataFrame:
        return self._catalog.broadcast_if_small(
            self._catalog.valid.selectExpr("*", self._block)
        )

    def _lay_out(self, profiles: DataFrame) -> DataFrame:
        """Range-partition the histories by descending user and assign each a range of blocks."""
        block_window = "OVER (PARTITION BY user_id ORDER BY block)"
        # Each row also covers adjacent blocks with no history, whose products are not in its map.
        return profiles.repartitionByRange(self._tasks, F.desc("user_id")).selectExpr(
            "user_id",
            "is_cold_start",
            "history",
            "max(top_affinity_category) OVER (PARTITION BY user_id) AS top_affinity_category",
            f"if(lag(block) {block_window} IS NULL, 0, block) AS first_block",
            f"lead(block, 1, {self._blocks}) {block_window} - 1 AS last_block",
        )

    def _user_blocks(self) -> DataFrame:
        """Explode the block ranges into one row per user and block."""
        blocks = self._layout.selectExpr(
            "*", "explode(sequence(first_block, last_block)) AS block"
        )
        return blocks.withColumn("task", F.spark_partition_id())

    def _with_products(self, user_blocks: DataFrame, *extra_cols: str) -> DataFrame:
        if self._catalog.is_small:
            grid = user_blocks.join(self._products(), "block")
        else:
            partition_ids = f"explode(sequence(0, {self._tasks - 1})) AS task"
            replicated = self._products().selectExpr("*", partition_ids)
            users, products = (
                df.repartitionById(self._tasks, "task")
                for df in (user_blocks, replicated)
            )
            grid = users.join(products.hint("merge"), ["task", "block"])
        return grid.selectExpr(
            *PAIR_KEY,
            "is_cold_start",
            "coalesce(history[product_id], 0L) AS interactions",
            *PRODUCT_FEATURES,
            AFFINITY_MATCH,
            *extra_cols,
        )
