"""Product catalog deduplication, validation and popularity ranking."""

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartcast.errors import InvalidDataError
from cartcast.functions.rules import PRODUCT_RULES, violated_rules, passes_rules
from cartcast.functions.sql import columns, is_finite
from cartcast.functions.statistics import Quantile
from cartcast.operators.ordered import running_totals
from cartcast.operators.quantiles import aggregate_with_quantiles
from cartcast.schemas import PRODUCTS, STORED_DECIMAL
from cartcast.sources.scratch import materialize

_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_BYTES = "64 + octet_length(product_id) + coalesce(octet_length(category), 0)"


class Catalog:
    """A deduplicated catalog export.

    `products` contains every product with an `is_valid` flag; `valid` contains only those that
    pass `PRODUCT_RULES`.
    """

    def __init__(self, export: DataFrame) -> None:
        self._export = export.select(*PRODUCTS)
        deduped = self._export.distinct()
        self.products = deduped.selectExpr(
            "*", f"{passes_rules(PRODUCT_RULES)} IS TRUE AS is_valid"
        )
        self.valid = deduped.filter(passes_rules(PRODUCT_RULES))

    def materialized(self) -> "Catalog":
        """Return a materialized copy, so jobs that reuse the catalog deduplicate it only once."""
        catalog = copy(self)
        catalog.products = materialize(self.products)
        catalog.valid = catalog.products.filter("is_valid").drop("is_valid")
        return catalog

    @cached_property
    def _size(self) -> Row:
        overflows = f"{passes_rules(PRODUCT_RULES)} AND try_cast(price AS {STORED_DECIMAL}) IS NULL"
        return self._export.selectExpr(
            "count(*) AS rows",
            f"coalesce(sum({_ROW_BYTES}), 0) AS bytes",
            f"count_if({overflows}) AS unstorable",
        ).first()

    @property
    def max_products(self) -> int:
        """An upper bound on the number of products."""
        return self._size.rows

    @property
    def is_small(self) -> bool:
        """Whether the catalog's estimated size is within the broadcast threshold."""
        return self._size.bytes <= _BROADCAST_BYTES

    def broadcast_if_small(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to `df` (one row per catalog product) if the catalog is small."""
        return F.broadcast(df) if self.is_small else df

    def require_storable(self) -> None:
        """Raise if a valid product's price would overflow the serving table's decimal type."""
        if self._size.unstorable:
            raise InvalidDataError(
                f"{self._size.unstorable} catalog prices are too large to store"
            )

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add each product's `category`, null if unknown, unless the column already exists."""
        if "category" in df.columns:
            return df
        categories = self.products.select("product_id", "category")
        return df.join(categories, "product_id", "left").select(*df.columns, "category")

    def most_popular(self, n: int, popularity: str = "popularity_score") -> Column:
        """Return the `n` most popular valid products as one array, breaking ties by product id."""
        items = self.valid.selectExpr(f"struct(-{popularity} AS sort_key, *) AS item")
        top_n = items.orderBy("item").limit(n)
        return top_n.selectExpr("sort_array(collect_list(item))").scalar()

    def by_popularity(self) -> DataFrame:
        """Return valid products with a 1-based `popularity_rank`, breaking ties by product id."""
        keyed = self.valid.selectExpr("*", "-popularity_score AS sort_key")
        order_by = ["sort_key", "product_id"]
        rank = {"popularity_rank": "1"}
        return running_totals(
            keyed, [], order_by, rank, group_rows=self.max_products
        ).drop("sort_key")


def validate_products(export: DataFrame) -> DataFrame:
    """Deduplicate products, adding each one's row count (`copies`) and failed validation rules."""
    return (
        export.groupBy(*PRODUCTS)
        .agg(*columns(copies="count(*)"))
        .selectExpr("*", f"{violated_rules(PRODUCT_RULES)} AS failed_rules")
        .selectExpr("*", "size(failed_rules) = 0 AS is_valid")
    )


def price_quartiles(catalog: Catalog) -> DataFrame:
    """Compute the 25th and 75th percentiles of finite prices, overall and per category."""
    scopes = catalog.products.filter(is_finite("price")).selectExpr(
        "price", "stack(2, true, NULL, false, category) AS (is_overall, scope)"
    )
    # A null-price placeholder ensures the overall row exists even when no price is finite.
    placeholder = scopes.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "true", "NULL"
    )
    return aggregate_with_quantiles(
        scopes.union(placeholder).withColumnRenamed("scope", "category"),
        ["is_overall", "category"],
        "price",
        {"price_p25": Quantile(25), "price_p75": Quantile(75)},
        {"product_count": "count(price)"},
        group_rows=catalog.max_products,
    )
