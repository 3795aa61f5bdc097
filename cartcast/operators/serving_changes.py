"""Storage type conversion and change detection for the serving table.

Predictions compress so well that Spark would estimate millions of rows as small enough to
broadcast, so the joins here use sort-merge hints.
"""

from pyspark.sql import DataFrame

from cartcast.functions.sql import columns, evaluate_once
from cartcast.operators.coverage import FullGrid
from cartcast.operators.features import FeatureGrid
from cartcast.operators.skew import Salting, repartition_by_row_count
from cartcast.schemas import (
    DECIMAL_COLUMNS,
    PAIR_KEY,
    PREDICTIONS,
    PRODUCT_FEATURES,
    STORED_DECIMAL,
)

# Rounding on write loses up to half a unit in the last decimal place; a full unit is a real change.
_STORED_PRECISION = 1e-9

_VALUES = [name for name in PREDICTIONS if name not in PAIR_KEY]


def to_storage_types(predictions: DataFrame) -> DataFrame:
    """Cast doubles to decimals (half up, null on overflow) and default `is_cold_start` to false."""
    conversions = {
        name: f"try_cast({name} AS {STORED_DECIMAL})" for name in DECIMAL_COLUMNS
    }
    conversions["is_cold_start"] = "coalesce(is_cold_start, false)"
    return predictions.selectExpr(
        *(f"{conversions.get(name, name)} AS {name}" for name in PREDICTIONS)
    )


def decimals_to_doubles(serving: DataFrame) -> DataFrame:
    """Cast the decimal columns of stored predictions to doubles."""
    return serving.selectExpr(
        *(
            f"double({name}) AS {name}" if name in DECIMAL_COLUMNS else name
            for name in serving.columns
        )
    )


def change_set(serving: DataFrame, predictions: DataFrame) -> DataFrame:
    """Diff `predictions` against `serving`, labelling each key insert, delete, update or unchanged."""
    values_expr = f"struct({', '.join(_VALUES)})"
    old = serving.selectExpr(*PAIR_KEY, f"{values_expr} AS old")
    new = to_storage_types(predictions).selectExpr(*PAIR_KEY, f"{values_expr} AS new")
    return old.join(new, list(PAIR_KEY), "full").selectExpr(
        *PAIR_KEY,
        """CASE WHEN old IS NULL THEN 'insert'
                WHEN new IS NULL THEN 'delete'
                WHEN old = new THEN 'unchanged'
                ELSE 'update'
           END AS change_type""",
        "double(old.recommendation_score) AS old_score",
        "double(new.recommendation_score) AS new_score",
    )


def stale_keys(serving: DataFrame, predictions: DataFrame | FullGrid) -> DataFrame:
    """Return the keys in `serving` that are missing from `predictions`.

    Predictions that cover a full grid may be passed as a `FullGrid`. A key is then stale exactly when
    its user or product is missing, so only those ids are joined and the predictions are not shuffled.
    """
    if isinstance(predictions, FullGrid):
        return _keys_outside_grid(serving.select(*PAIR_KEY), predictions)
    row_count = serving.count() + predictions.count()
    current_keys = repartition_by_row_count(
        predictions.select(*PAIR_KEY), PAIR_KEY, row_count
    ).hint("merge")
    return serving.select(*PAIR_KEY).join(current_keys, list(PAIR_KEY), "left_anti")


def _keys_outside_grid(keys: DataFrame, grid: FullGrid) -> DataFrame:
    """Return the `keys` whose user or product is not in the grid."""
    row_count = keys.count() + grid.id_count

    def join_ids(df: DataFrame, ids: DataFrame, join_key: str) -> DataFrame:
        return Salting(keys, [join_key]).join(
            df, ids.hint("merge"), PAIR_KEY, "left", row_count
        )

    product_ids = grid.catalog.valid.selectExpr(
        "product_id", "true AS has_product"
    ).distinct()
    user_ids = grid.users.selectExpr("user_id", "true AS has_user")
    # Join products first, so that counting the result shuffles a flag instead of product ids.
    if grid.catalog.is_small:
        flagged = keys.join(product_ids.hint("broadcast"), "product_id", "left")
    else:
        flagged = join_ids(keys, product_ids, "product_id")
    flagged = join_ids(flagged, user_ids, "user_id")
    return flagged.filter("has_user IS NULL OR has_product IS NULL").select(*PAIR_KEY)


def count_outside_grid(
    serving: DataFrame, users: DataFrame, products: DataFrame
) -> int:
    """Count the `stale_keys` against the cross join of `users` and `products` without building it."""
    product_ids = products.selectExpr("product_id", "true AS has_product")
    user_ids = users.selectExpr("user_id", "user_id IS NOT NULL AS has_user")
    aggs = columns(
        stored="count(is_stored)",
        still_listed="count(has_product)",
        has_user="max(has_user)",
    )
    per_user = (
        serving.join(product_ids, "product_id", "left")
        .selectExpr("user_id", "has_product", "true AS is_stored")
        .unionByName(user_ids, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*aggs)
    )
    return (
        per_user.selectExpr("sum(stored - if(has_user, still_listed, 0))").first()[0]
        or 0
    )


def outdated_pairs(grid: FeatureGrid, serving: DataFrame) -> DataFrame:
    """Return the feature rows that differ from the serving table, with `reason` 'new' or 'changed'."""
    stored = decimals_to_doubles(serving).selectExpr(
        *PAIR_KEY, f"struct({', '.join(_VALUES)}) AS stored"
    )
    change_conditions = [
        "stored.is_cold_start",
        "stored.interactions <> interactions",
        "stored.user_affinity_match <> user_affinity_match",
        *(
            f"abs(stored.{name} - {name}) > {_STORED_PRECISION}"
            for name in PRODUCT_FEATURES
        ),
    ]
    has_changed = " OR ".join(change_conditions)
    reason_expr = (
        f"CASE WHEN stored IS NULL THEN 'new' WHEN {has_changed} THEN 'changed' END"
    )
    return (
        grid.rows_beside(stored, "stored")
        .selectExpr("* EXCEPT (stored)", evaluate_once(reason_expr, "reason"))
        .filter("reason IS NOT NULL")
    )
