"""Exact per-group quantiles, without collecting a large group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartcast.functions.sql import columns
from cartcast.functions.statistics import Quantile
from cartcast.operators.ordered import running_totals
from cartcast.operators.skew import fits_one_task, estimate_max_group_size
from cartcast.sources.scratch import materialize_as_parquet

# Bands are ordered log-scale histogram bins about 0.8% wide. 182,000 cover all finite doubles.
_BAND = "floor(signum(_value) * log1p(abs(_value)) * 128)"


def aggregate_with_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, Quantile],
    aggregates: Mapping[str, str],
    group_rows: int | None = None,
) -> DataFrame:
    """Compute the SQL `aggregates` and the exact `quantiles` of `value_expr` for each group.

    `value_expr` must be finite or null. Nulls are ignored, and a group without values has null
    quantiles. `group_rows` is an upper bound on the group size; it is estimated if omitted.
    If a group is too large for one task, `df` is scanned three times.
    """
    if group_rows is None:
        group_rows = estimate_max_group_size(df, groups)
    if fits_one_task(df, group_rows):
        quantile_exprs = (
            f"{q.of_sorted('_sorted')} AS {name}" for name, q in quantiles.items()
        )
        return (
            df.groupBy(*groups)
            .agg(
                *columns(
                    **aggregates, _sorted=f"sort_array(collect_list({value_expr}))"
                )
            )
            .selectExpr(*groups, *aggregates, *quantile_exprs)
        )

    # Pack the group columns into a struct to get a null-safe join key.
    keyed = df.selectExpr(
        "*", f"struct({', '.join(groups)}) AS _group", f"{value_expr} AS _value"
    )
    return (
        keyed.groupBy("_group")
        .agg(*columns(**aggregates))
        .join(_select_by_bands(keyed, quantiles), "_group", "left")
        .selectExpr("_group.*", *aggregates, *quantiles)
    )


def _select_by_bands(keyed: DataFrame, quantiles: Mapping[str, Quantile]) -> DataFrame:
    """Compute quantiles by sorting only the histogram bands that contain the target ranks."""
    values = keyed.filter("_value IS NOT NULL").selectExpr(
        "_group", "_value", f"{_BAND} AS band"
    )
    contains_target_rank = " OR ".join(
        f"({index} >= below_band AND {index} < below_band + in_band)"
        for quantile in quantiles.values()
        for index in quantile.indexes("in_group")
    )
    target_bands = materialize_as_parquet(
        values.groupBy("_group", "band")
        .agg(*columns(in_band="count(*)"))
        .selectExpr(
            "*",
            "sum(in_band) OVER (PARTITION BY _group ORDER BY band) - in_band AS below_band",
            "sum(in_band) OVER (PARTITION BY _group) AS in_group",
        )
        .filter(contains_target_rank),
        "quantile-bands",
    )
    value_counts = (
        values.join(target_bands, ["_group", "band"])
        .groupBy("_group", "band", "below_band", "in_group", "_value")
        .count()
    )
    max_band_rows = target_bands.selectExpr("coalesce(max(in_band), 0)").first()[0]
    ranked = running_totals(
        value_counts,
        ["_group", "band"],
        ["_value"],
        {"so_far": "count"},
        group_rows=max_band_rows,
    )
    quantile_exprs = {
        name: quantile.of_cumulative("_value", "below_band + so_far", "in_group")
        for name, quantile in quantiles.items()
    }
    return ranked.groupBy("_group").agg(*columns(**quantile_exprs))
