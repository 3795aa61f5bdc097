"""Running totals and previous-row lookups within ordered groups of any size.

A window function processes each group in one task. Oversized groups are range-partitioned into
slices of consecutive rows instead. The window then runs per slice, and a summary table with one
row per slice supplies the totals, or the last row, from the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartcast.functions.sql import aliased, columns
from cartcast.operators.skew import fits_one_task, estimate_max_group_size
from cartcast.session import get_parallelism
from cartcast.sources.scratch import materialize

_SLICES_PER_TASK = 4
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _window(groups: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    partition_by = f"PARTITION BY {', '.join(groups)}" if groups else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def _needs_slices(
    rows: DataFrame, groups: Sequence[str], group_rows: int | None
) -> bool:
    return not fits_one_task(
        rows,
        estimate_max_group_size(rows, groups) if group_rows is None else group_rows,
    )


def _with_slice_key(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `_slice`, a struct of the group key and a partition ID that increases in sort order.

    Range boundaries are sampled, so the result is checkpointed: all downstream steps and
    retries must see the same slices.
    """
    n_slices = _SLICES_PER_TASK * get_parallelism(rows.sparkSession)
    key = ", ".join([*groups, "spark_partition_id() AS place"])
    return materialize(
        rows.repartitionByRange(n_slices, *groups, *order).selectExpr(
            "*", f"struct({key}) AS _slice"
        )
    )


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Add per-group sums: `running` up to and including the current row, `overall` over all rows.

    Both map an output column to the non-null expression to sum. `order` lists ascending sort
    columns that uniquely identify a row within its group. `group_rows` is an upper bound on the
    group size; it is estimated if omitted.
    """
    overall = overall or {}
    if not _needs_slices(rows, groups, group_rows):
        window = _window(groups, order, _CUMULATIVE_FRAME)
        return rows.selectExpr(
            "*",
            *(f"sum({expr}) {window} AS {name}" for name, expr in running.items()),
            *(
                f"sum({expr}) {_window(groups)} AS {name}"
                for name, expr in overall.items()
            ),
        )

    sliced = _with_slice_key(rows, groups, order)
    slice_group_cols = [f"_slice.{name}" for name in groups]
    slice_window = _window(slice_group_cols, ["_slice.place"], _CUMULATIVE_FRAME)
    slice_offsets = (
        sliced.groupBy("_slice")
        .agg(
            *columns(
                **{
                    name: f"sum({expr})"
                    for name, expr in {**running, **overall}.items()
                }
            )
        )
        .selectExpr(
            "_slice",
            *(
                f"sum({name}) {slice_window} - {name} AS _before_{name}"
                for name in running
            ),
            *(f"sum({name}) {_window(slice_group_cols)} AS {name}" for name in overall),
        )
    )
    window = _window(["_slice"], order, _CUMULATIVE_FRAME)
    return (
        sliced.selectExpr(
            "*", *(f"sum({e}) {window} AS _within_{n}" for n, e in running.items())
        )
        .join(slice_offsets, "_slice")
        .selectExpr(
            *rows.columns,
            *(f"_before_{n} + _within_{n} AS {n}" for n in running),
            *overall,
        )
    )


def with_previous(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
    group_rows: int | None = None,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `lag_cols`; null for a group's first row."""
    lag_struct = f"struct({', '.join(lag_cols)})"
    if not _needs_slices(rows, groups, group_rows):
        return rows.selectExpr(
            "*", f"lag({lag_struct}) {_window(groups, order)} AS previous"
        )

    sliced = _with_slice_key(rows, groups, order)
    slice_window = _window([f"_slice.{name}" for name in groups], ["_slice.place"])
    boundary_rows = (
        sliced.groupBy("_slice")
        .agg(*columns(last_row=f"max_by({lag_struct}, struct({', '.join(order)}))"))
        .selectExpr("_slice", f"lag(last_row) {slice_window} AS _before")
    )
    return (
        sliced.selectExpr(
            "*", f"lag({lag_struct}) {_window(['_slice'], order)} AS _within"
        )
        .join(boundary_rows, "_slice")
        .selectExpr(*rows.columns, *aliased(previous="coalesce(_within, _before)"))
    )
