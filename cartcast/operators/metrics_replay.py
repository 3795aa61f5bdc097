"""Replay the request log to reconstruct each replica's metrics after every request.

Spark recomputes a rolling quantile from scratch for every row, which takes thousands of steps
per request. pandas updates it incrementally, so Spark splits each replica's history into blocks
and pandas computes the rolling statistics for each block.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cartcast.functions.sql import columns
from cartcast.operators.ordered import running_totals
from cartcast.operators.service_metrics import (
    COUNTERS,
    LATENCY_QUANTILES,
    LATENCY_WINDOW,
    distinct_entries,
)
from cartcast.operators.skew import (
    fits_one_task,
    estimate_max_group_size,
    max_group_rows,
)
from cartcast.schemas import Schema, to_ddl
from cartcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

REPLAY_SCHEMA: Schema = {
    "entry_id": "bigint",
    "replica_id": "string",
    **dict.fromkeys([*COUNTERS, "latency_count"], "bigint"),
    **dict.fromkeys(["latency_avg_ms", *LATENCY_QUANTILES], "double"),
}

# Blocks are subdivided into pieces, the unit in which lookback latencies are copied.
_PIECES_PER_BLOCK = 64

_ZERO_COUNTERS = [f"0L AS {name}" for name in COUNTERS]


def replay_metrics(request_log: DataFrame, window: int = LATENCY_WINDOW) -> DataFrame:
    """Return per entry its replica's cumulative counters and stats of the last `window` latencies."""
    entries = distinct_entries(request_log).selectExpr(
        "replica_id",
        "logged_at",
        "entry_id",
        "latency_ms",
        "1L AS requests_total",
        "bigint(is_error IS TRUE) AS errors_total",
        "bigint(is_cold_start IS TRUE) AS cold_start_total",
    )
    if fits_one_task(entries, estimate_max_group_size(request_log, ["replica_id"])):
        blocks = entries.selectExpr("*", "0L AS block", "true AS is_own")
    else:
        blocks = _build_blocks_with_lookback(entries, window)
    return (
        blocks.selectExpr("* EXCEPT (logged_at)", "unix_micros(logged_at) AS micros")
        .groupBy("replica_id", "block")
        .applyInPandas(_make_block_replay_fn(window), to_ddl(REPLAY_SCHEMA))
    )


def _build_blocks_with_lookback(entries: DataFrame, window: int) -> DataFrame:
    """Split each replica's history into bounded blocks and add lookback rows to each block.

    The lookback is one row of counter offsets and at least `window` preceding latencies, where
    available. Lookback rows have `is_own` set to false.
    """
    spark = entries.sparkSession
    rows_per_piece = (
        max(max_group_rows(spark), window, _PIECES_PER_BLOCK) // _PIECES_PER_BLOCK
    )
    sort_cols = ["replica_id", "logged_at", "entry_id"]
    # IDs increase in sort order. Checkpoint to keep them stable across later steps and retries.
    pieces = materialize(
        entries.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr("*", f"monotonically_increasing_id() div {rows_per_piece} AS piece")
    ).selectExpr("*", f"piece div {_PIECES_PER_BLOCK} AS block")

    agg_exprs = {
        **{name: f"sum({name})" for name in COUNTERS},
        "latencies": "count(latency_ms)",
    }
    piece_totals, metrics = materialize_with_metrics(
        pieces.groupBy("replica_id", "block", "piece").agg(*columns(**agg_exprs)),
        rows="count(*)",
    )
    cumulative_totals = running_totals(
        piece_totals,
        ["replica_id"],
        ["piece"],
        {f"{name}_so_far": name for name in agg_exprs},
        group_rows=metrics["rows"],
    )
    block_offsets = (
        cumulative_totals.groupBy("replica_id", "block")
        .agg(*columns(**{name: f"min({name}_so_far - {name})" for name in agg_exprs}))
        .where("requests_total > 0")
    )

    # A block needs the pieces that end within the `window` latencies before it. Those end in
    # one of two window-sized buckets, so the range join can be rewritten as an equi-join.
    lookback_buckets = block_offsets.selectExpr(
        "replica_id",
        "block AS later_block",
        "latencies AS latencies_before",
        f"explode(array(latencies div {window} - 1, latencies div {window})) AS stretch",
    )
    lookback_pieces = materialize_as_parquet(
        cumulative_totals.where("latencies > 0")
        .selectExpr("*", f"latencies_so_far div {window} AS stretch")
        .join(lookback_buckets, ["replica_id", "stretch"])
        .where(
            f"block < later_block AND latencies_so_far > latencies_before - {window}"
        )
        .select("replica_id", "piece", "later_block"),
        "replay-handovers",
    )
    lookback_latencies = (
        pieces.where("latency_ms IS NOT NULL")
        .join(lookback_pieces, ["replica_id", "piece"])
        .selectExpr(*sort_cols, "latency_ms", *_ZERO_COUNTERS, "later_block AS block")
    )
    counter_offsets = block_offsets.selectExpr(
        "* EXCEPT (latencies)",
        "timestamp_micros(0) AS logged_at",
        "0L AS entry_id",
        "double(NULL) AS latency_ms",
    )
    lookback = lookback_latencies.unionByName(counter_offsets).selectExpr(
        "*", "false AS is_own"
    )
    return pieces.selectExpr("* EXCEPT (piece)", "true AS is_own").unionByName(lookback)


def _make_block_replay_fn(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a self-contained `applyInPandas` function, so workers need only pandas and NumPy."""
    counters = list(COUNTERS)
    quantiles = {
        name: quantile.percent / 100 for name, quantile in LATENCY_QUANTILES.items()
    }

    def compute_rolling_sums(values: np.ndarray) -> np.ndarray:
        # Each sum is a prefix sum of one window-sized chunk plus a suffix sum of the previous one.
        # Avoiding subtraction keeps an outlier's floating-point error out of later windows.
        chunk_size = max(min(window, len(values)), 1)
        chunks = np.pad(values, (0, -len(values) % chunk_size)).reshape(-1, chunk_size)
        sums = chunks.cumsum(axis=1)
        sums[1:, :-1] += chunks[:-1, :0:-1].cumsum(axis=1)[:, ::-1]
        return sums.ravel()[: len(values)]

    def replay_block(block: pd.DataFrame) -> pd.DataFrame:
        sort_indices = np.lexsort((block["entry_id"], block["micros"], block["is_own"]))
        arrays = {name: block[name].to_numpy()[sort_indices] for name in block.columns}
        has_latency = ~np.isnan(arrays["latency_ms"])
        latencies = arrays["latency_ms"][has_latency]
        window_sizes = np.minimum(np.arange(1, len(latencies) + 1), window)
        rolling = pd.Series(latencies).rolling(window, min_periods=1)
        latency_stats = {
            "latency_count": window_sizes,
            "latency_avg_ms": compute_rolling_sums(latencies) / window_sizes,
            **{name: rolling.quantile(q).to_numpy() for name, q in quantiles.items()},
        }
        output_mask = arrays["is_own"]
        latency_counts = has_latency.cumsum()[output_mask]
        return pd.DataFrame(
            {
                **{
                    name: arrays[name][output_mask]
                    for name in ("entry_id", "replica_id")
                },
                **{name: arrays[name].cumsum()[output_mask] for name in counters},
                **{
                    n: np.insert(stat, 0, 0)[latency_counts]
                    for n, stat in latency_stats.items()
                },
            }
        )

    return replay_block
