"""Compute traffic, error, cold-start and latency metrics from the request log.

Log rows are deduplicated, and latency statistics include only finite values.
"""

from pyspark.sql import DataFrame

from cartcast.functions.sql import columns, finite_or_null, is_finite
from cartcast.functions.statistics import Quantile
from cartcast.functions.times import utc_date, utc_week_start, window_start
from cartcast.operators.events import first_seen
from cartcast.operators.quantiles import aggregate_with_quantiles
from cartcast.operators.skew import fits_one_task, estimate_max_group_size, top_k
from cartcast.sources.scratch import materialize

# Number of most recent requests over which a replica reports latency.
LATENCY_WINDOW = 5000
LATENCY_QUANTILES = {"latency_p50_ms": Quantile(50), "latency_p95_ms": Quantile(95)}

COUNTERS = {
    "requests_total": "count(*)",
    "errors_total": "count_if(is_error)",
    "cold_start_total": "count_if(is_cold_start)",
}

_SKETCH_ACCURACY = 2000


def metric_columns(request_log: DataFrame) -> DataFrame:
    """Select the columns needed for metrics, replacing non-finite `latency_ms` with null."""
    return request_log.selectExpr(
        "entry_id",
        "replica_id",
        "logged_at",
        "is_error",
        "is_cold_start",
        f"{finite_or_null('latency_ms')} AS latency_ms",
    )


def distinct_entries(request_log: DataFrame) -> DataFrame:
    return metric_columns(request_log).distinct()


def latest_latencies(
    entries: DataFrame,
    window: int = LATENCY_WINDOW,
    max_replica_rows: int | None = None,
) -> DataFrame:
    """Collect each replica's latest `window` entries with a latency into the array `latest`."""
    # Rank null latencies last instead of filtering them out, so Spark can reuse the same shuffle
    # for this aggregation and the counters.
    order = "latency_ms IS NULL, logged_at DESC, entry_id DESC"
    entry_cols = ("logged_at", "entry_id", "latency_ms")
    entry_expr = f"if(latency_ms IS NULL, NULL, struct({', '.join(entry_cols)}))"
    latencies = entries.select("replica_id", *entry_cols)
    return (
        top_k(latencies, ["replica_id"], order, window, group_rows=max_replica_rows)
        .groupBy("replica_id")
        .agg(*columns(latest=f"collect_list({entry_expr})"))
    )


def with_latency_stats(replicas: DataFrame) -> DataFrame:
    """Add the count, sum, mean and quantiles of the `latest` latencies; all 0 if it is empty."""
    return replicas.selectExpr(
        "*", "sort_array(latest.latency_ms) AS latencies"
    ).selectExpr(
        "* EXCEPT (latencies)",
        "bigint(size(latencies)) AS latency_count",
        "aggregate(latencies, 0D, (total, latency) -> total + latency) AS latency_sum_ms",
        "coalesce(try_divide(latency_sum_ms, latency_count), 0D) AS latency_avg_ms",
        *(
            f"coalesce({q.of_sorted('latencies')}, 0D) AS {n}"
            for n, q in LATENCY_QUANTILES.items()
        ),
    )


def replica_metrics(request_log: DataFrame, window: int = LATENCY_WINDOW) -> DataFrame:
    """Return each replica's all-time counters, recent latency statistics and `last_logged_at`."""
    entries = distinct_entries(request_log)
    total_aggs = columns(**COUNTERS, last_logged_at="max(logged_at)")
    totals = entries.groupBy("replica_id").agg(*total_aggs)
    latest = latest_latencies(
        entries, window, estimate_max_group_size(request_log, ["replica_id"])
    )
    return with_latency_stats(totals.join(latest.hint("merge"), "replica_id")).drop(
        "latest"
    )


def windowed_metrics(request_log: DataFrame, window_seconds: int) -> DataFrame:
    """Compute service-wide metrics per tumbling window, with exact latency quantiles."""
    start_expr = f"{window_start('logged_at', window_seconds)} AS window_start"
    max_window_rows = estimate_max_group_size(
        request_log.selectExpr(start_expr), ["window_start"]
    )
    entries = distinct_entries(request_log).selectExpr(
        start_expr, "latency_ms", "is_error", "is_cold_start"
    )
    metrics = aggregate_with_quantiles(
        entries if fits_one_task(entries, max_window_rows) else materialize(entries),
        ["window_start"],
        "latency_ms",
        LATENCY_QUANTILES,
        {
            "requests": "count(*)",
            "errors": "count_if(is_error)",
            "cold_starts": "count_if(is_cold_start)",
            "error_rate": "count_if(is_error) / count(*)",
            "latency_count": "count(latency_ms)",
            "latency_avg_ms": "avg(latency_ms)",
        },
        group_rows=max_window_rows,
    )
    return metrics.fillna(0.0, ["latency_avg_ms", *LATENCY_QUANTILES])


def approximate_daily_latency(request_log: DataFrame) -> DataFrame:
    """Compute approximate p50 and p95 latency per UTC day and event name."""
    percentiles_expr = (
        f"percentile_approx(latency_ms, array(0.5D, 0.95D), {_SKETCH_ACCURACY})"
    )
    return (
        request_log.filter(is_finite("latency_ms"))
        .selectExpr(
            "entry_id",
            f"{utc_date('logged_at')} AS log_date",
            "event_name",
            "latency_ms",
        )
        .distinct()
        .groupBy("log_date", "event_name")
        .agg(
            *columns(
                latency_count="count(*)",
                latency_p50_ms=f"{percentiles_expr}[0]",
                latency_p95_ms=f"{percentiles_expr}[1]",
            )
        )
    )


def cold_starts_by_cohort(request_log: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the cold-start rate of successful requests by the week of each user's first event."""
    cohorts = first_seen(events).selectExpr(
        "user_id", f"{utc_week_start('first_seen')} AS cohort_week"
    )
    return (
        request_log.filter("user_id <> '' AND is_error IS NOT TRUE")
        .select("entry_id", "user_id", "is_cold_start")
        .distinct()
        .groupBy("user_id")
        .agg(*columns(requests="count(*)", cold_starts="count_if(is_cold_start)"))
        .join(cohorts, "user_id", "left")
        .groupBy("cohort_week")
        .agg(
            *columns(
                requests="sum(requests)",
                user_count="count(*)",
                cold_starts="sum(cold_starts)",
            )
        )
        .selectExpr("*", "cold_starts / requests AS cold_start_rate")
    )
