"""Streaming jobs that build API responses and service metrics from requests and logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import columns, number, text
from cartcast.functions.times import HOUR, MINUTE, window_start
from cartcast.jobs.serve import REJECTED_REQUESTS_SCHEMA
from cartcast.operators.catalog import Catalog
from cartcast.operators.logs import prefilter_event_lines, parse_lines
from cartcast.operators.scoring import explode_ranked_items
from cartcast.operators.scrapes import MAX_ERROR_RATE, MIN_REQUESTS
from cartcast.operators.service_metrics import (
    COUNTERS,
    LATENCY_QUANTILES,
    latest_latencies,
    metric_columns,
    windowed_metrics,
    with_latency_stats,
)
from cartcast.operators.serving import (
    build_responses,
    select_get_requests,
    rejected_requests,
    stored_recommendation_lists,
)
from cartcast.schemas import Schema
from cartcast.sources.scratch import materialize
from cartcast.sources.sinks import AppendTable, KeyedTable, build_lookup_table
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables
from cartcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_aggregates,
    run_deduplicated_stream,
    run_stream,
    get_state_dir,
)

WINDOW_SECONDS = 5 * MINUTE
_REQUEST_EVENT = "api_request_metric"

RESPONSE_ITEMS: Schema = {
    "request_id": "bigint",
    "item_rank": "int",
    "user_id": "string",
    "cold_start_flag": "boolean",
    "product_id": "string",
    "score": "double",
}
WINDOW_METRICS: Schema = {
    "window_start": "timestamp",
    **dict.fromkeys(["requests", "errors", "cold_starts"], "bigint"),
    **dict.fromkeys(LATENCY_QUANTILES, "double"),
}
REPLICA_TOTALS: Schema = {
    "replica_id": "string",
    **dict.fromkeys([*COUNTERS, "latency_count"], "bigint"),
    **dict.fromkeys(LATENCY_QUANTILES, "double"),
    "latest": "array<struct<logged_at:timestamp,entry_id:bigint,latency_ms:double>>",
}
HOURLY_ERRORS: Schema = {
    "hour_start": "timestamp",
    "requests": "bigint",
    "errors": "bigint",
    "error_rate": "double",
    "breached": "boolean",
}


def answer_requests(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Respond to each unique GET request with one row per item, and record rejected requests."""
    recommendations_lookup = build_lookup_table(
        stored_recommendation_lists(tables.serving_predictions), ["user_id"], "lists"
    )
    catalog = Catalog(tables.products)
    responses_table = AppendTable(output / "live_answers", RESPONSE_ITEMS)
    rejections_table = AppendTable(output / "live_rejections", REJECTED_REQUESTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejections_table.append(rejected_requests(batch_df), str(batch_id))
        recommendations = recommendations_lookup.read(only=batch_df.select("user_id"))
        items = explode_ranked_items(
            build_responses(batch_df, recommendations, catalog), "recommendations"
        )
        responses_table.append(items, str(batch_id))

    request_stream = select_get_requests(
        tables.stream("api_requests", pace.files_per_batch)
    )
    run_deduplicated_stream(
        request_stream, "request_id", process_batch, responses_table.folder, pace
    )
    return responses_table.read()


def track_windows(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain traffic metrics and exact latency quantiles per five-minute window.

    Exact quantiles need every latency in a window, which is too much for one state row.
    Log entries are stored in a table partitioned by hour instead, and each batch recomputes the
    windows it affects. A replayed batch is appended twice, which is safe because entries are
    deduplicated.
    """
    metrics_table = KeyedTable(output / "windows", WINDOW_METRICS, ["window_start"])
    history_dir = get_state_dir(metrics_table.folder) / "entries"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.hint("rebalance", "hour").write.partitionBy("hour").parquet(
            history_dir.path, "append"
        )
        affected_hours = batch_df.selectExpr("collect_set(hour)").first()[0]
        if not affected_hours:
            return
        reader = tables.spark.read.schema(batch_df.drop("hour").schema)
        entries = reader.parquet(
            *(f"{history_dir}/hour={hour}" for hour in affected_hours)
        )
        # Safe to broadcast: a year has about 105,000 windows, regardless of log volume.
        affected_windows = materialize(batch_df.select("window_no").distinct())
        entries = entries.join(F.broadcast(affected_windows), "window_no", "left_semi")
        metrics_table.upsert(windowed_metrics(entries, WINDOW_SECONDS), batch_id)

    start_seconds_expr = f"unix_seconds({window_start('logged_at', WINDOW_SECONDS)})"
    log_stream = tables.stream("request_log", pace.files_per_batch).selectExpr(
        "* EXCEPT (event_name, user_id)",
        f"{start_seconds_expr} div {WINDOW_SECONDS} AS window_no",
        f"{start_seconds_expr} div {HOUR} AS hour",
    )
    run_stream(log_stream, process_batch, metrics_table.folder, pace)
    return metrics_table.read()


def track_replicas(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each replica's counters and the quantiles of its most recent latencies.

    The state store holds only entry IDs, distributed evenly across tasks. Each replica's row
    stores its most recent latencies, so a batch can be merged without scanning the history.
    """
    replicas_table = KeyedTable(output / "replicas", REPLICA_TOTALS, ["replica_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_metrics = replicas_table.read(only=batch_df.select("replica_id"))
        batch_counts = batch_df.groupBy("replica_id").agg(*columns(**COUNTERS))
        totals = (
            previous_metrics.select(*batch_counts.columns)
            .union(batch_counts)
            .groupBy("replica_id")
            .agg(*columns(**{name: f"sum({name})" for name in COUNTERS}))
        )
        previous_latencies = previous_metrics.selectExpr("replica_id", "inline(latest)")
        recent_latencies = latest_latencies(
            previous_latencies.union(batch_df.select(*previous_latencies.columns))
        )
        updated_metrics = with_latency_stats(
            totals.join(recent_latencies.hint("merge"), "replica_id")
        )
        replicas_table.upsert(updated_metrics, batch_id)

    log_stream = metric_columns(tables.stream("request_log", pace.files_per_batch))
    run_deduplicated_stream(
        log_stream, "entry_id", process_batch, replicas_table.folder, pace
    )
    return replicas_table.read().drop("latest")


def watch_error_rate(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Parse raw logs and flag hours above `MAX_ERROR_RATE` with at least `MIN_REQUESTS`."""
    lines = prefilter_event_lines(
        tables.stream("api_log_lines", pace.files_per_batch), _REQUEST_EVENT
    )
    hourly_errors = (
        parse_lines(lines)
        .filter(f"event_name = {text(_REQUEST_EVENT)}")
        .groupBy(*columns(hour_start=window_start("logged_at", HOUR)))
        .agg(*columns(requests="count(*)", errors="count_if(is_error)"))
        .selectExpr(
            "*",
            "errors / requests AS error_rate",
            f"error_rate > {number(MAX_ERROR_RATE)} AND requests >= {MIN_REQUESTS} AS breached",
        )
    )
    return upsert_aggregates(
        hourly_errors, KeyedTable(output / "hours", HOURLY_ERRORS, ["hour_start"]), pace
    )
