"""Recommendation service health: request metrics, logs, scrapes and load tests."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.times import HOUR
from cartcast.jobs.ingest import ingest_logs
from cartcast.jobs.metrics import export_metrics, get_payload_table
from cartcast.operators import (
    load_tests,
    logs,
    metrics_export,
    scrapes,
    service_metrics,
)
from cartcast.operators.metrics_replay import replay_metrics
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.tables import Tables
from cartcast.streaming.requests import track_replicas, track_windows, watch_error_rate


def service_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cumulative counters and recent latency statistics, returning one row per replica."""
    metrics = export_metrics(
        Tables(spark, data_dir), new_scratch_path(spark, "metrics")
    )
    return metrics.drop("last_logged_at")


def metrics_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metrics and read back each replica's text and series payloads."""
    output_path = new_scratch_path(spark, "payloads")
    export_metrics(Tables(spark, data_dir), output_path)
    payloads = get_payload_table(output_path).read()
    point_time_expr = "unix_seconds(scraped_at) AS point_time"
    return payloads.selectExpr(
        "replica_id", "scrape_format", point_time_expr, "payload"
    )


def metrics_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's metrics as eight long-format data points for a monitoring system."""
    metrics = service_metrics.replica_metrics(Tables(spark, data_dir).request_log)
    return metrics_export.series_points(metrics)


def hourly_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service-wide traffic, errors, cold starts and latency per UTC hour."""
    hourly_metrics = service_metrics.windowed_metrics(
        Tables(spark, data_dir).request_log, HOUR
    )
    return hourly_metrics.withColumnRenamed("window_start", "hour_start")


def running_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log to compute each replica's running metrics after every request."""
    return replay_metrics(Tables(spark, data_dir).request_log)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per day, route and outcome."""
    return service_metrics.approximate_daily_latency(
        Tables(spark, data_dir).request_log
    )


def cold_start_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cold-start fallback rate of requests, grouped by the user's first-seen week."""
    tables = Tables(spark, data_dir)
    return service_metrics.cold_starts_by_cohort(tables.request_log, tables.shop_events)


def ingest_api_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines into a typed table and return the ingestion status of each line."""
    ingestion = ingest_logs(
        Tables(spark, data_dir), new_scratch_path(spark, "ingest-logs")
    )
    return ingestion.outcomes(list(logs.LOG_FIELDS))


def metrics_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged metric snapshots, ranked newest first."""
    return logs.logged_metric_snapshots(Tables(spark, data_dir).api_log_lines)


def scrape_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each text scrape into one row of typed metric values."""
    parsed_scrapes = scrapes.parse_text_scrapes(Tables(spark, data_dir).metric_scrapes)
    return parsed_scrapes.select("scrape_id", *metrics_export.TEXT_METRICS)


def metrics_slo_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service's seven health checks on every text scrape."""
    return scrapes.health_checks(Tables(spark, data_dir).metric_scrapes)


def series_payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series payload for required metrics, valid types and complete data points."""
    return scrapes.series_checks(Tables(spark, data_dir).metric_scrapes)


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each replica's counter deltas between consecutive scrapes, handling restarts."""
    return scrapes.counter_deltas(Tables(spark, data_dir).metric_scrapes)


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client-side metrics and server-side counter deltas per load-test session."""
    tables = Tables(spark, data_dir)
    return load_tests.session_report(tables.load_test_results, tables.metric_scrapes)


def load_test_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each load-test round to show warm-up and failures within a session."""
    return load_tests.round_summaries(Tables(spark, data_dir).load_test_results)


def load_test_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cold-start and known-user latency per load test and validate request routing."""
    return load_tests.compare_sessions(Tables(spark, data_dir).load_test_results)


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track traffic and latency in five-minute windows from the request log stream."""
    return track_windows(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-windows")
    )


def stream_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each replica's counters and recent latency quantiles from the request log stream."""
    return track_replicas(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-replicas")
    )


def stream_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly error rate from the raw log stream and flag threshold breaches."""
    return watch_error_rate(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-errors")
    )
