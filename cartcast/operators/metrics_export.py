"""Export replica metrics as time series points or in the Prometheus text format."""

from pyspark.sql import DataFrame

from cartcast.functions.sql import array, struct, text

SERVICE = "recommendations_api"
COUNT_TYPE = 1
GAUGE_TYPE = 3

# Metric column -> (series name without the "<SERVICE>." prefix, series type).
SERIES_METRICS = {
    "requests_total": ("requests.total", COUNT_TYPE),
    "errors_total": ("errors.total", COUNT_TYPE),
    "cold_start_total": ("cold_start.total", COUNT_TYPE),
    "latency_count": ("latency.count", GAUGE_TYPE),
    "latency_sum_ms": ("latency.sum_ms", GAUGE_TYPE),
    "latency_avg_ms": ("latency.avg_ms", GAUGE_TYPE),
    "latency_p50_ms": ("latency.p50_ms", GAUGE_TYPE),
    "latency_p95_ms": ("latency.p95_ms", GAUGE_TYPE),
}

# Metric column -> Prometheus sample name without the "<SERVICE>_" prefix.
TEXT_METRICS = {
    "requests_total": "requests_total",
    "errors_total": "errors_total",
    "cold_start_total": "cold_start_total",
    "latency_count": "latency_ms_count",
    "latency_sum_ms": "latency_ms_sum",
    "latency_avg_ms": "latency_avg_ms",
    "latency_p50_ms": 'latency_ms{quantile="0.5"}',
    "latency_p95_ms": 'latency_ms{quantile="0.95"}',
}

# Prometheus metric families: (name, type, help text, metric columns).
_TEXT_FAMILIES = (
    ("requests_total", "counter", "Total HTTP requests handled.", ["requests_total"]),
    ("errors_total", "counter", "Total HTTP errors.", ["errors_total"]),
    (
        "cold_start_total",
        "counter",
        "Total cold-start fallbacks.",
        ["cold_start_total"],
    ),
    (
        "latency_ms",
        "summary",
        "Request latency in milliseconds.",
        ["latency_count", "latency_sum_ms", "latency_p50_ms", "latency_p95_ms"],
    ),
    ("latency_avg_ms", "gauge", "Average request latency.", ["latency_avg_ms"]),
)

_POINTS = array(
    struct(
        metric=text(f"{SERVICE}.{name}"),
        metric_type=str(metric_type),
        metric_value=(
            f"round({column}, 2)" if column.endswith("_ms") else f"double({column})"
        ),
        point_time="unix_seconds(last_logged_at)",
        tags=array([text(f"service:{SERVICE}")]),
    )
    for column, (name, metric_type) in SERIES_METRICS.items()
)


def _series_payload() -> str:
    entry_expr = struct(
        metric="p.metric",
        type="p.metric_type",
        points=array([struct(timestamp="p.point_time", value="p.metric_value")]),
        tags="p.tags",
    )
    return f"to_json({struct(series=f'transform({_POINTS}, p -> {entry_expr})')})"


def _text_payload() -> str:
    lines = []
    for family, metric_type, description, metric_cols in _TEXT_FAMILIES:
        lines.append(text(f"# HELP {SERVICE}_{family} {description}"))
        lines.append(text(f"# TYPE {SERVICE}_{family} {metric_type}"))
        lines.extend(
            f"concat({text(f'{SERVICE}_{TEXT_METRICS[name]} ')}, string(double({name})))"
            for name in metric_cols
        )
    return f"concat_ws(chr(10), {', '.join(lines)}, '')"


PAYLOADS = {"text": _text_payload(), "series": _series_payload()}


def series_points(replica_metrics: DataFrame) -> DataFrame:
    """Unpivot each replica's metrics into eight points, timestamped with its latest log entry."""
    return replica_metrics.selectExpr("replica_id", f"inline({_POINTS})")


def scrape_payloads(replica_metrics: DataFrame, formats: list[str]) -> DataFrame:
    """Render the metrics endpoint's response `payload` for each replica and `scrape_format`."""
    payloads = array(
        struct(scrape_format=text(name), payload=PAYLOADS[name]) for name in formats
    )
    return replica_metrics.selectExpr(
        "replica_id", "last_logged_at AS scraped_at", f"inline({payloads})"
    )
