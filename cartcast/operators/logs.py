"""Parse the service's raw console logs into typed rows."""

from pyspark.sql import DataFrame

from cartcast.functions import strict_json
from cartcast.functions.sql import evaluate_once, text
from cartcast.functions.times import ISO_TIMESTAMP_PATTERN, parse_timestamp
from cartcast.operators.ordered import running_totals
from cartcast.operators.skew import ensure_parallelism
from cartcast.schemas import Schema
from cartcast.sources.scratch import materialize_with_metrics

# Output column -> (JSON key in the log line, data type).
_LINE_FIELDS = {
    "log_level": ("level", "string"),
    "component": ("component", "string"),
    "event_name": ("event", "string"),
    "user_id": ("user_id", "string"),
    "latency_ms": ("latency_ms", "double"),
    "cold_start_flag": ("cold_start_flag", "boolean"),
    "item_count": ("count", "bigint"),
    "reason": ("reason", "string"),
    "is_error": ("is_error", "boolean"),
    "is_cold_start": ("is_cold_start", "boolean"),
}

LOG_FIELDS: Schema = {
    "logged_at": "timestamp",
    **{name: dtype for name, (_, dtype) in _LINE_FIELDS.items()},
}

_SNAPSHOT_EVENT = "api_metrics_snapshot"
_SNAPSHOT_FIELDS: Schema = {
    "requests_total": "bigint",
    "errors_total": "bigint",
    "latency_p50_ms": "double",
    "latency_p95_ms": "double",
}


def prefilter_event_lines(lines: DataFrame, event: str) -> DataFrame:
    """Reduce JSON parsing by keeping only lines that may contain `event`, literally or escaped."""
    unicode_escape = text("\\u")
    return lines.filter(
        f"contains(log_line, {text(event)}) OR contains(log_line, {unicode_escape})"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a parse `status` and the typed `LOG_FIELDS`, which are null unless the status is 'ok'.

    A value of the wrong JSON type becomes null without affecting the line's other fields.
    """
    keys = ["timestamp", *(key for key, _ in _LINE_FIELDS.values())]
    ts_expr = parse_timestamp(
        strict_json.typed("entry.timestamp", "string"), ISO_TIMESTAMP_PATTERN
    )
    status_expr = f"""CASE
        WHEN entry IS NULL THEN 'not_json'
        WHEN ({strict_json.typed("entry.event", "string")} <> '') IS NOT TRUE THEN 'no_event'
        WHEN instant IS NULL THEN 'bad_time'
        ELSE 'ok'
    END"""
    field_exprs = {
        "logged_at": "instant",
        **{
            n: strict_json.typed(f"entry.`{k}`", dtype)
            for n, (k, dtype) in _LINE_FIELDS.items()
        },
    }
    return (
        ensure_parallelism(lines, ["line_id"])
        .selectExpr(
            "*", evaluate_once(strict_json.parse_object("log_line", keys), "entry")
        )
        .selectExpr("*", f"{ts_expr} AS instant")
        .selectExpr("*", evaluate_once(status_expr, "status"))
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in field_exprs.items()
            ),
        )
    )


def logged_metric_snapshots(lines: DataFrame) -> DataFrame:
    """Extract logged metric snapshots, with `newest_rank` 1 for the most recently ingested."""
    entry_expr = strict_json.parse_object("log_line", ["event", *_SNAPSHOT_FIELDS])
    field_exprs = (
        f"{strict_json.typed(f'entry.{name}', dtype)} AS {name}"
        for name, dtype in _SNAPSHOT_FIELDS.items()
    )
    snapshots, metrics = materialize_with_metrics(
        prefilter_event_lines(lines, _SNAPSHOT_EVENT)
        .selectExpr("*", evaluate_once(entry_expr, "entry"))
        .filter(
            f"{strict_json.typed('entry.event', 'string')} = {text(_SNAPSHOT_EVENT)}"
        )
        .selectExpr("line_id", "replica_id", "ingested_at", *field_exprs),
        rows="count(*)",
    )
    ranked = running_totals(
        snapshots,
        [],
        ["ingested_at", "line_id"],
        {"oldest_rank": "1"},
        {"total": "1"},
        group_rows=metrics["rows"],
    )
    return ranked.selectExpr(
        "line_id",
        "total - oldest_rank + 1 AS newest_rank",
        "replica_id",
        "ingested_at",
        *_SNAPSHOT_FIELDS,
    )
