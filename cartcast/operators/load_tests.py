"""Summarise load tests from client results and metrics scraped before and after each session."""

from pyspark.sql import DataFrame

from cartcast.functions.sql import aliased, columns, is_finite
from cartcast.functions.statistics import MEDIAN, Quantile
from cartcast.operators.metrics_export import TEXT_METRICS
from cartcast.operators.quantiles import aggregate_with_quantiles
from cartcast.operators.scrapes import parse_text_scrapes

KNOWN_SESSION = "known_users"
COLD_SESSION = "cold_start"

_SESSION = ("test_id", "session_name")
_OK_LATENCY = f"if(status_code = 200 AND {is_finite('latency_ms')}, latency_ms, NULL)"
_STATUS_COUNT_AGGS = {
    "ok": "count_if(status_code = 200)",
    "errors": "count_if(status_code <> 200)",
}

# Tests have few requests, so p95 is extrapolated and may exceed the maximum observed latency.
_P95 = Quantile(95, exclusive=True)


def round_summaries(results: DataFrame) -> DataFrame:
    """Compute response counts and latency percentiles for each round of each session."""
    return aggregate_with_quantiles(
        results,
        [*_SESSION, "round_num"],
        _OK_LATENCY,
        {"p50_ms": MEDIAN, "p95_ms": _P95},
        {**_STATUS_COUNT_AGGS, "cold_starts": "count_if(cold_start_flag)"},
    )


def session_summaries(results: DataFrame) -> DataFrame:
    """Compute client-side response counts and latency per session, rounded to two decimals."""
    cold_starts = "sum(int(cold_start_flag))"
    counts = {
        "requests": "count(*)",
        **_STATUS_COUNT_AGGS,
        "cold_start_responses": cold_starts,
    }
    quantiles = {"client_p50_ms": MEDIAN, "client_p95_ms": _P95}
    aggs = {**counts, "client_avg_ms": f"avg({_OK_LATENCY})"}
    summaries = aggregate_with_quantiles(
        results, _SESSION, _OK_LATENCY, quantiles, aggs
    )
    rounded = (f"round({name}, 2) AS {name}" for name in ("client_avg_ms", *quantiles))
    return summaries.selectExpr(*_SESSION, *counts, *rounded)


def _server_metric_deltas(scrapes: DataFrame) -> DataFrame:
    """Compute metric deltas between the first scrape before each session and the last after it."""
    metric_cols = ", ".join(TEXT_METRICS)
    metrics = f"if(coalesce({metric_cols}) IS NULL, NULL, struct({metric_cols}))"

    def sort_key_expr(phase: str) -> str:
        return f"if(test_phase = '{phase}', struct(scraped_at, scrape_id), NULL)"

    def delta_expr(name: str) -> str:
        return f"try_cast(coalesce(after.{name}, 0D) - coalesce(before.{name}, 0D) AS bigint)"

    def after_value_expr(name: str) -> str:
        return f"if(before.{name} IS NULL, NULL, round(after.{name}, 2))"

    return (
        parse_text_scrapes(scrapes.filter("test_phase IN ('before', 'after')"))
        .groupBy(*_SESSION)
        .agg(
            *columns(
                before=f"min_by({metrics}, {sort_key_expr('before')})",
                after=f"max_by({metrics}, {sort_key_expr('after')})",
            )
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .selectExpr(
            *_SESSION,
            *aliased(
                server_requests_delta=delta_expr("requests_total"),
                server_cold_start_delta=delta_expr("cold_start_total"),
                server_p50_ms_after=after_value_expr("latency_p50_ms"),
                server_p95_ms_after=after_value_expr("latency_p95_ms"),
            ),
        )
    )


def session_report(results: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Join each session's client-side summary to its server metric deltas."""
    return session_summaries(results).join(
        _server_metric_deltas(scrapes), list(_SESSION), "left"
    )


def compare_sessions(results: DataFrame) -> DataFrame:
    """Compare cold-start and known-user latency per test, and check each session's routing."""

    def known_metric(name: str) -> str:
        return f"max(if(session_name = '{KNOWN_SESSION}', {name}, NULL))"

    def cold_metric(name: str) -> str:
        return f"max(if(session_name = '{COLD_SESSION}', {name}, NULL))"

    latency_aggs = {}
    for quantile in ("p50_ms", "p95_ms"):
        known_ms = known_metric(f"client_{quantile}")
        cold_ms = cold_metric(f"client_{quantile}")
        latency_aggs[f"known_{quantile}"] = known_ms
        latency_aggs[f"cold_{quantile}"] = cold_ms
        delta = f"coalesce({cold_ms}, 0D) - coalesce({known_ms}, 0D)"
        latency_aggs[f"delta_{quantile}"] = f"round({delta}, 2)"
    cold_count_col = "cold_start_responses"
    routing_ok = f"{known_metric(cold_count_col)} = 0 AND {cold_metric(cold_count_col)} = {cold_metric('ok')}"
    return (
        session_summaries(results)
        .groupBy("test_id")
        .agg(*columns(**latency_aggs, routing_ok=f"({routing_ok}) IS TRUE"))
    )
