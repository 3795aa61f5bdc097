"""Parse and validate payloads scraped from the replicas' metrics endpoint."""

from pyspark.sql import DataFrame

from cartcast.functions import strict_json
from cartcast.functions.sql import (
    all_of,
    array,
    is_finite,
    matches,
    evaluate_once,
    struct,
    text,
    trim_whitespace,
)
from cartcast.operators.metrics_export import (
    COUNT_TYPE,
    GAUGE_TYPE,
    SERIES_METRICS,
    SERVICE,
    TEXT_METRICS,
)
from cartcast.operators.ordered import with_previous
from cartcast.operators.service_metrics import COUNTERS, LATENCY_QUANTILES
from cartcast.operators.skew import estimate_max_group_size, ensure_parallelism

# Health check thresholds, both inclusive.
MIN_REQUESTS = 6
MAX_ERROR_RATE = 0.5

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_REQUIRED_IN_TEXT = (*COUNTERS, "latency_avg_ms")
_REQUIRED_IN_SERIES = (*_REQUIRED_IN_TEXT, *LATENCY_QUANTILES)


def _matches_metric(metric: str) -> str:
    """Build a SQL predicate matching a quantile by label only, or another metric by exact name."""
    name, _, label = TEXT_METRICS[metric].rstrip("}").partition("{")
    if label:
        return f"contains(name, '{{') AND contains(name, {text(label)})"
    return f"name = {text(f'{SERVICE}_{name}')}"


def parse_text_scrapes(scrapes: DataFrame) -> DataFrame:
    """Parse text-format scrapes, replacing the payload with one column per metric.

    Lines without a finite value are skipped. If a metric is repeated, its last value is used.
    """
    lines = f"transform(split(payload, chr(10)), line -> {trim_whitespace('line')})"
    samples = (
        f"filter({lines}, line -> contains(line, ' ') AND NOT startswith(line, '#'))"
    )
    raw_value = "substring_index(line, ' ', -1)"
    names = f"transform(samples, line -> left(line, length(line) - length({raw_value}) - 1))"
    when_clauses = " ".join(
        f"WHEN {_matches_metric(name)} THEN '{name}'" for name in TEXT_METRICS
    )
    sample_struct = struct(
        reading=f"CASE {when_clauses} END",
        value=f"if({matches(raw_value, _DECIMAL_PATTERN)}, try_cast({raw_value} AS double), NULL)",
    )
    parsed_samples = f"zip_with({names}, samples, (name, line) -> {sample_struct})"
    valid_samples = f"filter({parsed_samples}, s -> {is_finite('s.value')})"
    metadata_cols = [name for name in scrapes.columns if name != "payload"]
    return (
        ensure_parallelism(scrapes.filter("scrape_format = 'text'"), ["scrape_id"])
        .selectExpr(*metadata_cols, evaluate_once(samples, "samples"))
        .selectExpr(*metadata_cols, evaluate_once(valid_samples, "usable"))
        .selectExpr(
            *metadata_cols,
            *(
                f"try_element_at(filter(usable, s -> s.reading = '{name}'), -1).value AS {name}"
                for name in TEXT_METRICS
            ),
        )
    )


def health_checks(scrapes: DataFrame) -> DataFrame:
    """Return one row per text scrape and check. Missing counters default to 0, quantiles to -1."""
    requests, errors, cold_starts = (f"coalesce({name}, 0D)" for name in COUNTERS)
    p50, p95 = (f"coalesce({name}, -1D)" for name in LATENCY_QUANTILES)
    checks = {
        "required_metrics": all_of(f"{name} IS NOT NULL" for name in _REQUIRED_IN_TEXT),
        "min_requests": f"{requests} >= {MIN_REQUESTS}",
        "cold_start_seen": f"{cold_starts} >= 1",
        "p50_available": f"{p50} >= 0",
        "p95_available": f"{p95} >= 0",
        "p95_gte_p50": f"{p95} >= {p50}",
        "error_rate": f"(try_divide({errors}, {requests}) <= {MAX_ERROR_RATE}D) IS NOT FALSE",
    }
    results = array(
        struct(check_name=text(name), passed=check) for name, check in checks.items()
    )
    return parse_text_scrapes(scrapes).selectExpr("scrape_id", f"inline({results})")


def series_checks(scrapes: DataFrame) -> DataFrame:
    """Check each series scrape for missing metrics, unknown metric types and incomplete points."""

    def get_field(path: str) -> str:
        return f"try_variant_get(entry, '$.{path}', 'variant')"

    series = f"{strict_json.parse_object('payload', ['series'])}.series"
    entries = f"coalesce(try_variant_get({series}, '$', 'array<variant>'), array())"
    required = array(
        sorted(text(f"{SERVICE}.{SERIES_METRICS[n][0]}") for n in _REQUIRED_IN_SERIES)
    )
    present = f"transform(entries, entry -> {strict_json.typed(get_field('metric'), 'string')})"
    known_type = f"{strict_json.typed(get_field('type'), 'double')} IN ({COUNT_TYPE}, {GAUGE_TYPE})"
    is_incomplete = " OR ".join(
        strict_json.is_absent(get_field(f"points[0].{key}"))
        for key in ("timestamp", "value")
    )
    return (
        scrapes.filter("scrape_format = 'series'")
        .selectExpr("scrape_id", evaluate_once(entries, "entries"))
        .selectExpr(
            "scrape_id",
            "size(entries) AS series_count",
            f"array_except({required}, {present}) AS missing_metrics",
            f"size(filter(entries, entry -> ({known_type}) IS NOT TRUE)) AS bad_types",
            f"size(filter(entries, entry -> {is_incomplete})) AS bad_points",
            "size(missing_metrics) + bad_types + bad_points = 0 AS passed",
        )
    )


def counter_deltas(scrapes: DataFrame) -> DataFrame:
    """Compute counter deltas between each replica's consecutive scrapes that have all counters.

    A decrease in any counter indicates a restart, so all three deltas are then taken from zero.
    """
    complete_scrapes = (
        parse_text_scrapes(scrapes)
        .select("scrape_id", "replica_id", "scraped_at", *COUNTERS)
        .dropna(subset=list(COUNTERS))
    )
    lagged = with_previous(
        complete_scrapes,
        ["replica_id"],
        ["scraped_at", "scrape_id"],
        ["scraped_at", *COUNTERS],
        group_rows=estimate_max_group_size(scrapes, ["replica_id"]),
    )
    return lagged.filter("previous IS NOT NULL").selectExpr(
        "scrape_id",
        "replica_id",
        "(unix_micros(scraped_at) - unix_micros(previous.scraped_at)) / 1e6 AS elapsed_seconds",
        " OR ".join(f"{name} < previous.{name}" for name in COUNTERS) + " AS restarted",
        *(
            f"{name} - if(restarted, 0D, previous.{name}) AS {name.replace('_total', '_delta')}"
            for name in COUNTERS
        ),
    )
