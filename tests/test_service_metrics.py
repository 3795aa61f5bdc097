import json
import random
from datetime import timedelta

import numpy as np
import pytest

from cartcast.errors import CartcastError
from cartcast.jobs.metrics import export_metrics
from cartcast.operators.metrics_export import TEXT_METRICS, series_points
from cartcast.operators.metrics_replay import replay_metrics
from cartcast.operators.scrapes import series_checks, parse_text_scrapes
from cartcast.operators.service_metrics import replica_metrics
from cartcast.plans import named_queries, sql_statements
from cartcast.sources.tables import Tables
from tests.support import assert_matches_sql, assert_same_rows, utc

START = utc(2026, 3, 25)


def entry(
    entry_id, latency_ms, replica_id="a", second=0, is_error=False, is_cold=False
):
    logged_at = START + timedelta(seconds=second)
    return entry_id, replica_id, logged_at, "done", None, latency_ms, is_error, is_cold


def test_replica_metrics_for_three_requests(make_tables):
    log = [entry(1, 10.0), entry(2, 20.0, is_error=True), entry(3, 100.0, is_cold=True)]
    points = series_points(
        replica_metrics(make_tables(request_log=log).request_log)
    ).collect()
    assert [point.metric_value for point in points] == [3, 1, 1, 3, 130, 43.33, 20, 92]
    assert {point.point_time for point in points} == {START.timestamp()}


@pytest.mark.parametrize("window", [1, 7, 150])
def test_replay_matches_sequential_computation(make_tables, either_plan, window):
    rng = random.Random(window)
    edge_cases = [None] * 5 + [1e18]
    log = [
        entry(
            entry_id,
            (
                None
                if 900 < entry_id < 1400
                else rng.choice([rng.random()] * 30 + edge_cases)
            ),
            rng.choice("aaaaaab"),
            max(entry_id, 500) // 3,
            rng.choice([True, False, None]),
        )
        for entry_id in range(2000)
    ]
    expected = []
    for replica_id in "ab":
        errors, latencies = 0, []
        for count, row in enumerate(
            (row for row in log if row[1] == replica_id), start=1
        ):
            errors += bool(row[6])
            latencies = (latencies if row[5] is None else [*latencies, row[5]])[
                -window:
            ]
            values = latencies or [0.0]
            latency_stats = [
                float(np.mean(values)),
                *np.quantile(values, [0.5, 0.95]).tolist(),
            ]
            expected.append(
                (row[0], replica_id, count, errors, 0, len(latencies), *latency_stats)
            )
    tables = make_tables(request_log=rng.sample(log + log[:99], len(log) + 99))
    assert_same_rows(replay_metrics(tables.request_log, window), expected)


@pytest.mark.parametrize("name", ["service_metrics_job", "running_request_metrics"])
def test_metrics_use_only_latest_5000_latencies(spark, make_tables, either_plan, name):
    rng = random.Random(2)
    log = [
        entry(n, None if n % 9 == 0 else rng.random(), second=-n // 4)
        for n in range(42_000)
    ]
    folder = make_tables(request_log=log).folder
    assert_matches_sql(
        named_queries()[name](spark, folder), sql_statements()[name], folder
    )


def test_exported_metrics_round_trip(spark, odd_dir, output):
    metrics_df = export_metrics(Tables(spark, odd_dir), output)
    scrapes_df = spark.read.parquet((output / "metrics").path).selectExpr(
        "*", "0 AS scrape_id"
    )
    expected = metrics_df.selectExpr(
        "replica_id", *(f"double({name})" for name in TEXT_METRICS)
    )
    assert_same_rows(
        parse_text_scrapes(scrapes_df).select("replica_id", *TEXT_METRICS), expected
    )
    assert_same_rows(
        series_checks(scrapes_df), [(0, 8, [], 0, 0, True)] * metrics_df.count()
    )


def test_exports_only_requested_format(spark, make_tables, output):
    tables = make_tables(request_log=[entry(1, 10.0)])
    with pytest.raises(CartcastError, match="format"):
        export_metrics(tables, output, "xml")
    export_metrics(tables, output, "series")
    exported_df = spark.read.parquet((output / "metrics").path)
    assert [row.scrape_format for row in exported_df.collect()] == ["series"]


def test_serializes_series_and_text_payloads_for_replica(spark, make_tables):
    folder = make_tables(request_log=[entry(1, 12.345, is_error=True)]).folder
    payloads = (
        named_queries()["metrics_payloads"](spark, folder)
        .orderBy("scrape_format")
        .collect()
    )
    timestamp = START.timestamp()
    assert [row[:3] for row in payloads] == [
        ("a", "series", timestamp),
        ("a", "text", timestamp),
    ]
    assert json.loads(payloads[0].payload)["series"][1] == {
        "metric": "recommendations_api.errors.total",
        "type": 1,
        "points": [{"timestamp": timestamp, "value": 1}],
        "tags": ["service:recommendations_api"],
    }
    lines = payloads[1].payload.replace("recommendations_api_", "").split("\n")
    assert len(lines) == 19 and lines[-1] == ""
    assert lines[9:15] == [
        "# HELP latency_ms Request latency in milliseconds.",
        "# TYPE latency_ms summary",
        "latency_ms_count 1.0",
        "latency_ms_sum 12.345",
        'latency_ms{quantile="0.5"} 12.345',
        'latency_ms{quantile="0.95"} 12.345',
    ]
