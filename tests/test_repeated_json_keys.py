"""Tests for duplicate keys in nested JSON: the last value is used and the document stays valid."""

import json

from cartcast.plans import service, serving
from tests.support import assert_same_rows, utc

DUPLICATE_KEYS_JSON = '{"a":1,"b":{"a":"}"},"\\u0061" : [{"c":1,"c":2}]}'
NOON = utc(2026, 3, 25, 12)


def log_lines(event: str, *fields: str) -> list[tuple]:
    prefix = f'{{"timestamp":"2026-03-25T12:00:00Z","event":"{event}"'
    return [
        (n, "r", NOON, f"{prefix},{fragment}}}") for n, fragment in enumerate(fields)
    ]


def test_log_ingestion_nulls_only_field_with_duplicate_keys(spark, make_tables):
    lines = log_lines(
        "e", f'"reason":{DUPLICATE_KEYS_JSON},"count":3', '"reason":{"a":1,"a":}'
    )
    result_df = service.ingest_api_logs(spark, make_tables(api_log_lines=lines).folder)
    outcomes_df = result_df.select("line_id", "status", "reason", "item_count")
    assert_same_rows(outcomes_df, [(0, "ok", None, 3), (1, "not_json", None, None)])


def test_metrics_query_returns_snapshot_with_duplicate_keys(spark, make_tables):
    lines = log_lines(
        "api_metrics_snapshot",
        f'"requests_total":5,"errors_total":{DUPLICATE_KEYS_JSON}',
    )
    result_df = service.metrics_log_query(
        spark, make_tables(api_log_lines=lines).folder
    )
    assert_same_rows(result_df, [(0, 1, "r", NOON, 5, None, None, None)])


def test_stream_counts_request_with_duplicate_keys(spark, make_tables):
    fields = ['"is_error":false', f'"is_error":true,"reason":{DUPLICATE_KEYS_JSON}']
    lines = log_lines("api_request_metric", *fields)
    result_df = service.stream_log_alerts(
        spark, make_tables(api_log_lines=lines).folder
    )
    assert_same_rows(result_df, [(NOON, 2, 1, 0.5, False)])


def test_boolean_flag_accepts_object_with_duplicate_keys(spark, make_tables):
    keys = ("only_affinity_match", "limit")
    bodies = [f'{{"user_id":"u_0001","{key}":{DUPLICATE_KEYS_JSON}}}' for key in keys]
    requests = [(n, NOON, "POST", None, body) for n, body in enumerate(bodies)]
    result_df = serving.request_body_parsing(
        spark, make_tables(api_requests=requests).folder
    )
    outcomes_df = result_df.select("request_id", "reason", "only_affinity_match")
    assert_same_rows(outcomes_df, [(0, None, True), (1, "limit", None)])


def test_duplicate_keys_resolve_to_last_value_per_series_entry(spark, make_tables):
    points_json = json.dumps([{"timestamp": 1, "value": 2}])
    entries = [
        f'{{"type":9,"type":1,"points":[],"points":{points_json},"tags":[],"tags":[]}}',
        f'{{"type":3,"points":{points_json}}}',
        '{"type":1,"type":9,"points":[{"timestamp":1,"value":2,"value":null}]}',
    ]
    payload = f'{{"series":[{",".join(entries)}]}}'
    scrape = {"scrape_id": 1, "scrape_format": "series", "payload": payload}
    result_df = service.series_payload_checks(
        spark, make_tables(metric_scrapes=[scrape]).folder
    )
    assert result_df.select("series_count", "bad_types", "bad_points").collect() == [
        (3, 1, 1)
    ]
