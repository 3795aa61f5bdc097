"""Streaming results must match batch results regardless of arrival order, batching or restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartcast.plans import sql_statements
from cartcast.sources.tables import Tables
from cartcast.streaming import events, requests, snapshots
from cartcast.streaming.runner import TriggerConfig
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    interrupt_after_publish,
    interrupt_before_publish,
    utc,
    write_table,
)

# Query name -> (job, source table, sink tables in the order each micro-batch writes them).
STREAMS = {
    "stream_pair_interactions": (events.track_pairs, "shop_events", ["pairs"]),
    "stream_user_recommendations": (
        events.track_recommendations,
        "shop_events",
        ["recommendations", "history"],
    ),
    "stream_answer_requests": (
        requests.answer_requests,
        "api_requests",
        ["live_rejections", "live_answers"],
    ),
    "stream_request_metrics": (requests.track_windows, "request_log", ["windows"]),
    "stream_request_totals": (requests.track_replicas, "request_log", ["replicas"]),
    "stream_log_alerts": (requests.watch_error_rate, "api_log_lines", ["hours"]),
    "stream_snapshot_monitor": (
        snapshots.track_quality,
        "prediction_snapshots",
        ["quality"],
    ),
    "stream_feature_drift": (
        snapshots.track_stability,
        "prediction_snapshots",
        ["stability"],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_with_restarts_matches_batch(
    spark, odd_dir, tmp_path, output, name
):
    job, source, sink_tables = STREAMS[name]
    rows = odd_tables.build_tables()[source]
    random.Random(0).shuffle(rows)
    input_dir = tmp_path / "inbox"
    tables = Tables(spark, odd_dir, **{source: str(input_dir)})

    def write_batch(part: int) -> None:
        write_table(input_dir / f"{part}.parquet", source, rows[part::3])

    write_batch(0)
    job(tables, output)
    write_batch(1)
    write_batch(2)
    interrupts = [interrupt_after_publish(f"/{table}/") for table in sink_tables]
    for interrupt in [interrupt_before_publish(f"/{sink_tables[0]}/"), *interrupts]:
        with pytest.raises(StreamingQueryException, match="Stop"), interrupt:
            job(tables, output, TriggerConfig(files_per_batch=1))
    result = job(tables, output, TriggerConfig(files_per_batch=1))
    assert_matches_sql(result, sql_statements()[name], odd_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_empty_stream_produces_empty_table(spark, odd_dir, make_tables, output, name):
    job, source, _ = STREAMS[name]
    input_dir = Path(make_tables(**{source: []}).folder)
    assert job(Tables(spark, odd_dir, **{source: str(input_dir)}), output).isEmpty()


def test_micro_batch_reads_only_affected_hour_partitions(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    tables = Tables(spark, request_log=str(input_dir))

    def write_batch(*entries: tuple[int, int, float]) -> None:
        rows = [
            (n, "r", utc(2026, 3, 1, hour), "e", "u", latency)
            for n, hour, latency in entries
        ]
        write_table(input_dir / f"{entries[0][0]}.parquet", "request_log", rows)

    write_batch((1, 0, 10.0), (2, 1, 20.0))
    requests.track_windows(tables, output)
    # Deliberately corrupt the earlier hour's partition so that reading it would fail.
    min(Path(output.path).glob("windows/_state/entries/*/*.parquet")).write_text(
        "damaged"
    )
    write_batch((3, 1, 40.0))
    result = requests.track_windows(tables, output).select("requests", "latency_p50_ms")
    assert sorted(result.collect()) == [(1, 10.0), (2, 30.0)]


def test_latency_window_handles_late_data_duplicates_and_restarts(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    tables = Tables(spark, request_log=str(input_dir))
    batches = [range(2001, 6001), range(1, 3001), range(5901, 7001)]
    for part, entry_ids in enumerate(batches):
        rows = [
            (
                n,
                "r",
                utc(2026, 3, 1) + timedelta(seconds=n),
                "e",
                "u",
                float(n),
                n % 10 == 0,
            )
            for n in entry_ids
        ]
        write_table(input_dir / f"{part}.parquet", "request_log", rows)
        result = requests.track_replicas(tables, output)
    # The latest 5000 latencies are 2001 to 7000.
    assert_same_rows(result, [("r", 7000, 700, 0, 5000, 4500.5, 2001 + 0.95 * 4999)])
    offsets = Path(output.path) / "replicas/_state/checkpoint/offsets/0"
    assert "RocksDBStateStoreProvider" in offsets.read_text()


def test_each_malformed_request_is_rejected_once(spark, make_tables, output):
    request_rows = [
        (1, None, "GET", "u_1"),
        (2, None, "GET", None),
        (3, None, "POST", None),
    ]
    tables = make_tables(
        api_requests=request_rows * 2, serving_predictions=[], products=[]
    )
    requests.answer_requests(tables, output)
    rejected_df = spark.read.parquet((output / "live_rejections").path).drop("batch")
    assert sorted(rejected_df.collect()) == [
        (1, "u_1", "user_id"),
        (2, None, "user_id"),
    ]
