"""Tests for batch job outputs and recovery after an interrupted run."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from cartcast.errors import InvalidDataError, ModelError, PublishError
from cartcast.jobs.cycle import run_cycle
from cartcast.jobs.ingest import ingest_events, ingest_logs
from cartcast.jobs.monitor import monitor_snapshots, read_reports
from cartcast.jobs.predict import batch_predict, rescore_changed, score_versions
from cartcast.jobs.serving_table import (
    ReplaceResult,
    ServingTable,
    serve_latest_snapshot,
)
from cartcast.operators import features
from cartcast.operators.catalog import Catalog
from cartcast.operators.coverage import FullGrid
from cartcast.operators.serving_changes import decimals_to_doubles
from cartcast.plans.inputs_sql import INGEST_EVENT_FILES
from cartcast.plans.models_sql import BATCH_PREDICT_JOB
from cartcast.plans.monitoring_sql import DRIFT_MONITOR_JOB
from cartcast.schemas import PAIR_KEY, SHOP_EVENTS
from cartcast.sources.registry import ModelRegistry
from cartcast.sources.tables import Tables
from tests import odd_tables
from tests.support import (
    Stop,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    interrupt_before_publish,
)

RUN_ID = "20260401000000_0123abcd"
SNAPSHOT = f"predictions_{RUN_ID}.csv"


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def test_interrupted_prediction_preserves_serving_table_and_resumes(
    tables, output, tiny_tasks
):
    with pytest.raises(Stop), interrupt_before_publish("1-full"):
        batch_predict(tables, output, run_id=RUN_ID)
    assert_same_rows(ServingTable(output).read(), tables.serving_predictions)

    run = batch_predict(tables, output, run_id=RUN_ID)
    expected = run_sql(BATCH_PREDICT_JOB, tables.folder)
    assert_same_rows(
        decimals_to_doubles(ServingTable(output).read()), expected, tolerance=1e-9
    )
    old_keys, new_keys = (
        {row[:2] for row in to_sorted_rows(t)}
        for t in (tables.serving_predictions, expected)
    )
    assert run.serving == ReplaceResult(len(new_keys), len(old_keys - new_keys))
    assert [snapshot.name for snapshot in (output / "snapshots").children()] == [
        SNAPSHOT
    ]

    snapshot_keys = []
    for part_file in sorted(Path(run.snapshot.path).glob("part-*")):
        with part_file.open(newline="") as lines:
            snapshot_keys += [
                (row["user_id"], row["product_id"]) for row in csv.DictReader(lines)
            ]
    assert snapshot_keys == sorted(new_keys, reverse=True)


def test_prediction_reports_deleted_rows_and_quarantines_invalid_input(
    spark, tables, output
):
    run = batch_predict(tables, output)
    stale_df = tables.serving_predictions.join(
        ServingTable(output).read(), list(PAIR_KEY), "left_anti"
    )
    assert run.serving.rows_deleted == stale_df.count()
    invalid_df = spark.read.parquet((output / "quarantine/invalid_products").path)
    assert sorted(row.product_id for row in invalid_df.collect()) == [
        f"p_03{n}" for n in range(4)
    ]
    unusable_df = spark.read.parquet((output / "quarantine/unusable_events").path)
    assert unusable_df.count() == sum(
        not all(row[:2]) for row in to_sorted_rows(tables.shop_events)
    )


def test_prediction_publishes_nothing_when_it_fails(tables, make_tables, output):
    empty = make_tables(shop_events=[], model_versions=[])
    with pytest.raises(InvalidDataError, match="strict"):
        batch_predict(tables, output, strict=True)
    with pytest.raises(InvalidDataError, match="no user"):
        batch_predict(
            tables.with_paths(shop_events=empty.location("shop_events").path), output
        )
    with pytest.raises(ModelError):
        batch_predict(tables, output, model_version=99)
    assert (output / "snapshots").children() == []
    assert_same_rows(ServingTable(output).read(), tables.serving_predictions)


@pytest.mark.parametrize(
    "fault",
    ["a0 a1", "a0 a1 b0", "a0 a1 b0 b0", "a0 a1 c0 c1", "a0 a1 b0 b1 c0 c1"],
    ids=["lost user", "lost pair", "doubled pair", "wrong user", "extra user"],
)
def test_coverage_check_rejects_mismatched_pairs(spark, make_tables, fault):
    def build_grid(pairs: str):
        values = ", ".join(
            f"('{user}', 'p_00{product}')" for user, product in pairs.split()
        )
        return spark.sql(f"FROM VALUES {values} t(user_id, product_id)")

    catalog = Catalog(make_tables(products=odd_tables.PRODUCTS[:2]).products)
    expected = FullGrid(build_grid("a0 b0"), catalog)
    expected.require_covered(build_grid("a0 a1 b0 b1"))
    with pytest.raises(PublishError, match="cover"):
        expected.require_covered(build_grid(fault))


def test_prediction_fails_when_feature_builder_drops_user(tables, output, monkeypatch):
    original = features.pair_features
    user_id = (
        tables.shop_events.filter("user_id <> '' AND product_id <> ''").first().user_id
    )
    monkeypatch.setattr(
        features,
        "pair_features",
        lambda *args: original(*args).filter(f"user_id <> '{user_id}'"),
    )
    with pytest.raises(PublishError, match="cover"):
        batch_predict(tables, output)
    assert (output / "snapshots").children() == []
    assert_same_rows(ServingTable(output).read(), tables.serving_predictions)


def test_price_overflow_fails_before_writing_output(make_tables, output):
    tables = make_tables(
        shop_events=[("u", "p", "view")],
        products=[("p", "casa", 1e9, 4.0, 0.5)],
        model_versions=odd_tables.MODELS,
    )
    with pytest.raises(InvalidDataError, match="too large"):
        batch_predict(tables, output)
    assert not output.exists()


def test_monitoring_reports_each_published_snapshot_exactly_once(spark, tables, output):
    names = {batch_predict(tables, output).snapshot.name for _ in range(2)}
    published_tables = tables.with_paths(
        prediction_snapshots=(output / "snapshots").path
    )
    with pytest.raises(Stop), interrupt_before_publish("alerts/"):
        monitor_snapshots(published_tables, output, run_id=RUN_ID)
    monitor_snapshots(published_tables, output, run_id=RUN_ID)
    assert sorted(
        row.snapshot_file for row in read_reports(output).collect()
    ) == sorted(names)
    assert spark.read.parquet((output / "alerts").path).count() == 4


@pytest.mark.parametrize(
    "price", [-1.0, 1e9], ids=["no accepted row", "too large to store"]
)
def test_invalid_snapshot_leaves_serving_table_unchanged(make_tables, output, price):
    serving_row = ("u", "p", False, 1, *[Decimal(1)] * 3, 1, Decimal("0.5"))
    snapshot_row = (SNAPSHOT, 1, "v", "p", False, 1, price, 1.0, 1.0, 1, 0.5)
    tables = make_tables(
        serving_predictions=[serving_row], prediction_snapshots=[snapshot_row]
    )
    with pytest.raises(PublishError):
        serve_latest_snapshot(tables, output)
    assert_same_rows(ServingTable(output).read(), [serving_row])


def test_serving_table_replace_is_idempotent(tables, output):
    first_result = serve_latest_snapshot(tables, output)
    rows = to_sorted_rows(ServingTable(output).read())
    assert first_result.rows_written == len(rows) and first_result.rows_deleted > 0
    assert serve_latest_snapshot(tables, output) == ReplaceResult(len(rows), 0)
    published_tables = tables.with_paths(serving_predictions=(output / "serving").path)
    assert_same_rows(published_tables.serving_predictions, rows)


def test_rescore_upserts_only_stale_pairs_and_is_idempotent(tables, output):
    rescored_df = rescore_changed(tables, output).predictions
    serving_df = ServingTable(output).read()
    unchanged_df = tables.serving_predictions.join(
        rescored_df, list(PAIR_KEY), "left_anti"
    )
    assert_same_rows(
        serving_df.join(rescored_df, list(PAIR_KEY), "left_anti"), unchanged_df
    )
    assert serving_df.count() == unchanged_df.count() + rescored_df.count()
    rerun = rescore_changed(tables, output)
    assert rerun.predictions.isEmpty() and rerun.rows_written == 0


def test_overwriting_one_version_leaves_others_unchanged(tables, output):
    before_df = score_versions(tables, output)
    after_df = score_versions(tables, output, model_version=4)
    assert_same_rows(after_df, before_df)
    shared_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert (
        shared_files
        == {file for file in before_df.inputFiles() if "version-7" in file}
        != set()
    )


def test_cycle_interrupted_at_each_step_writes_no_duplicates(
    spark, tables, make_tables, output
):
    for step in ("predicted.json", "alerts/", "monitored.json", "retrained.json"):
        with pytest.raises(Stop), interrupt_before_publish(step):
            run_cycle(tables, output, "monday")
    summary = run_cycle(tables, output, "monday")
    assert run_cycle(tables, output, "monday") == summary
    assert (
        len((output / "snapshots").children())
        == len((output / "reports").children())
        == 1
    )
    assert spark.read.parquet((output / "alerts").path).count() == 2
    assert ModelRegistry(output / "models").versions() == [2, 10]

    scores = run_sql(BATCH_PREDICT_JOB, tables.folder).to_pylist()
    snapshot = [
        {"snapshot_file": SNAPSHOT, "line_no": n, **row} for n, row in enumerate(scores)
    ]
    monitor_tables = make_tables(
        **odd_tables.build_tables() | {"prediction_snapshots": snapshot}
    )
    (expected,) = run_sql(DRIFT_MONITOR_JOB, monitor_tables.folder).to_pylist()
    expected |= {"prediction_rows": len(scores), "served_version": 2, "new_version": 10}
    assert summary == {name: expected[name] for name in summary}


def test_cycle_without_monitoring_only_predicts(tables, output):
    summary = run_cycle(tables, output, "monday", monitoring=False)
    assert [name for name in summary if summary[name]] == [
        "prediction_rows",
        "served_version",
    ]
    assert not (output / "reports").exists() and not (output / "models").exists()


def test_healthy_cycle_does_not_retrain(make_tables, output):
    tables = make_tables(
        shop_events=[("a", "p_000", "purchase")] * 9 + [("b", "p_000", "view")],
        products=odd_tables.PRODUCTS[:1],
        model_versions=odd_tables.MODELS,
    )
    summary = run_cycle(tables, output, "monday")
    assert (summary["retrain_triggered"], summary["new_version"]) == (False, None)
    assert not (output / "models").exists()


def test_event_ingestion_is_idempotent(spark, tables, make_tables, output):
    ingest_events(
        make_tables(event_file_lines=odd_tables.build_tables()["event_file_lines"][:9]),
        output,
    )
    with pytest.raises(Stop), interrupt_before_publish("quarantine"):
        ingest_events(tables, output)
    ingestion = ingest_events(tables, output)
    expected = run_sql(INGEST_EVENT_FILES, tables.folder)
    assert_same_rows(ingestion.outcomes(list(SHOP_EVENTS)), expected)
    assert (
        ingestion.quarantine.read()
        .drop("status")
        .exceptAll(tables.event_file_lines)
        .isEmpty()
    )
    loaded_df = Tables(spark, shop_events=(output / "events").path).shop_events
    assert loaded_df.count() == expected["status"].to_pylist().count("ok")


def test_log_ingestion_is_idempotent(tables, output):
    ingest_logs(tables, output)
    outcomes_df = ingest_logs(tables, output).outcomes([])
    assert_same_rows(
        outcomes_df.select("line_id"), tables.api_log_lines.select("line_id")
    )
