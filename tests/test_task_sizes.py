"""Test that task count scales with the number of predictions, regardless of compression ratio."""

import uuid
from decimal import Decimal

import pytest

from cartcast.jobs.serving_table import get_latest_predictions
from cartcast.plans import named_queries, sql_statements
from tests.support import assert_matches_sql, utc

ROWS_PER_TASK = 20
RUNS = [
    "predictions_20260101000000_0000000a.csv",
    "predictions_20260102000000_0000000b.csv",
]
PAIRS = [
    (f"u_{user:04d}", f"p_{product:03d}") for user in range(25) for product in range(16)
]
SERVING_VALUES = (False, 0, Decimal("9.5"), Decimal(4), Decimal(0), 0, Decimal("0.5"))


@pytest.fixture
def tables(spark, make_tables):
    lines = list(enumerate(PAIRS + PAIRS[:1] * 10))
    spark.conf.set("spark.cartcast.taskRows", ROWS_PER_TASK)
    yield make_tables(
        prediction_snapshots=[
            (
                name,
                line,
                *pair,
                False,
                0,
                9.5,
                4.0,
                line % 5 / 5,
                0,
                line % (7 + run) / 8,
            )
            for run, name in enumerate(RUNS)
            for line, pair in lines
        ],
        shop_events=[(*pair, "purchase", utc(2026, 1, 3)) for pair in PAIRS[::23]],
        serving_predictions=[
            (*pair, *SERVING_VALUES) for pair in [*PAIRS[5:], ("u_9999", "p_000")]
        ],
    )
    spark.conf.unset("spark.cartcast.taskRows")


def check_query_and_count_tasks(tables, query_name: str) -> list[int]:
    """Assert that a query matches its SQL and return per-stage task counts in descending order."""
    sc = tables.spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result_df = named_queries()[query_name](tables.spark, tables.folder)
        assert_matches_sql(result_df, sql_statements()[query_name], tables.folder)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sorted((stage.numCompletedTasks for stage in stages if stage), reverse=True)


def test_snapshot_diff_task_count_scales_with_rows(tables, either_plan):
    assert (
        check_query_and_count_tasks(tables, "snapshot_diff")[0]
        >= len(RUNS) * len(PAIRS) / ROWS_PER_TASK
    )


def test_backtest_rank_and_join_task_counts_scale_with_rows(tables, either_plan):
    assert (
        check_query_and_count_tasks(tables, "recommendation_hit_rate")[1]
        >= len(RUNS) * len(PAIRS) / ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("name", "runs"), [("snapshot_performance", len(RUNS)), ("evaluation_frame", 1)]
)
def test_label_join_task_count_scales_with_rows(tables, either_plan, name, runs):
    assert (
        check_query_and_count_tasks(tables, name)[0]
        >= runs * len(PAIRS) / ROWS_PER_TASK
    )


def test_publish_snapshots_task_count_scales_with_rows(tables):
    assert (
        check_query_and_count_tasks(tables, "publish_snapshots")[0]
        >= len(RUNS) * len(PAIRS) / ROWS_PER_TASK
    )


def test_new_row_and_stale_key_task_counts_scale_with_rows(tables, either_plan):
    assert (
        check_query_and_count_tasks(tables, "replace_serving_table")[1]
        >= len(PAIRS) / ROWS_PER_TASK
    )


def test_latest_predictions_are_not_sorted_in_scan_stage(tables, either_plan, capsys):
    get_latest_predictions(tables.prediction_snapshots).explain()
    *plans_above_scans, _ = capsys.readouterr().out.split("FileScan")
    assert plans_above_scans
    assert not any(
        "Sort" in plan.rpartition("- Exchange")[2] for plan in plans_above_scans
    )


def test_change_set_task_count_scales_with_snapshot_and_serving_rows(
    tables, make_tables, either_plan
):
    keys = PAIRS[5:] + [(f"u_{user}", "p_000") for user in range(1000, 1800)]
    input_tables = make_tables(
        prediction_snapshots=tables.prediction_snapshots.collect(),
        serving_predictions=[(*pair, *SERVING_VALUES) for pair in keys],
    )
    assert (
        check_query_and_count_tasks(input_tables, "serving_change_set")[0]
        >= (len(PAIRS) + len(keys)) / ROWS_PER_TASK
    )
