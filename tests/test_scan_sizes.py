"""Scan task count scales with the number of predictions to bound per-task shuffle buffering."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs.serving_table import ReplaceResult, ServingTable
from cartcast.plans import snapshots
from cartcast.sources.snapshots import SnapshotArchive
from cartcast.sources.tables import Tables
from tests.support import assert_same_rows, write_table

ROWS_PER_TASK = 10
RUNS = [
    "predictions_20260101000000_0000000a.csv",
    "predictions_20260102000000_0000000b.csv",
]
PAIRS = [
    (f"u_{user:04d}", f"p_{product:03d}") for user in range(40) for product in range(10)
]
SNAPSHOT_ROWS = [
    (name, line_no, *pair, False, 0, 9.5, 4.0, 0.0, 0, 0.5)
    for name in RUNS
    for line_no, pair in enumerate(PAIRS)
]
STALE_KEY = ("u_9999", "p_000")
SERVING_ROWS = [
    (*pair, False, 0, Decimal("9.5"), Decimal(4), Decimal(0), 0, Decimal("0.5"))
    for pair in [STALE_KEY, *PAIRS[1:]]
]


@pytest.fixture
def tables(spark, tmp_path):
    for name, rows in (
        ("prediction_snapshots", SNAPSHOT_ROWS),
        ("serving_predictions", SERVING_ROWS),
    ):
        for i in range(0, len(rows), ROWS_PER_TASK):
            write_table(
                tmp_path / f"{name}.parquet/{i}.parquet",
                name,
                rows[i : i + ROWS_PER_TASK],
            )
    spark.conf.set("spark.cartcast.taskRows", ROWS_PER_TASK)
    yield Tables(spark, str(tmp_path))
    spark.conf.unset("spark.cartcast.taskRows")


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_snapshot_scan_is_partitioned_by_row_count(spark, tables):
    assert max_partition_rows(tables.prediction_snapshots) <= 3 * ROWS_PER_TASK
    assert_same_rows(tables.prediction_snapshots, SNAPSHOT_ROWS)
    diff_df = snapshots.snapshot_diff(spark, tables.folder)
    assert_same_rows(diff_df, [(RUNS[1], RUNS[0], len(PAIRS), 0, 0, 0, True)])


def test_scan_sizing_preserves_session_and_predicate_pushdown(spark, tables, capsys):
    original_conf = spark.conf.getAll
    active_session = SparkSession.getActiveSession()
    df = tables.prediction_snapshots
    df.filter("line_no = 7").explain("formatted")
    assert "EqualTo(line_no,7)" in capsys.readouterr().out
    assert (
        df.sparkSession is spark and SparkSession.getActiveSession() is active_session
    )
    assert spark.conf.getAll == original_conf


def test_scan_sizing_supports_session_with_cluster_configs(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.cartcast.taskRows", ROWS_PER_TASK)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.executor.memory", "3g")
    session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    assert (
        max_partition_rows(Tables(session, tables.folder).prediction_snapshots)
        <= 3 * ROWS_PER_TASK
    )


def test_archive_scan_is_partitioned_by_row_count(tables, output):
    archive = SnapshotArchive(output)
    archive.publish(tables.prediction_snapshots)
    assert max_partition_rows(archive.read()) <= 3 * ROWS_PER_TASK
    assert_same_rows(archive.read(), SNAPSHOT_ROWS)
    assert_same_rows(archive.read(RUNS[0]), SNAPSHOT_ROWS[: len(PAIRS)])


def test_serving_table_scan_is_partitioned_by_row_count(tables, output):
    serving = ServingTable(output)
    serving.start_from(tables)
    latest_df = tables.prediction_snapshots.filter(F.col("snapshot_file") == RUNS[1])
    repartitioned_df = latest_df.repartitionByRange(
        len(PAIRS) // ROWS_PER_TASK, "line_no"
    )
    assert serving.replace(repartitioned_df) == ReplaceResult(
        len(PAIRS), rows_deleted=1
    )
    serving_df = serving.read()
    assert max_partition_rows(serving_df) <= 3 * ROWS_PER_TASK
    assert_same_rows(serving_df.select("user_id", "product_id"), PAIRS)


def test_serving_predictions_scan_is_partitioned_by_row_count(spark, tables):
    assert max_partition_rows(tables.serving_predictions) <= 3 * ROWS_PER_TASK
    expected = [(*STALE_KEY, "delete", 0.5, None), (*PAIRS[0], "insert", None, 0.5)]
    expected += [(*pair, "unchanged", 0.5, 0.5) for pair in PAIRS[1:]]
    assert_same_rows(snapshots.serving_change_set(spark, tables.folder), expected)
