"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

No result exists only on an executor's own disk or memory, so losing executors loses nothing.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from cartcast.errors import CartcastError
from cartcast.functions.sql import columns
from cartcast.session import is_local
from cartcast.sources.storage import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CHECKPOINT_DIR_LOCK = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a per-application folder in the warehouse."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = (
            spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            or checkpoint_dir
            or _create_warehouse_scratch_dir(spark)
        )
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def _create_warehouse_scratch_dir(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not is_local(spark):
        raise CartcastError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = Location(spark, warehouse) / f"cartcast-scratch-{uuid.uuid4().hex}"
    folder.make_folder()
    folder.delete_on_exit()
    return folder.path


def new_scratch_path(spark: SparkSession, label: str) -> Location:
    """Return a unique path in the shared scratch folder."""
    return (
        Location(spark, _get_scratch_root(spark))
        / f"cartcast-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that several steps can reuse the result."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *columns(**metrics))), observation.get


def materialize_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table that is deleted on application exit.

    Has more overhead than `materialize`, but provides compression, column pruning, and accurate
    size statistics for the planner's choice of join strategy.
    """
    folder = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(folder.path)
    folder.delete_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
