"""Helpers for writing streams to tables with exactly-once semantics.

Spark replays an unfinished micro-batch with the same batch ID. Tables store each batch under
its ID and skip batches already committed, so a restart neither loses nor duplicates rows.

Batch IDs are only valid for the checkpoint that issued them, so all of a stream's state is
stored inside its output table's directory to keep the two together.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartcast.session import SHUFFLE_PARTITIONS, get_parallelism
from cartcast.sources.scratch import cached
from cartcast.sources.sinks import KeyedTable
from cartcast.sources.storage import Location

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    Without an `interval`, such as '1 minute', the stream processes all available input and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def get_state_dir(table_dir: Location) -> Location:
    return table_dir / "_state"


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for settings the session leaves unset.

    A stream's state layout is fixed when it first starts. Late rows are always included, so
    state never expires and is stored on disk in RocksDB instead of on the heap.
    """
    defaults = {SHUFFLE_PARTITIONS: get_parallelism(spark), **_ROCKSDB_STATE_SETTINGS}
    with _STREAM_START_LOCK:
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if not spark.conf.get(name, None)
        }
        for name, value in missing_settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)


def _force_state_commit(batch_df: DataFrame) -> None:
    """Evaluate the batch with a no-op write so that Spark commits its state.

    Spark only saves state for computed batches, so this is needed even if the sink has the batch.
    """
    batch_df.write.format("noop").mode("append").save()


def run_stream(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    table_dir: Location,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call `on_batch` with each micro-batch and its ID, checkpointing under `table_dir`."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _apply_state_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option(
                "checkpointLocation", (get_state_dir(table_dir) / "checkpoint").path
            )
            .trigger(**trigger_options)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    stream_df: DataFrame,
    id_column: str,
    on_batch: Callable[[DataFrame, int], None],
    table_dir: Location,
    trigger_config: TriggerConfig,
) -> None:
    """Like `run_stream`, but deduplicate on `id_column` within and across micro-batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _force_state_commit(batch_df)
            on_batch(batch_df, batch_id)

    run_stream(
        stream_df.dropDuplicates([id_column]), process_batch, table_dir, trigger_config
    )


def upsert_aggregates(
    aggregated_df: DataFrame, table: KeyedTable, trigger_config: TriggerConfig
) -> DataFrame:
    """Upsert the groups of a streaming aggregation into `table` whenever they change."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version:
            table.upsert(batch_df, batch_id)
        else:
            _force_state_commit(batch_df)

    run_stream(aggregated_df, upsert_batch, table.folder, trigger_config, "update")
    return table.read()
