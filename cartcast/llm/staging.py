"""Helpers for staging intermediate tables and for joins that handle hot keys and long texts."""

from collections.abc import Callable, Collection, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import Batches, align_batches_to_groups
from cartcast.operators.skew import Salting
from cartcast.session import get_parallelism
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.storage import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"

_STAGING_LOCATIONS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def materialize(
    rows: DataFrame, name: str, replacing: Sequence[DataFrame] = ()
) -> DataFrame:
    """Write `rows` to a staging table in the shared checkpoint directory and read it back.

    This truncates the lineage, so losing an executor does not recompute upstream stages. Upstream
    shuffle files and the staging tables in `replacing` are deleted right after the write. The new
    table is deleted when the application exits.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(location.path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    location.delete_on_exit()
    for obsolete_df in replacing:
        _STAGING_LOCATIONS.pop(obsolete_df).delete()
    staged_df = spark.read.schema(rows.schema).parquet(location.path)
    _STAGING_LOCATIONS[staged_df] = location
    return staged_df


def join_large_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, salting the hot keys in `fact_df`.

    The lookup grows with the corpus, so it is never broadcast and the plan is stable at any scale.
    """
    return Salting(fact_df, [join_key]).join(
        fact_df, lookup_df.hint("merge"), salt_columns, how
    )


def join_summary_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `join_large_lookup`, but for a staging table with one row per source, label or host.

    Such tables are often small. Spark knows the actual size and broadcasts the table only if it is
    below the broadcast threshold.
    """
    return Salting(fact_df, [join_key]).join(fact_df, lookup_df, salt_columns, how)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer column `key`.

    The caller must bound the group size. Unlike a grouped map, this puts many small groups in one
    batch.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, key):
            yield from func(batch)

    partitioned_df = rows.repartition(get_parallelism(rows.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )


def row_key(row_id: Column | str, content: str) -> Column:
    """Build a non-null join key shared only by rows with the same id and content."""
    return F.struct(
        F.xxhash64(row_id).alias("id"), F.xxhash64(content).alias("content")
    )


class PassthroughColumns:
    """Temporary aliases for input columns, to avoid collisions with an operator's own columns."""

    def __init__(self, rows: DataFrame, without: Collection[str] = ()) -> None:
        self._originals = [name for name in rows.columns if name.lower() not in without]
        self.names = [f"carried_{i}" for i in range(len(self._originals))]

    def __getitem__(self, original: str) -> str:
        return self.names[[name.lower() for name in self._originals].index(original)]

    def renamed(self) -> list[Column]:
        quoted = (F.col(f"`{name.replace('`', '``')}`") for name in self._originals)
        return [column.alias(name) for column, name in zip(quoted, self.names)]

    def restored(self) -> list[Column]:
        return [
            F.col(name).alias(original)
            for name, original in zip(self.names, self._originals)
        ]


def compress_texts(column: str) -> Column:
    """Compress texts with zstd before a shuffle, whose codec only shrinks prose by a third."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return _map_non_null(zstandard.ZstdCompressor(level=1).compress, texts)

    return compress(F.col(column).cast("binary"))


def decompress_texts(values: pa.Array) -> pa.Array:
    """Decompress the output of `compress_texts` to the original bytes."""
    return _map_non_null(zstandard.ZstdDecompressor().decompress, values)


def _map_non_null(func: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(
        [func(v.as_py()) if v.is_valid else None for v in values], pa.binary()
    )
