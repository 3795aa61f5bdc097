"""Size Parquet input splits by row count, regardless of compression ratio.

Spark assigns up to 128 MB of files to a scan task. Predictions take a few bytes per row on disk but
over a hundred in memory when sorted, which happens in any shuffle with more than 200 partitions.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.skew import task_count
from cartcast.sources.storage import Location

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# A scan task holds each row at most once, so it can handle more rows than an aggregation task.
_SCAN_SHARES = 2


def read_with_sized_splits(
    sources: Sequence[Location], read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read `sources` with `read_fn`, choosing the number of splits from the row count.

    The split count is a session-level setting, so a large table is read in a separate session to
    avoid affecting the caller's settings or other tables.
    Spark never splits a row group or creates splits smaller than `openCostInBytes`.
    """
    spark = sources[0].spark
    df = read_fn(spark)
    default_splits = int(
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    # Estimate one row per byte so that small tables can skip the count.
    if (
        task_count(spark, sum(source.size() for source in sources) // _SCAN_SHARES)
        <= default_splits
    ):
        return df
    if (num_splits := task_count(spark, df.count() // _SCAN_SHARES)) <= default_splits:
        return df
    # A union uses the session of its left side, and the optimizer prunes the empty branch.
    return df.limit(0).union(
        read_fn(
            _new_session_with_settings(spark, {_MIN_PARTITIONS_KEY: str(num_splits)})
        )
    )


def _new_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | settings).items():
        if initial_conf.get(name) != value:
            # A builder can leave cluster-level settings in a session, where they have no effect.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session
