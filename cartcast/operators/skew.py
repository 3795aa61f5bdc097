"""Data skew handling for hot keys, such as a shared guest account or an always-on replica.

Operators first estimate group sizes. If every group fits in one task they use a single shuffle;
otherwise they split the groups. The estimate only selects the plan: both return the same rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.sql import columns, number
from cartcast.session import get_parallelism
from cartcast.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.cartcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.cartcast.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Expected number of sampled rows for a group at the size limit. This keeps the standard error
# of its size estimate below 5%.
_SAMPLE_ROWS = 500

# Salt counts are stored per hash slot, which bounds the table size for any number of hot keys.
# A key that collides with a hot key is salted unnecessarily, which is harmless.
_SLOTS = 1 << 21

# Use several salts per task's worth of rows so that hash partitioning balances the tasks.
_SALTS_PER_TASK = 8

# Keys are broadcast as 8-byte hashes, so limiting the key count bounds the broadcast size.
_MAX_BROADCAST_KEYS = 1_000_000

# Up to this k, Spark pushes a `row_number()` filter down to each input partition.
_MAP_SIDE_TOP_K = 1000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def fits_one_task(rows: DataFrame, group_rows: int) -> bool:
    return group_rows <= max_group_rows(rows.sparkSession)


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count to sort or group `row_count` rows: either 1 or at least one per core."""
    min_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, deriving the number of partitions from `row_count`.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition
    count, so highly compressible rows can otherwise use gigabytes of memory per task.
    """
    num_partitions = task_count(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1
        else rows.repartition(*keys)
    )


def _hash(cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(cols) or 0})"


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the `key_hash` and estimated `size` of every group larger than `limit`."""
    fraction = min(1.0, _SAMPLE_ROWS / limit)
    return (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*columns(key_hash=_hash(keys)))
        .agg(*columns(size=f"ceil(count(*) / {number(fraction)})"))
        .filter(f"size > {limit}")
    )


def estimate_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the largest group's row count, or return the limit if no group exceeds it."""
    limit = max_group_rows(rows.sparkSession)
    largest = _find_hot_keys(rows, keys, limit).orderBy(F.desc("size")).first()
    return largest["size"] if largest else limit


def colocate(rows: DataFrame, keys: Sequence[str], group_rows: int) -> DataFrame:
    """Repartition by `keys` if a group of `group_rows` rows fits in one task.

    Downstream operations within those groups then reuse this shuffle. For larger groups the
    partitioning is unchanged, and each operation shuffles on its own finer-grained key.
    """
    return rows.repartition(*keys) if fits_one_task(rows, group_rows) else rows


def ensure_parallelism(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition batch input with fewer partitions than cores, to parallelise expensive parsing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores, *keys)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Prefilter `rows` at the scan to the keys in `keys_df`, if there are few enough to broadcast.

    Non-matching rows may remain, so this is only an optimisation ahead of an exact join.
    """
    hashes = keys_df.selectExpr(f"{_hash(keys)} AS wanted_hash")
    row_count, distinct_count = hashes.agg(
        F.count("*"), F.approx_count_distinct("wanted_hash", 0.1)
    ).first()
    if distinct_count > _MAX_BROADCAST_KEYS:
        return rows
    hashes = F.broadcast(
        hashes.distinct() if row_count > _MAX_BROADCAST_KEYS else hashes
    )
    return rows.join(hashes, F.expr(f"{_hash(keys)} = wanted_hash"), "left_semi")


class Salting:
    """Salts the hot keys in `rows` so that each group fits in one task. Falsy if no key is hot.

    The hot-key threshold is divided by `work_per_row` to account for rows that cost more to process.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], work_per_row: int = 1
    ) -> None:
        self._keys = list(keys)
        self._salts = None
        limit = math.ceil(max_group_rows(rows.sparkSession) / work_per_row)
        hot_keys = _find_hot_keys(rows, keys, limit)
        if not hot_keys.isEmpty():
            by_slot = hot_keys.groupBy(*columns(salt_slot=f"pmod(key_hash, {_SLOTS})"))
            salt_count_expr = f"ceil({_SALTS_PER_TASK} * max(size) / {limit})"
            self._salts = materialize(by_slot.agg(*columns(salts=salt_count_expr)))

    def __bool__(self) -> bool:
        return self._salts is not None

    def deal(self, rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add a zero-based `salt` column by hashing `salt_cols`, which should vary within a key."""
        if not self:
            return rows.selectExpr("*", "0L AS salt")
        return self._with_salts(
            rows, f"pmod({_hash(salt_cols)}, coalesce(salts, 1)) AS salt"
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
        row_count: int | None = None,
    ) -> DataFrame:
        """Join `facts` to `lookup`, salting hot keys to spread their rows across several tasks.

        Adaptive query execution cannot split a skewed partition when the other side comes directly
        from an aggregation, as lookups here do. Only the lookup rows of hot keys are replicated.
        `how` must be a join type that drops unmatched lookup rows. If given, `row_count` (the total
        for both sides) determines the number of partitions.
        """

        def join_on_keys(
            left: DataFrame, right: DataFrame, keys: list[str]
        ) -> DataFrame:
            if row_count is not None:
                left, right = (
                    repartition_by_row_count(side, keys, row_count)
                    for side in (left, right)
                )
            return left.join(right, keys, how)

        if not self:
            return join_on_keys(facts, lookup, self._keys)
        salt_count = f"least(coalesce(salts, 1), {_SALTS_PER_TASK * get_parallelism(facts.sparkSession)})"
        salted_facts = self._with_salts(
            facts, f"pmod({_hash(salt_cols)}, {salt_count}) AS salt"
        )
        replicated_lookup = self._with_salts(
            lookup, f"explode(sequence(0, {salt_count} - 1)) AS salt"
        )
        return join_on_keys(
            salted_facts, replicated_lookup, [*self._keys, "salt"]
        ).drop("salt")

    def per_key(
        self,
        rows: DataFrame,
        row_count: int,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `reduce_fn`, which must not combine different keys, in tasks sized for `row_count`.

        Its operations share one shuffle by key. Rows with hot keys are repartitioned by all columns
        instead, so that each task partially aggregates them before the final aggregation.
        """
        if not self:
            return reduce_fn(repartition_by_row_count(rows, self._keys, row_count))
        flagged = self._with_salts(rows, "salts IS NOT NULL AS is_hot")
        non_hot = repartition_by_row_count(
            flagged.filter("NOT is_hot").drop("is_hot"), self._keys, row_count
        )
        hot = repartition_by_row_count(
            flagged.filter("is_hot").drop("is_hot"), rows.columns, row_count
        )
        return reduce_fn(non_hot).union(reduce_fn(hot))

    def _with_salts(self, rows: DataFrame, column_expr: str) -> DataFrame:
        """Add `column_expr`, which can reference `salts`: the key's salt count, or null if not hot."""
        return (
            rows.selectExpr("*", f"pmod({_hash(self._keys)}, {_SLOTS}) AS salt_slot")
            .join(F.broadcast(self._salts), "salt_slot", "left")
            .selectExpr("* EXCEPT (salt_slot, salts)", column_expr)
        )


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    k: int,
    rank: str = "item_rank",
    group_rows: int | None = None,
) -> DataFrame:
    """Return the top `k` rows per group by the SQL `order_by`, numbered from 1 in column `rank`.

    For a small `k`, Spark limits each input partition to k rows per group before the shuffle.
    For a large `k`, big groups are repeatedly hashed into buckets that keep their top k rows,
    until the remainder fits in one task. Rows must then be distinct for the buckets to be balanced.
    """

    def rank_and_limit(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        )
        return candidates.selectExpr("*", f"{rank_expr} AS {rank}").filter(
            f"{rank} <= {k:d}"
        )

    if k > _MAP_SIDE_TOP_K:
        bucket_size = max(max_group_rows(rows.sparkSession) // 2, 4 * k)
        remaining = (
            estimate_max_group_size(rows, group_cols)
            if group_rows is None
            else group_rows
        )
        while remaining > 2 * bucket_size:
            buckets = math.ceil(remaining / bucket_size)
            rows = rank_and_limit(
                rows, [*group_cols, f"pmod({_hash(rows.columns)}, {buckets})"]
            ).drop(rank)
            remaining = buckets * k
    return rank_and_limit(rows, group_cols)
