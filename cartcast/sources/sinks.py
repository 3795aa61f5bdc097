"""Crash-safe output tables backed by plain folders.

Every write commits one new folder with an atomic rename. Existing data is never modified or
deleted, so readers never see a partial write.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InvalidDataError
from cartcast.operators.skew import prefilter_by_keys
from cartcast.schemas import Schema, to_ddl
from cartcast.session import get_parallelism
from cartcast.sources.formats import from_records
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.splits import read_with_sized_splits
from cartcast.sources.storage import Location

Verifier = Callable[[DataFrame], None]

# Number of hash slots for keys. Each write maps the slots onto one bucket per task.
_MAX_BUCKETS = 1024


class AppendTable:
    """Append-only table with one partition per named batch. Appends are idempotent per batch."""

    def __init__(
        self, folder: Location, schema: Schema, file_format: str = "parquet"
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._format = file_format

    def append(self, df: DataFrame, batch: str) -> None:
        target = self._partition(batch)
        if not target.exists():
            with target.publishing() as staging:
                writer = df.selectExpr(*self.schema).write.format(self._format)
                writer.option("ignoreNullFields", "false").save(staging.path)

    def append_unseen(self, df: DataFrame, keys: Sequence[str], batch: str) -> None:
        """Append the rows whose key is not already in the table.

        Only existing rows within the incoming range of the first key are read, which skips most
        of the history when that key increases over time.
        """
        if self.folder.children(last=1):
            min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing_df = self.read().filter(F.col(keys[0]).between(min_key, max_key))
            df = df.join(existing_df, list(keys), "left_anti")
        self.append(df, batch)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        if not self.folder.children(last=1):
            return from_records(self.folder.spark, [], self.schema)
        source = self._partition(batch) if batch else self.folder
        df = self.folder.spark.read.load(source.path, self._format, to_ddl(self.schema))
        return df.selectExpr(*self.schema)

    def _partition(self, batch: str) -> Location:
        return self.folder / f"batch={batch}"


class KeyedTable:
    """Merge-on-read table of the current rows per non-null key, for one writer and many readers.

    Each commit is a versioned folder with either the whole table (`full`) or the rows of changed
    keys (`changes`), so upsert cost scales with the changes rather than the table size. Reads take
    each key from the latest commit that contains it. Periodically, an upsert first compacts the
    changes into one folder (`merged`), or rewrites the table once they reach half its size.

    With `bucket_by`, every commit is hash-partitioned by that key, so key lookups scan only the
    matching partitions.

    The `verify` callback receives the staged rows before they are committed, and can abort the
    write by raising.
    """

    MAX_CHANGE_FOLDERS = 16

    def __init__(
        self,
        folder: Location,
        schema: Schema,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._slot = bucket_by and f"pmod(xxhash64({bucket_by}), {_MAX_BUCKETS})"

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been written."""
        commits = self._writes("{full,merged,changes}", last=1)
        return int(commits[-1].name.partition("-")[0]) if commits else -1

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by `only`, a DataFrame of key columns."""
        commits = self._live_writes()
        if not commits:
            return from_records(self.folder.spark, [], self.schema)
        slots = None
        if only is not None and self._slot:
            slots = only.selectExpr(f"collect_set({self._slot})").first()[0]

        def read_matching(folders: Sequence[Location]) -> DataFrame:
            df = self._read(folders, slots)
            if only is None:
                return df
            df = prefilter_by_keys(df, only, *only.columns)
            return df.join(only.distinct(), only.columns, "left_semi")

        df = read_matching(commits[:1])
        if commits[1:]:
            changes_df = read_matching(commits[1:])
            # The base table is not shuffled as long as the changes are small enough to broadcast.
            df = df.join(changes_df, self.keys, "left_anti").unionByName(
                self._newest(changes_df)
            )
        return df.selectExpr(*self.schema)

    def replace(self, df: DataFrame, verify: Verifier | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._write(df, self.version + 1, "full", verify)

    def upsert(
        self, df: DataFrame, version: int | None = None, verify: Verifier | None = None
    ) -> None:
        """Replace all rows for the keys in `df`. An already committed `version` is skipped."""
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        commits = self._live_writes()
        if len(commits) > self.MAX_CHANGE_FOLDERS:
            if 2 * sum(folder.size() for folder in commits[1:]) >= commits[0].size():
                self._write(self.read(), current_version, "full")
            else:
                self._write(
                    self._newest(self._read(commits[1:])), current_version, "merged"
                )
        self._write(df, version, "changes" if commits else "full", verify)

    def _writes(self, type_glob: str, last: int) -> list[Location]:
        return self.folder.children(f"[0-9]*-{type_glob}", last)

    def _live_writes(self) -> list[Location]:
        """Return the latest full commit and any later commits not superseded by compaction."""
        commits = self._writes("full", last=1)
        for folder in self._writes("{merged,changes}", last=self.MAX_CHANGE_FOLDERS):
            if not commits:
                raise InvalidDataError(f"{self.folder} has lost its last full write")
            if folder.name > commits[0].name:
                commits = [
                    *commits[: 1 if folder.name.endswith("merged") else None],
                    folder,
                ]
        return commits

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_expr = (
            f"max(folder) OVER (PARTITION BY {', '.join(self.keys)}) AS newest"
        )
        return (
            changes_df.selectExpr("*", latest_expr)
            .filter("folder = newest")
            .drop("newest")
        )

    def _read(
        self, folders: Sequence[Location], slots: Sequence[int] | None = None
    ) -> DataFrame:
        """Read rows with their commit name as `folder`, pruning buckets by `slots` if given."""
        if self._slot:
            buckets = (bucket for folder in folders for bucket in folder.children())
            folders = [
                bucket
                for bucket in buckets
                if slots is None or _bucket_contains_any(bucket, slots)
            ]
        if not folders:
            return from_records(
                self.folder.spark, [], {**self.schema, "folder": "string"}
            )
        folder_expr = f"split_part(_metadata.file_path, '/', {-3 if self._slot else -2}) AS folder"

        def scan(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(to_ddl(self.schema))
            return reader.parquet(*(folder.path for folder in folders)).selectExpr(
                "*", folder_expr
            )

        # Bucketed tables serve small lookups every micro-batch, so split sizing isn't worth a count.
        return (
            scan(self.folder.spark)
            if self._slot
            else read_with_sized_splits(folders, scan)
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        commit_type: str,
        verify: Verifier | None = None,
    ) -> None:
        df = df.selectExpr(*self.schema)
        partition_cols = []
        if self._slot:
            num_buckets = min(get_parallelism(df.sparkSession), _MAX_BUCKETS)
            bucket_expr = (
                f"concat({self._slot} % {num_buckets}, '-of-{num_buckets}') AS bucket"
            )
            df = df.selectExpr("*", bucket_expr).hint("rebalance", "bucket")
            partition_cols = ["bucket"]
        with (self.folder / f"{version:012d}-{commit_type}").publishing() as staging:
            df.write.partitionBy(*partition_cols).parquet(staging.path)
            if verify:
                verify(self._read([staging]).drop("folder"))


def _bucket_contains_any(bucket: Location, slots: Sequence[int]) -> bool:
    bucket_id, num_buckets = map(int, bucket.name.removeprefix("bucket=").split("-of-"))
    return any(slot % num_buckets == bucket_id for slot in slots)


def build_lookup_table(df: DataFrame, keys: Sequence[str], label: str) -> KeyedTable:
    """Write `df` to a temporary table bucketed by the first key, for micro-batch lookups."""
    table = KeyedTable(
        new_scratch_path(df.sparkSession, label), dict(df.dtypes), keys, keys[0]
    )
    table.replace(df)
    table.folder.delete_on_exit()
    return table
