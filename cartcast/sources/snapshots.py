"""Storage for prediction snapshots. A published run is never overwritten."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InvalidDataError
from cartcast.functions.snapshot_names import (
    RUN_HASH,
    HAS_VALID_SNAPSHOT_NAME,
    is_valid_snapshot_name,
    validate_snapshot_name,
)
from cartcast.functions.sql import columns
from cartcast.operators.skew import task_count
from cartcast.schemas import PREDICTION_SNAPSHOTS, PREDICTIONS, Schema, to_ddl
from cartcast.sources.csv_files import FINISHED_MARK, read_header, read_csv, write_csv
from cartcast.sources.formats import from_records, require_exists
from cartcast.sources.scratch import materialize_as_parquet
from cartcast.sources.splits import read_with_sized_splits
from cartcast.sources.storage import Location

LOADED_RUNS: Schema = {
    "snapshot_file": "string",
    "run_hash": "string",
    "row_no": "bigint",
    **PREDICTIONS,
}


def write_snapshot(predictions: DataFrame, target: Location) -> None:
    """Write a run as a folder of CSV part files, globally sorted by descending user and product ID.

    The input must be range-partitioned by descending user ID, as a `FeatureGrid` is.
    """
    sort_cols = [F.desc("user_id"), F.desc("product_id")]
    write_csv(predictions.select(*PREDICTIONS).sortWithinPartitions(*sort_cols), target)


def read_snapshot(*runs: Location) -> DataFrame:
    """Read predictions from CSV snapshots that share the same header."""
    return read_csv(runs, PREDICTIONS, optional=["is_cold_start"])


def list_published_runs(folder: Location) -> list[Location]:
    """List runs with valid snapshot names, skipping empty files and folders without `_SUCCESS`."""

    def is_complete(run: Location) -> bool:
        return run.size() > 0 if run.is_file() else (run / FINISHED_MARK).exists()

    require_exists(folder)
    runs = folder.children("predictions_*.csv")
    return [
        run for run in runs if is_valid_snapshot_name(run.name) and is_complete(run)
    ]


def load_snapshot_folder(folder: Location) -> DataFrame:
    """Load the runs from `list_published_runs` using `load_runs`, including invalid rows."""
    runs = list_published_runs(folder)
    return load_runs(runs) if runs else from_records(folder.spark, [], LOADED_RUNS)


def load_runs(runs: Sequence[Location]) -> DataFrame:
    """Load CSV snapshots into one DataFrame with the `LOADED_RUNS` schema, parsing them once.

    `row_no` starts at 1 and continues across each run's part files in order. Rows are numbered by
    the task that reads their file, then offset by cumulative row counts, so no run needs sorting.
    """
    runs_by_header = defaultdict(list)
    for run in runs:
        validate_snapshot_name(run.name)
        runs_by_header[run.is_file(), read_header(run)].append(run)
    scans = (
        read_snapshot(*run_group).selectExpr(
            f"struct(_metadata.file_path AS path, {is_file} AS is_whole_run) AS file",
            "monotonically_increasing_id() AS place",
            "*",
        )
        for (is_file, _), run_group in runs_by_header.items()
    )
    df = materialize_as_parquet(reduce(DataFrame.union, scans), "snapshots")

    run_name = "split_part(file.path, '/', if(file.is_whole_run, -1, -2))"
    part_no = "try_cast(regexp_extract(split_part(file.path, '/', -1), '[0-9]+', 0) AS bigint)"
    window_spec = (
        f"PARTITION BY snapshot_file ORDER BY {part_no}, length(file.path), file.path"
    )
    offsets_df = (
        df.groupBy("file")
        .agg(*columns(first_place="min(place)", size="count(*)"))
        .selectExpr("*", f"{run_name} AS snapshot_file")
        .selectExpr(
            "file",
            "snapshot_file",
            f"{RUN_HASH} AS run_hash",
            f"sum(size) OVER ({window_spec}) - size - first_place + 1 AS shift",
        )
    )
    joined_df = df.join(materialize_as_parquet(offsets_df, "snapshot-parts"), "file")
    return joined_df.withColumn("row_no", F.expr("place + shift")).select(*LOADED_RUNS)


class SnapshotArchive:
    """A Parquet table with one partition per scoring run."""

    _PREFIX = "snapshot_file="

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def runs(self) -> list[str]:
        return [
            entry.name.removeprefix(self._PREFIX) for entry in self.folder.children()
        ]

    def publish(self, snapshots: DataFrame) -> None:
        """Archive all rows of the runs that have a valid name and are not archived yet.

        One Spark job stages all runs, then each is renamed into place. Each write task sorts its
        rows by run, so large inputs are first range-partitioned evenly by run and line number.
        """
        archived = [{"snapshot_file": name} for name in self.runs()]
        archived = from_records(
            self.folder.spark, archived, {"snapshot_file": "string"}
        )
        new_df = snapshots.join(archived, "snapshot_file", "left_anti").filter(
            HAS_VALID_SNAPSHOT_NAME
        )
        if (num_tasks := task_count(self.folder.spark, new_df.count())) > 1:
            new_df = new_df.repartitionByRange(num_tasks, "snapshot_file", "line_no")
        staging = self.folder.staging_area()
        new_df.write.partitionBy("snapshot_file").parquet(staging.path)
        for run in staging.children():
            run.move_to(self.folder / run.name)

    def read(self, name: str | None = None) -> DataFrame:
        """Read all runs, or scan only the named run's partition."""
        source = (
            self.folder / f"{self._PREFIX}{validate_snapshot_name(name)}"
            if name
            else self.folder
        )
        if not source.children(last=1):
            if name:
                raise InvalidDataError(f"{name} is not in the archive {self.folder}")
            return from_records(self.folder.spark, [], PREDICTION_SNAPSHOTS)

        def scan(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(to_ddl(PREDICTION_SNAPSHOTS))
            df = reader.option("basePath", self.folder.path).parquet(source.path)
            return df.selectExpr(*PREDICTION_SNAPSHOTS)

        return read_with_sized_splits([source], scan)
