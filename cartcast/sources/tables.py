"""Batch and streaming readers for the input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartcast.errors import CartcastError
from cartcast.model import ModelVersion
from cartcast.schemas import (
    INPUT_TABLES,
    PAIR_KEY,
    SERVING_PREDICTIONS,
    SHOP_EVENTS,
    to_ddl,
    require_columns,
)
from cartcast.sources.csv_files import read_csv, read_csv_lines
from cartcast.sources.formats import read_parquet, require_exists
from cartcast.sources.registry import ModelRegistry, served_model
from cartcast.sources.sinks import KeyedTable
from cartcast.sources.snapshots import load_runs, list_published_runs
from cartcast.sources.splits import read_with_sized_splits
from cartcast.sources.storage import Location


def _is_csv(source: Location) -> bool:
    return source.name.endswith(".csv")


class Tables:
    """Reads each input table from `<folder>/<name>.parquet` or a per-table path override.

    A path may be a file or a directory. Paths ending in `.csv` are read as CSV with a
    header. Every read uses the declared schema and fails if a column is missing.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **paths: str
    ) -> None:
        unknown_tables = sorted(set(paths) - set(INPUT_TABLES))
        if unknown_tables:
            raise CartcastError(f"no such input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._paths = paths
        self._parsed_events: dict[str, tuple[DataFrame, DataFrame]] = {}

    def with_paths(self, **paths: str) -> "Tables":
        """Return a copy with the given table paths overridden."""
        tables = Tables(self.spark, self.folder, **{**self._paths, **paths})
        tables._parsed_events = self._parsed_events
        return tables

    def only(self, *names: str) -> "Tables":
        """Return a copy restricted to the named tables."""
        return Tables(self.spark, **{name: self.location(name).path for name in names})

    def has(self, name: str) -> bool:
        """Return whether the table has an explicit path or exists in the input folder."""
        return name in self._paths or (
            self.folder is not None and self.location(name).exists()
        )

    def location(self, name: str) -> Location:
        if name in self._paths:
            return Location(self.spark, self._paths[name])
        if self.folder is None:
            raise CartcastError(f"no location was given for the table {name}")
        return Location(self.spark, self.folder) / f"{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        source = self.location(name)
        schema = INPUT_TABLES[name]
        return (
            read_csv([source], schema)
            if _is_csv(source)
            else read_parquet(source, schema)
        )

    def _read_predictions(self, name: str) -> DataFrame:
        source = self.location(name)
        schema = INPUT_TABLES[name]
        if _is_csv(source):
            return self._read(name)
        return read_with_sized_splits(
            [source], lambda spark: read_parquet(Location(spark, source.path), schema)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        source = self.location(name)
        schema = INPUT_TABLES[name]
        require_exists(source)
        if source.is_file() or source.children(last=1):
            require_columns(source.parquet_columns(), schema, source.path)
        if source.is_file():
            # The file source needs a directory or glob, so use a glob matching only this file.
            source = source.parent / f"{{{source.name}}}"
        reader = self.spark.readStream.schema(to_ddl(schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(source.path).selectExpr(*schema)

    def _event_export(self) -> tuple[DataFrame, DataFrame]:
        """Parse the CSV event export into (events, malformed lines).

        Exports can be huge, so the read must be splittable. `event_time` is optional.
        """
        source = self.location("shop_events")
        if source.path not in self._parsed_events:
            self._parsed_events[source.path] = read_csv_lines(
                source, SHOP_EVENTS, ["event_time"]
            )
        return self._parsed_events[source.path]

    @cached_property
    def shop_events(self) -> DataFrame:
        is_csv_export = _is_csv(self.location("shop_events"))
        return self._event_export()[0] if is_csv_export else self._read("shop_events")

    @property
    def malformed_event_lines(self) -> DataFrame | None:
        """Return the malformed CSV lines excluded from `shop_events`, or None for Parquet."""
        return (
            self._event_export()[1] if _is_csv(self.location("shop_events")) else None
        )

    @cached_property
    def event_file_lines(self) -> DataFrame:
        return self._read("event_file_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def model_versions(self) -> DataFrame:
        """Read model versions from the training job's model registry or a plain table."""
        registry = ModelRegistry(self.location("model_versions"))
        return (
            registry.as_table() if registry.versions() else self._read("model_versions")
        )

    def served_model(self, version: int | None = None) -> ModelVersion:
        """Return the given model version, defaulting to the last promoted, then the baseline."""
        if version is None:
            version = ModelRegistry(self.location("model_versions")).served_version()
        return served_model(self.model_versions, version)

    @cached_property
    def prediction_snapshots(self) -> DataFrame:
        """Read snapshots from one CSV file, a directory of scoring runs or a plain table."""
        source = self.location("prediction_snapshots")
        if runs := [source] if _is_csv(source) else list_published_runs(source):
            return (
                load_runs(runs).drop("run_hash").withColumnRenamed("row_no", "line_no")
            )
        return self._read_predictions("prediction_snapshots")

    @cached_property
    def serving_predictions(self) -> DataFrame:
        """Read predictions from the scoring job's keyed serving table or a plain table."""
        table = KeyedTable(
            self.location("serving_predictions"), SERVING_PREDICTIONS, PAIR_KEY
        )
        return (
            table.read()
            if table.version >= 0
            else self._read_predictions("serving_predictions")
        )

    @cached_property
    def api_requests(self) -> DataFrame:
        return self._read("api_requests")

    @cached_property
    def filter_requests(self) -> DataFrame:
        return self._read("filter_requests")

    @cached_property
    def request_log(self) -> DataFrame:
        return self._read("request_log")

    @cached_property
    def api_log_lines(self) -> DataFrame:
        return self._read("api_log_lines")

    @cached_property
    def metric_scrapes(self) -> DataFrame:
        return self._read("metric_scrapes")

    @cached_property
    def load_test_results(self) -> DataFrame:
        return self._read("load_test_results")
