"""Plans to archive, validate and compare snapshots, and load them into the serving table."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.errors import InvalidDataError
from cartcast.jobs.serving_table import (
    ServingTable,
    get_latest_predictions,
    serve_latest_snapshot,
)
from cartcast.operators import serving_changes, snapshots
from cartcast.operators.catalog import Catalog
from cartcast.operators.evaluation import score_audit
from cartcast.sources.registry import served_model
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.snapshots import SnapshotArchive
from cartcast.sources.tables import Tables


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive runs with valid file names and list all input files with any archived run summary."""
    snapshot_rows = Tables(spark, data_dir).prediction_snapshots
    archive = SnapshotArchive(new_scratch_path(spark, "archive"))
    archive.publish(snapshot_rows)
    summaries = snapshots.run_summaries(archive.read())
    return snapshots.parse_run_names(snapshot_rows).join(
        summaries, "snapshot_file", "left"
    )


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows failing each validation rule per snapshot. Raise if the input is empty."""
    snapshot_rows = Tables(spark, data_dir).prediction_snapshots
    if snapshot_rows.isEmpty():
        raise InvalidDataError("there are no snapshot rows to validate")
    return snapshots.validation_counts(snapshot_rows)


def snapshot_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's user, product and row counts against a full run as of its timestamp."""
    tables = Tables(spark, data_dir)
    catalog = Catalog(tables.products)
    return snapshots.coverage(tables.prediction_snapshots, tables.shop_events, catalog)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one and count the differences."""
    return snapshots.diff_with_previous(Tables(spark, data_dir).prediction_snapshots)


def snapshot_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the baseline model reproduces each snapshot's scores from stored features."""
    tables = Tables(spark, data_dir)
    return score_audit(tables.prediction_snapshots, served_model(tables.model_versions))


def serving_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inserts, updates and deletes needed to serve the latest snapshot (dry run)."""
    tables = Tables(spark, data_dir)
    latest_rows = get_latest_predictions(
        tables.prediction_snapshots, tables.serving_predictions.count()
    )
    return serving_changes.change_set(tables.serving_predictions, latest_rows)


def stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys to delete from an external key-value store to serve the latest snapshot."""
    tables = Tables(spark, data_dir)
    latest_rows = snapshots.accepted_rows(
        snapshots.latest_run(tables.prediction_snapshots)
    )
    return serving_changes.stale_keys(tables.serving_predictions, latest_rows)


def replace_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the serving table with the latest snapshot and return the result."""
    output_path = new_scratch_path(spark, "replace")
    serve_latest_snapshot(Tables(spark, data_dir), output_path)
    return ServingTable(output_path).read()
