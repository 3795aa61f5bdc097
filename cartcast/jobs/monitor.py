"""Monitor snapshots for precision/recall degradation and feature drift; write reports and alerts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.concurrency import run_concurrently
from cartcast.errors import InvalidDataError
from cartcast.functions.rules import HAS_IDS
from cartcast.functions.snapshot_names import (
    RUN_DIGITS,
    HAS_VALID_SNAPSHOT_NAME,
    new_run_id,
    validate_snapshot_name,
    parse_run_start_time,
    format_timestamp,
)
from cartcast.jobs.quarantine import Quarantine
from cartcast.operators.catalog import Catalog
from cartcast.operators.drift import FeatureDrift
from cartcast.operators.evaluation import snapshot_confusion_counts
from cartcast.operators.events import aggregate_pairs
from cartcast.operators.features import training_rows
from cartcast.operators.monitoring import alerts, judge_snapshots
from cartcast.operators.skew import prefilter_by_keys
from cartcast.operators.snapshots import accepted_rows, rejected_rows
from cartcast.schemas import PAIR_KEY
from cartcast.sources.scratch import materialize
from cartcast.sources.sinks import AppendTable
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables


def evaluate_snapshots(
    tables: Tables,
    snapshots: DataFrame,
    pairs: DataFrame | None = None,
    features: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Evaluate the validly named `snapshots` against the events and catalog in `tables`."""
    pairs = materialize(aggregate_pairs(tables.shop_events)) if pairs is None else pairs
    observed, snapshots = pairs.filter(HAS_IDS), snapshots.filter(
        HAS_VALID_SNAPSHOT_NAME
    )
    training = training_rows(
        observed if features is None else features, Catalog(tables.products)
    )
    drift_report, confusion_counts = run_concurrently(
        tables.spark,
        lambda: materialize(FeatureDrift(training, snapshots).report()),
        lambda: materialize(
            snapshot_confusion_counts(
                prefilter_by_keys(snapshots, observed, *PAIR_KEY), observed, row_count
            )
        ),
    )
    return judge_snapshots(drift_report, confusion_counts)


def monitor_snapshots(
    tables: Tables,
    output: Location,
    snapshot_file: str | None = None,
    strict: bool = False,
    run_id: str | None = None,
    monitored_at: datetime | None = None,
    pairs: DataFrame | None = None,
    features: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Evaluate the given snapshot, or all validly named ones, and return one result for each.

    Writes reports to `reports/` and alerts to `alerts/`, and quarantines invalid rows. Does not
    send notifications or trigger training. Rerunning with the same `run_id` writes only the
    missing outputs. `monitored_at` defaults to the timestamp in the run ID. If provided, the
    snapshots' `row_count` is used to size partitions and avoids an extra scan.
    """
    run_id = run_id or new_run_id(monitored_at)
    monitored_at = monitored_at or parse_run_start_time(run_id)
    snapshots = tables.prediction_snapshots
    if snapshot_file is not None:
        snapshots = snapshots.filter(
            F.col("snapshot_file") == validate_snapshot_name(snapshot_file)
        )
        if accepted_rows(snapshots).isEmpty():
            raise InvalidDataError(f"the snapshot {snapshot_file} has no valid rows")

    invalid = rejected_rows(snapshots).filter(HAS_VALID_SNAPSHOT_NAME)
    _, evaluations = run_concurrently(
        tables.spark,
        lambda: Quarantine(output, run_id, strict).set_aside(
            "invalid_predictions", invalid
        ),
        lambda: materialize(
            evaluate_snapshots(tables, snapshots, pairs, features, row_count)
        ),
    )
    run_concurrently(
        tables.spark,
        lambda: _write_reports(evaluations, output / "reports", monitored_at),
        lambda: record_alerts(evaluations, output, run_id),
    )
    return evaluations


def record_alerts(evaluations: DataFrame, output: Location, run_id: str) -> DataFrame:
    """Append the alerts triggered by `evaluations` to `alerts/` and return them."""
    triggered_alerts = alerts(evaluations)
    table = AppendTable(output / "alerts", dict(triggered_alerts.dtypes))
    table.append(triggered_alerts, run_id)
    return table.read(run_id)


def read_reports(output: Location) -> DataFrame:
    """Read all reports in `reports/`."""
    report_paths = [report.path for report in (output / "reports").children()]
    if not report_paths:
        raise InvalidDataError(f"{output} holds no reports")
    return output.spark.read.parquet(*report_paths)


def _write_reports(
    evaluations: DataFrame, reports_dir: Location, monitored_at: datetime
) -> None:
    """Write `model_performance_<hash>_<run time>_<monitoring time>.parquet` per snapshot."""
    timestamp = format_timestamp(monitored_at)
    name_expr = (
        f"concat_ws('_', 'model_performance', run_hash, {RUN_DIGITS}, '{timestamp}')"
    )
    reports = evaluations.selectExpr(
        "* EXCEPT (feature_drift)",
        f"timestamp('{monitored_at.astimezone(UTC).isoformat()}') AS monitored_at",
        "to_json(feature_drift) AS feature_drift_details",
        f"{name_expr} AS report",
    )
    staging = reports_dir.staging_area()
    reports.write.partitionBy("report").parquet(staging.path)
    for report in staging.children():
        target = reports_dir / f"{report.name.removeprefix('report=')}.parquet"
        if not target.exists():
            report.move_to(target)
