"""End-to-end pipeline: score and publish, monitor the new snapshot, and retrain if needed."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cache
from typing import Any

from cartcast.functions.rules import HAS_IDS
from cartcast.functions.snapshot_names import new_run_id
from cartcast.jobs.monitor import monitor_snapshots
from cartcast.jobs.predict import batch_predict
from cartcast.jobs.train import train_model
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import aggregate_pairs
from cartcast.operators.features import materialize_pair_features
from cartcast.schemas import Schema
from cartcast.sources.scratch import materialize
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables

CYCLE_SUMMARY_SCHEMA: Schema = {
    "prediction_rows": "bigint",
    "evaluated_rows": "bigint",
    "precision_score": "double",
    "recall_score": "double",
    "performance_drift_detected": "boolean",
    "drifted_features": "array<string>",
    "data_drift_detected": "boolean",
    "retrain_triggered": "boolean",
    "served_version": "bigint",
    "new_version": "bigint",
}


def run_cycle(
    tables: Tables,
    output: Location,
    name: str,
    monitoring: bool = True,
    strict: bool = False,
) -> dict[str, Any]:
    """Run the cycle `name` (e.g. a date) and return a summary matching `CYCLE_SUMMARY_SCHEMA`.

    Each completed stage is checkpointed in `cycles/<name>/`. Rerunning a cycle resumes after the
    last completed stage with the same run ID, so no output is duplicated. A failed stage aborts
    the remaining stages. A retrained model is left pending approval and does not affect serving.
    """
    checkpoint_dir = output / "cycles" / name
    state: dict[str, Any] = {}

    def run_stage(stage_name: str, stage_fn: Callable[[], dict[str, Any]]) -> None:
        checkpoint = checkpoint_dir / f"{stage_name}.json"
        if not checkpoint.exists():
            with checkpoint.publishing() as staging:
                staging.write_json(stage_fn())
        state.update(checkpoint.read_json())

    @cache
    def get_job_kwargs() -> dict[str, Any]:
        """Return the arguments for all three jobs, building pairs and features on first use."""
        pairs_df = materialize(aggregate_pairs(tables.shop_events))
        features = None
        if monitoring:
            features = materialize_pair_features(
                pairs_df.filter(HAS_IDS), Catalog(tables.products)
            )
        return {
            "strict": strict,
            "run_id": state["run_id"],
            "pairs": pairs_df,
            "features": features,
        }

    def predict() -> dict[str, Any]:
        run = batch_predict(tables, output, **get_job_kwargs())
        return {
            "snapshot_file": run.snapshot.name,
            "prediction_rows": run.serving.rows_written,
            "served_version": run.model_version,
        }

    def monitor() -> dict[str, Any]:
        snapshot = output / "snapshots" / state["snapshot_file"]
        results_df = monitor_snapshots(
            tables.with_paths(prediction_snapshots=snapshot.path),
            output,
            snapshot.name,
            monitored_at=datetime.fromisoformat(state["monitored_at"]),
            row_count=state["prediction_rows"],
            **get_job_kwargs(),
        )
        return results_df.drop("feature_drift").first().asDict()

    def retrain() -> dict[str, Any]:
        run = train_model(tables, output, f"cycle-{name}", **get_job_kwargs())
        return {"new_version": run.version.model_version}

    run_stage("started", lambda: {"run_id": new_run_id()})
    run_stage("predicted", predict)
    if monitoring:
        run_stage("monitoring", lambda: {"monitored_at": datetime.now(UTC).isoformat()})
        run_stage("monitored", monitor)
        if state["retrain_triggered"]:
            run_stage("retrained", retrain)
    return {column: state.get(column) for column in CYCLE_SUMMARY_SCHEMA}
