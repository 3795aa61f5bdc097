"""Score every known user against every valid product, and publish the scores."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.functions.rules import HAS_IDS, violates_rule
from cartcast.functions.snapshot_names import new_run_id, build_snapshot_name
from cartcast.jobs.quarantine import Quarantine
from cartcast.jobs.serving_table import ReplaceResult, ServingTable
from cartcast.model import APPROVED, ModelVersion
from cartcast.operators.catalog import Catalog, validate_products
from cartcast.operators.coverage import FullGrid
from cartcast.operators.events import observed_pairs
from cartcast.operators.features import FeatureGrid
from cartcast.operators.scoring import with_score
from cartcast.operators.serving_changes import count_outside_grid, outdated_pairs
from cartcast.schemas import PAIR_KEY, Schema
from cartcast.sources.formats import from_records
from cartcast.sources.registry import collect_model_versions
from cartcast.sources.scratch import materialize, materialize_as_parquet
from cartcast.sources.sinks import KeyedTable
from cartcast.sources.snapshots import read_snapshot, write_snapshot
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables

VERSIONED_SCORES_SCHEMA: Schema = {
    "model_version": "bigint",
    "user_id": "string",
    "product_id": "string",
    "recommendation_score": "double",
}


@dataclass(frozen=True)
class PredictionRun:
    snapshot: Location
    model_version: int
    serving: ReplaceResult


@dataclass(frozen=True)
class RescoreResult:
    """The upserted predictions, including a `reason` column, and their row count."""

    predictions: DataFrame
    rows_written: int


def batch_predict(
    tables: Tables,
    output: Location,
    model_version: int | None = None,
    strict: bool = False,
    run_id: str | None = None,
    pairs: DataFrame | None = None,
    features: DataFrame | None = None,
) -> PredictionRun:
    """Write a new snapshot to `snapshots/` and replace the serving table with it.

    Invalid products and unusable events are quarantined. The grid is scored once and written
    to the snapshot, which is then loaded into the serving table. Neither is published unless the
    stored rows cover every combination of event user and valid product. If the snapshot for
    `run_id` already exists, only the serving table is loaded.
    """
    run_id = run_id or new_run_id()
    snapshot = output / "snapshots" / build_snapshot_name(run_id)
    served_version = tables.served_model(model_version)
    serving = ServingTable(output)
    if snapshot.exists():
        replace_result = serving.replace(read_snapshot(snapshot))
        return PredictionRun(snapshot, served_version.model_version, replace_result)

    events = tables.shop_events
    catalog = Catalog(tables.products).materialized()
    observed, _ = run_concurrently(
        tables.spark,
        lambda: (
            materialize(observed_pairs(events))
            if pairs is None
            else pairs.filter(HAS_IDS)
        ),
        catalog.require_storable,
    )
    quarantine = Quarantine(output, run_id, strict)
    staging = snapshot.parent.staging_area()

    def stage_predictions() -> None:
        grid = FeatureGrid(observed if features is None else features, catalog)
        write_snapshot(with_score(grid.rows(), served_version.model), staging)

    def prepare_serving() -> tuple[FullGrid, int]:
        serving.start_from(tables)
        expected_grid = FullGrid(observed, catalog)
        return expected_grid, count_outside_grid(
            serving.read(), expected_grid.users, catalog.valid
        )

    def quarantine_invalid_rows() -> None:
        invalid = validate_products(tables.products).filter("NOT is_valid")
        quarantine.set_aside("invalid_products", invalid)
        quarantine.set_aside("unusable_events", events.filter(violates_rule(HAS_IDS)))
        quarantine.set_aside("malformed_event_lines", tables.malformed_event_lines)

    (expected_grid, stale_count), *_ = run_concurrently(
        tables.spark, prepare_serving, stage_predictions, quarantine_invalid_rows
    )
    replace_result = serving.replace(
        read_snapshot(staging),
        stale_count,
        before_publishing=lambda _: staging.move_to(snapshot),
        covering=expected_grid,
    )
    return PredictionRun(snapshot, served_version.model_version, replace_result)


def rescore_changed(
    tables: Tables, output: Location, model_version: int | None = None
) -> RescoreResult:
    """Score and upsert pairs that are missing from the serving table or whose features changed.

    All other stored rows, including stale ones, are left unchanged.
    """
    model = tables.served_model(model_version).model
    catalog = Catalog(tables.products)
    serving = ServingTable(output)
    grid, _ = run_concurrently(
        tables.spark,
        lambda: FeatureGrid(observed_pairs(tables.shop_events), catalog),
        lambda: serving.start_from(tables),
    )
    rescored = materialize_as_parquet(
        with_score(outdated_pairs(grid, serving.read()), model), "rescored"
    )
    return RescoreResult(rescored, serving.upsert(rescored))


def score_versions(
    tables: Tables,
    output: Location,
    model_version: int | None = None,
    grid: FeatureGrid | None = None,
) -> DataFrame:
    """Write scores for all approved models, or the given version, and return all stored scores.

    Each version has its own table under `scores/`, so writing one never affects another.
    """
    if model_version is None:
        known_versions = collect_model_versions(tables.model_versions)
        versions = [
            version for version in known_versions if version.approval_status == APPROVED
        ]
    else:
        versions = [tables.served_model(model_version)]
    scores_dir = output / "scores"
    grid = grid or FeatureGrid(
        observed_pairs(tables.shop_events), Catalog(tables.products)
    )
    features = grid.rows()

    def write_scores(version: ModelVersion) -> None:
        version_number = version.model_version
        scores = with_score(features, version.model).selectExpr(
            "*", f"{version_number}L AS model_version"
        )
        KeyedTable(
            scores_dir / f"version-{version_number}", VERSIONED_SCORES_SCHEMA, PAIR_KEY
        ).replace(scores)

    run_concurrently(
        tables.spark, *(partial(write_scores, version) for version in versions)
    )
    stored_scores = (
        KeyedTable(table, VERSIONED_SCORES_SCHEMA, PAIR_KEY).read()
        for table in scores_dir.children()
    )
    return reduce(
        DataFrame.union,
        stored_scores,
        from_records(tables.spark, [], VERSIONED_SCORES_SCHEMA),
    )
