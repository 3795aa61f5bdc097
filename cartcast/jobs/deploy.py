"""Deploy the initial model or promote the best approved model version."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.errors import ModelError
from cartcast.functions.snapshot_names import new_run_id
from cartcast.jobs.predict import PredictionRun, batch_predict, score_versions
from cartcast.jobs.serving_table import ServingTable
from cartcast.jobs.train import TrainingRun, train_model
from cartcast.model import PENDING_APPROVAL
from cartcast.operators.catalog import Catalog
from cartcast.operators.coverage import FullGrid
from cartcast.operators.evaluation import compare_versions
from cartcast.operators.events import aggregate_pairs, observed_pairs
from cartcast.operators.features import (
    FeatureGrid,
    materialize_pair_features,
    training_rows,
)
from cartcast.operators.scoring import with_score
from cartcast.sources.registry import ModelRegistry, collect_model_versions
from cartcast.sources.scratch import materialize
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables


@dataclass(frozen=True)
class DeploymentResult:
    training: TrainingRun
    prediction: PredictionRun


@dataclass(frozen=True)
class PromotionResult:
    """The `comparison` of all versions, `scores` for approved versions, and the served version."""

    comparison: DataFrame
    scores: DataFrame
    served_version: int | None


def deploy_first_model(
    tables: Tables, output: Location, strict: bool = False
) -> DeploymentResult:
    """Train and register version 1 from events and the catalog, then serve its predictions.

    Rerunning resumes the same run. Raises `ModelError` if the registry contains other models.
    """
    registry = ModelRegistry(output / "models")
    run_id = new_run_id()
    if versions := registry.versions():
        run_id = versions == [1] and registry.card(1)["training_metrics"].get("run_id")
        if not run_id:
            raise ModelError(f"{registry.folder} already holds other models")

    inputs = tables.only("shop_events", "products")
    pairs_df = materialize(aggregate_pairs(inputs.shop_events))
    job_kwargs = {"strict": strict, "run_id": run_id, "pairs": pairs_df}
    training_run = train_model(inputs, output, "baseline", **job_kwargs)
    scoring_inputs = inputs.with_paths(model_versions=registry.folder.path)
    return DeploymentResult(
        training_run, batch_predict(scoring_inputs, output, **job_kwargs)
    )


def promote_models(
    tables: Tables, output: Location, versions: Collection[int] | None = None
) -> PromotionResult:
    """Approve `versions` (default: all pending) and serve the best approved version.

    The registry in `models/` and the table in `serving/` are initialized from the inputs. The
    best version has the highest ROC-AUC on the current user-product pairs; if no version has a
    ROC-AUC, the serving table is unchanged. Scores for all approved versions are retained for
    rollback. Every step is atomic and idempotent, so rerunning completes an interrupted run.
    """
    registry = ModelRegistry(output / "models")
    serving_table = ServingTable(output)
    if tables.has("model_versions"):
        registry.register_all(tables.model_versions)
    catalog = Catalog(tables.products).materialized()
    catalog.require_storable()
    if versions is None:
        all_versions = collect_model_versions(registry.as_table())
        versions = [
            v.model_version
            for v in all_versions
            if v.approval_status == PENDING_APPROVAL
        ]
    registry.approve(versions)

    scoring_inputs = tables.with_paths(model_versions=registry.folder.path)
    pairs_df = materialize(observed_pairs(tables.shop_events))
    features = materialize_pair_features(pairs_df, catalog)
    training_df = training_rows(features, catalog)
    models_df = scoring_inputs.model_versions
    comparison_df, grid, _ = run_concurrently(
        tables.spark,
        lambda: materialize(
            compare_versions(training_df, models_df, collect_model_versions(models_df))
        ),
        lambda: FeatureGrid(features, catalog).materialized(),
        lambda: serving_table.start_from(tables),
    )
    scores_df = score_versions(scoring_inputs, output, grid=grid)
    best = comparison_df.filter("is_best").first()
    if best:
        predictions_df = with_score(
            grid.rows(), registry.load(best.model_version).model
        )
        serving_table.replace(predictions_df, covering=FullGrid(pairs_df, catalog))
        registry.serve(best.model_version)
    return PromotionResult(
        comparison_df, scores_df, best.model_version if best else None
    )
