"""Train the purchase model, evaluate it on a holdout set and register it as a new version."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.errors import ModelError
from cartcast.functions.rules import HAS_IDS
from cartcast.functions.snapshot_names import new_run_id
from cartcast.functions.sql import columns
from cartcast.jobs.quarantine import Quarantine
from cartcast.model import APPROVED, PENDING_APPROVAL, ModelVersion, PurchaseModel
from cartcast.operators.catalog import Catalog
from cartcast.operators.evaluation import classification_metrics
from cartcast.operators.events import aggregate_pairs
from cartcast.operators.features import rejected_pairs, training_rows
from cartcast.operators.scoring import with_score
from cartcast.operators.split import stratified_split
from cartcast.operators.training import fit_model
from cartcast.sources.registry import ModelRegistry, collect_model_versions
from cartcast.sources.scratch import materialize, materialize_with_metrics
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables


@dataclass(frozen=True)
class TrainingRun:
    version: ModelVersion
    metrics: dict[str, Any]


def train_model(
    tables: Tables,
    output: Location,
    release_tag: str,
    strict: bool = False,
    run_id: str | None = None,
    pairs: DataFrame | None = None,
    features: DataFrame | None = None,
) -> TrainingRun:
    """Train a model and register it as a new version in `models/`, retaining earlier versions.

    The version is pending approval unless it is the first model, which becomes the baseline.
    Pairs that cannot be used for training are quarantined. If `run_id` has already registered a
    version, that version is returned.
    """
    run_id = run_id or new_run_id()
    registry = ModelRegistry(output / "models")
    for version_number in registry.versions():
        metrics = registry.card(version_number)["training_metrics"]
        if metrics.get("run_id") == run_id:
            return TrainingRun(registry.load(version_number), metrics)

    catalog = Catalog(tables.products)
    events = tables.shop_events
    known_versions = (
        collect_model_versions(tables.model_versions)
        if tables.has("model_versions")
        else []
    )
    if known_versions and known_versions[0].model_version not in registry.versions():
        registry.register(known_versions[0])

    pairs = materialize(aggregate_pairs(events)) if pairs is None else pairs
    quarantine = Quarantine(output, run_id, strict)
    quarantine.set_aside("malformed_event_lines", tables.malformed_event_lines)
    training = training_rows(
        pairs.filter(HAS_IDS) if features is None else features, catalog
    )
    _, pair_count, (model, metrics) = run_concurrently(
        tables.spark,
        lambda: quarantine.set_aside("rejected_pairs", rejected_pairs(pairs, catalog)),
        pairs.count,
        lambda: _fit_and_evaluate(training, is_materialized=features is not None),
    )
    metrics |= {
        "rejected_rows": pair_count - metrics["validated_rows"],
        "run_id": run_id,
    }

    version_number = 1 + max(
        [
            0,
            *registry.versions(),
            *(version.model_version for version in known_versions),
        ]
    )
    now = datetime.now(UTC).isoformat()
    status = PENDING_APPROVAL if registry.versions() else APPROVED
    version = ModelVersion(version_number, release_tag, status, now, model)
    registry.register(version, metrics)
    return TrainingRun(registry.load(version_number), metrics)


def _fit_and_evaluate(
    df: DataFrame, is_materialized: bool
) -> tuple[PurchaseModel, dict[str, Any]]:
    count_exprs = {
        "validated_rows": "count(*)",
        "positive_labels": "count_if(purchased = 1)",
    }
    if is_materialized:
        counts = df.agg(*columns(**count_exprs)).first().asDict()
    else:
        df, counts = materialize_with_metrics(df, **count_exprs)
    if not 2 <= counts["positive_labels"] <= counts["validated_rows"] - 2:
        raise ModelError(
            "training needs at least two purchased and two unpurchased pairs"
        )
    split_df = stratified_split(df)
    model = fit_model(split_df.filter("split_side = 'train'"))
    test_predictions = with_score(split_df.filter("split_side = 'test'"), model)
    test_metrics = classification_metrics(test_predictions, ["split_side"]).first()
    return model, {
        **counts,
        "train_rows": counts["validated_rows"] - test_metrics.evaluated_rows,
        "test_rows": test_metrics.evaluated_rows,
        "accuracy": test_metrics.accuracy,
        "roc_auc": test_metrics.roc_auc,
    }
