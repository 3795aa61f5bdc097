"""Tests for initial model deployment, approval, promotion and rollback."""

import pytest

from cartcast.errors import InvalidDataError, ModelError
from cartcast.jobs.deploy import deploy_first_model, promote_models
from cartcast.jobs.predict import batch_predict
from cartcast.jobs.serving_table import ServingTable
from cartcast.jobs.train import train_model
from cartcast.plans.models import first_deployment_job
from cartcast.plans.models_sql import BATCH_PREDICT_JOB
from cartcast.schemas import FEATURES
from cartcast.sources.registry import ModelRegistry
from cartcast.sources.tables import Tables
from tests import odd_tables
from tests.odd_tables import model
from tests.support import (
    Stop,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    interrupt_before_publish,
)

PENDING_APPROVAL = "PendingManualApproval"


@pytest.fixture
def shop(make_tables):
    """Build tables where buyers have more events, so a positive interactions weight gives a
    perfect ranking and a negative weight inverts it."""
    weights = {1: -1.0, 2: 1.0, 3: 1.0, 4: 2.0}
    statuses = {1: "Approved", 2: "Rejected", 3: PENDING_APPROVAL, 4: PENDING_APPROVAL}
    return make_tables(
        shop_events=[("a", "p_000", "purchase")] * 3 + [("b", "p_000", "view")],
        products=odd_tables.PRODUCTS[:2],
        model_versions=[
            model(n, statuses[n], (weights[n], 0.0, 0.0, 0.0, 0.0)) for n in weights
        ],
        serving_predictions=odd_tables.build_tables()["serving_predictions"],
    )


def test_first_deployment_scores_match_trained_weights(spark, odd_dir, make_tables):
    summary = first_deployment_job(spark, odd_dir).first()
    assert summary[:2] == (1, "Approved")
    assert tuple(weight.feature for weight in summary.features) == FEATURES
    trained_model = summary.asDict(recursive=True)
    data_dir = make_tables(
        **odd_tables.build_tables() | {"model_versions": [trained_model]}
    ).folder
    scores = run_sql(BATCH_PREDICT_JOB, data_dir)["recommendation_score"].to_numpy()
    assert (
        summary.prediction_rows
        == summary.user_count * summary.product_count
        == len(scores)
    )
    assert summary[-3:] == pytest.approx(
        (scores.min(), scores.mean(), scores.max()), abs=1e-8
    )


def test_first_deployment_resumes_and_retraining_adds_version(spark, odd_dir, output):
    tables = Tables(spark, odd_dir)
    registry = ModelRegistry(output / "models")
    with pytest.raises(InvalidDataError, match="strict"):
        deploy_first_model(tables, output, strict=True)
    assert registry.versions() == []
    with pytest.raises(Stop), interrupt_before_publish("serving/"):
        deploy_first_model(tables, output)
    first_model = deploy_first_model(tables, output).training.version
    assert len((output / "snapshots").children()) == 1

    second_model = train_model(
        tables.only("shop_events", "products"), output, "next"
    ).version
    assert (second_model.model_version, second_model.approval_status) == (
        2,
        PENDING_APPROVAL,
    )
    assert registry.load(1) == first_model
    with pytest.raises(ModelError, match="other models"):
        deploy_first_model(tables, output)


def test_first_deployment_requires_two_samples_per_class(shop, output):
    with pytest.raises(ModelError, match="at least two"):
        deploy_first_model(shop, output)
    assert not (output / "models").exists() and not (output / "serving").exists()


def test_promotion_persists_best_approved_model_with_lowest_version_on_ties(
    shop, output
):
    with pytest.raises(Stop), interrupt_before_publish("serving/000000000001"):
        promote_models(shop, output)
    assert_same_rows(ServingTable(output).read(), shop.serving_predictions)

    promotion = promote_models(shop, output)
    assert promotion.served_version == 3
    comparison_df = promotion.comparison.select(
        "model_version", "approval_status", "roc_auc"
    )
    assert sorted(comparison_df.collect()) == [
        (1, "Approved", 0.0),
        (2, "Rejected", 1.0),
        (3, "Approved", 1.0),
        (4, "Approved", 1.0),
    ]
    assert dict(promotion.scores.groupBy("model_version").count().collect()) == {
        1: 4,
        3: 4,
        4: 4,
    }

    served_rows = to_sorted_rows(ServingTable(output).read())
    promoted_tables = shop.with_paths(model_versions=(output / "models").path)
    assert batch_predict(promoted_tables, output).model_version == 3
    assert_same_rows(ServingTable(output).read(), served_rows)
    assert batch_predict(promoted_tables, output, model_version=1).model_version == 1


def test_promotion_approves_only_requested_versions_and_rejects_unknown(shop, output):
    with pytest.raises(ModelError, match="version 9"):
        promote_models(shop, output, [3, 9])
    assert promote_models(shop, output, [4]).served_version == 4
    assert ModelRegistry(output / "models").load(3).approval_status == PENDING_APPROVAL
