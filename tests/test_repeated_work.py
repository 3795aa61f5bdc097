"""Intermediate results shared by job steps are computed once, without changing the output."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cartcast.errors import PublishError
from cartcast.jobs.cycle import run_cycle
from cartcast.jobs.deploy import promote_models
from cartcast.jobs.predict import batch_predict
from cartcast.jobs.serving_table import ServingTable
from cartcast.jobs.train import train_model
from cartcast.operators import training
from cartcast.operators.catalog import Catalog
from cartcast.operators.coverage import FullGrid
from cartcast.operators.events import observed_pairs
from cartcast.operators.features import (
    FeatureGrid,
    materialize_pair_features,
    training_rows,
)
from cartcast.operators.serving_changes import count_outside_grid, stale_keys
from cartcast.sources.registry import ModelRegistry
from cartcast.sources.sinks import KeyedTable
from cartcast.sources.tables import Tables
from tests import odd_tables
from tests.support import Stop, assert_same_rows

# Synthetic test data: a product with an empty ID and a duplicate product.
EDGE_CASE_PRODUCTS = [("", "casa", 5.0, 1.0, 0.5), odd_tables.PRODUCTS[1]]


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def actions(monkeypatch) -> list[tuple[str, str]]:
    """Record the name and physical plan of each executed Spark action."""
    recorded = []

    def with_recording(name: str, action):
        def wrapper(df: DataFrame):
            recorded.append((name, get_executed_plan(df.select("*"))))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            DataFrame, name, with_recording(name, getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrame, "write", property(with_recording("write", DataFrame.write.fget))
    )
    return recorded


def find_actions_with_operators(
    actions: list[tuple[str, str]], *operators: str
) -> list[str]:
    return [
        name
        for name, plan in actions
        if all(operator in plan for operator in operators)
    ]


def test_cycle_builds_features_once_and_does_not_recount_snapshot(
    tables, output, actions
):
    assert run_cycle(tables, output, "monday")["new_version"] == 10
    assert find_actions_with_operators(actions, "AS votes") == ["checkpoint"]
    assert "count" not in find_actions_with_operators(actions, "snapshot_file")

    registry = ModelRegistry(output / "models")
    metrics = registry.card(10)["training_metrics"]
    model = registry.load(10).model
    standalone = train_model(tables, output / "alone", "tag", run_id=metrics["run_id"])
    assert metrics == pytest.approx(standalone.metrics)
    for weight, expected in zip(
        model.features, standalone.version.model.features, strict=True
    ):
        assert vars(weight) == pytest.approx(vars(expected))


def test_optimizer_receives_preaggregated_examples(tables, monkeypatch):
    def fake_fit(_, examples_df: DataFrame):
        raise Stop(get_executed_plan(examples_df))

    monkeypatch.setattr(training.LogisticRegression, "fit", fake_fit)
    training_df = training_rows(
        observed_pairs(tables.shop_events), Catalog(tables.products)
    )
    with pytest.raises(Stop) as exc_info:
        training.fit_model(training_df)
    assert "Exchange" not in str(exc_info.value)


@pytest.mark.parametrize("empty", [None, "shop_events", "products"])
def test_materialized_features_preserve_rows_for_edge_case_and_empty_tables(
    make_tables, empty
):
    rows = {
        "shop_events": odd_tables.build_tables()["shop_events"],
        "products": odd_tables.PRODUCTS + EDGE_CASE_PRODUCTS,
    }
    tables = make_tables(**{name: [] if name == empty else rows[name] for name in rows})
    pairs = observed_pairs(tables.shop_events)
    catalog = Catalog(tables.products)
    features = materialize_pair_features(pairs, catalog)
    assert_same_rows(training_rows(features, catalog), training_rows(pairs, catalog))
    grid = FeatureGrid(features, catalog)
    expected = FeatureGrid(pairs, catalog).rows().toArrow()
    assert_same_rows(grid.rows(), expected)
    assert_same_rows(grid.materialized().rows(), expected)


def test_prediction_deduplicates_users_and_products_once_and_reads_back_once(
    tables, output, actions
):
    batch_predict(tables, output)
    assert find_actions_with_operators(
        actions, "purchased#", "keys=[user_id#", "functions=[]"
    ) == ["checkpoint"]
    assert find_actions_with_operators(
        actions, "FileScan parquet [product_id#", "functions=[]"
    ) == ["checkpoint"]
    assert "count" not in find_actions_with_operators(
        actions, "FileScan parquet [user_id#"
    )


def test_prediction_fails_when_written_row_is_missing(tables, output, monkeypatch):
    ServingTable(output).start_from(tables)
    original_read = KeyedTable._read
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(KeyedTable, "_read", lambda *args: original_read(*args).offset(1))
        batch_predict(tables, output)
    assert (output / "snapshots").children() == []
    assert_same_rows(ServingTable(output).read(), tables.serving_predictions)


@pytest.mark.parametrize(
    "rows", [odd_tables.PRODUCTS + EDGE_CASE_PRODUCTS, []], ids=["odd", "empty"]
)
def test_materialized_catalog_preserves_products(make_tables, rows):
    catalog = Catalog(make_tables(products=rows).products)
    materialized = catalog.materialized()
    assert_same_rows(materialized.products, catalog.products)
    assert_same_rows(materialized.valid, catalog.valid)


def test_stale_row_count_includes_null_and_duplicate_keys(make_tables):
    valid = [("a", "p")] * 2
    stale = [(None, "p"), ("a", None), ("", "p"), *[("gone", "p")] * 2]
    tables = make_tables(
        serving_predictions=valid + stale,
        shop_events=[("a",), ("a",), ("new",), (None,)],
        products=[("p",)],
    )
    serving_df = tables.serving_predictions
    users = tables.shop_events
    products = tables.products
    assert count_outside_grid(serving_df, users, products) == len(stale)
    assert count_outside_grid(serving_df, users.limit(0), products) == len(
        valid + stale
    )
    assert count_outside_grid(serving_df.limit(0), users, products) == 0


def test_promotion_shuffles_features_and_histories_once_without_shuffling_scores(
    tables, output, actions
):
    assert promote_models(tables, output).served_version is not None
    assert find_actions_with_operators(actions, "AS votes") == ["checkpoint"]
    assert find_actions_with_operators(actions, "lead(block") == ["checkpoint"]
    assert find_actions_with_operators(actions, "LeftAnti") == []


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_stale_keys_match_for_full_grid_and_materialized_rows(
    tables, make_tables, monkeypatch, either_plan, broadcast_bytes
):
    monkeypatch.setattr("cartcast.operators.catalog._BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("cartcast.operators.features._PRODUCTS_PER_BLOCK", 5)
    users = [*odd_tables.USERS[:3], *odd_tables.EDGE_CASE_USER_IDS, "u_gone"]
    products = odd_tables.PRODUCT_IDS + odd_tables.EDGE_CASE_PRODUCT_IDS
    keys = [(user, product) for user in users for product in products]
    serving_df = make_tables(serving_predictions=keys + keys[::7]).serving_predictions
    pairs = observed_pairs(tables.shop_events)
    catalog = Catalog(tables.products)
    grid = FullGrid(pairs, catalog)
    expected = stale_keys(
        serving_df, FeatureGrid(pairs, catalog).materialized().rows()
    ).collect()
    assert 0 < len(expected) < len(keys)
    assert_same_rows(stale_keys(serving_df, grid), expected)
    assert stale_keys(serving_df.limit(0), grid).isEmpty()
