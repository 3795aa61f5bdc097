import random
from decimal import Decimal

import pytest

from cartcast.errors import InvalidDataError
from cartcast.plans import features, features_sql, models, models_sql
from tests.odd_tables import MODELS
from tests.support import assert_matches_sql, assert_same_rows, utc

EVENTS = [("u_1", "p_1", "view"), ("u_1", "p_1", "purchase"), ("u_2", "p_2", "click")]
PRODUCTS = [("p_1", "livros", 10.0, 4.0, 0.8), ("p_2", "esporte", 20.0, 3.5, 0.2)]


def test_training_rows_are_labelled_by_purchase(spark, make_tables):
    data_dir = make_tables(shop_events=EVENTS, products=PRODUCTS * 2).folder
    expected = [
        ("u_1", "p_1", 2, 10.0, 4.0, 0.8, 1, 1),
        ("u_2", "p_2", 1, 20.0, 3.5, 0.2, 1, 0),
    ]
    assert_same_rows(features.training_dataset(spark, data_dir), expected)


def test_invalid_products_count_toward_category_affinity(spark, make_tables):
    events = [
        ("u_1", "p_1", "view"),
        ("u_1", "p_3", "view"),
        *[("u_1", "p_gone", "view")] * 5,
    ]
    data_dir = make_tables(
        shop_events=events, products=[*PRODUCTS, ("p_3", "casa", -1.0)]
    ).folder
    assert_same_rows(
        features.user_top_affinity(spark, data_dir), [("u_1", "casa", 1, 2)]
    )
    expected = [("u_1", "p_1", 1, 10.0, 4.0, 0.8, 0, 0)]
    assert_same_rows(features.training_dataset(spark, data_dir), expected)


def test_every_event_is_either_trained_on_or_rejected(spark, odd_dir):
    training_df = features.training_dataset(spark, odd_dir).select("interactions")
    rejected_df = features.feature_validation(spark, odd_dir).select("interactions")
    event_count = spark.read.parquet(f"{odd_dir}/shop_events.parquet").count()
    assert training_df.union(rejected_df).groupBy().sum().first()[0] == event_count


def test_strict_validation_fails_only_on_rejected_pairs(spark, odd_dir, make_tables):
    with pytest.raises(InvalidDataError, match="rejected_pairs"):
        features.feature_validation(spark, odd_dir, strict=True)
    clean_dir = make_tables(shop_events=EVENTS, products=PRODUCTS).folder
    assert features.feature_validation(spark, clean_dir, strict=True).isEmpty()


def test_recency_weight_has_thirty_day_half_life(spark, make_tables):
    events = [("u_1", "p_1", "purchase", utc(2026, 1, 1))] * 3
    events.append(("u_1", "p_2", "view", utc(2026, 3, 2)))
    data_dir = make_tables(shop_events=events, products=PRODUCTS).folder
    expected = [("u_1", "livros", "livros", "esporte", 1.0)]
    assert_same_rows(features.affinity_variants(spark, data_dir), expected)


def test_constant_feature_uses_unit_scale(spark, make_tables):
    data_dir = make_tables(shop_events=EVENTS, products=PRODUCTS).folder
    scaler = {
        row.feature: row[1:] for row in features.scaler_fit(spark, data_dir).collect()
    }
    assert scaler["price"] == (2, 15.0, 5.0, False)
    assert scaler["user_affinity_match"] == (2, 1.0, 1.0, True)


def test_scaler_fit_returns_no_rows_for_empty_input(spark, make_tables):
    data_dir = make_tables(shop_events=[], products=PRODUCTS).folder
    assert features.scaler_fit(spark, data_dir).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_user_product_grid_is_complete_for_multi_block_catalog(
    spark, make_tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("cartcast.operators.catalog._BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    products = [
        (f"p{n}", rng.choice(["a", "b", None]), n - 3.0, 4.0, 0.5) for n in range(1500)
    ]
    events = [
        (f"u{user}", f"p{rng.randrange(1600)}", "view")
        for user, event_count in enumerate([1, 1, 1, 2, 3, 5, 900])
        for _ in range(event_count)
    ]
    requests = [(user, f"u{user}") for user in range(1, 9)]
    stored_predictions = [
        (f"u{user}", product_id, False, 0, *map(Decimal, feature_values), 0, Decimal(0))
        for user in (1, 6, 7)
        for product_id, _, *feature_values in products[::2]
    ]
    data_dir = make_tables(
        shop_events=events,
        products=products,
        filter_requests=requests,
        serving_predictions=stored_predictions,
        model_versions=MODELS,
    ).folder
    result_df = features.requested_user_features(spark, data_dir)
    assert_matches_sql(result_df, features_sql.REQUESTED_USER_FEATURES, data_dir)
    result_df = models.incremental_rescore(spark, data_dir)
    assert_matches_sql(result_df, models_sql.INCREMENTAL_RESCORE, data_dir)


def test_events_are_scanned_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, capsys
):
    features.training_dataset(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("shop_events.parquet") == 1
    assert (
        "ReadSchema: struct<user_id:string,product_id:string,event_type:string>" in plan
    )
    assert "Not(EqualTo(user_id,))" in plan


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_scoring_grid_is_not_shuffled(
    spark, odd_dir, monkeypatch, tiny_tasks, broadcast_bytes
):
    monkeypatch.setattr("cartcast.operators.catalog._BROADCAST_BYTES", broadcast_bytes)
    grid_df = models.score_pairs(spark, odd_dir)
    rows = (
        grid_df.selectExpr("spark_partition_id() AS task", "user_id")
        .distinct()
        .collect()
    )
    partition_ids = [
        pid for pid, _ in sorted(rows, key=lambda row: row.user_id, reverse=True)
    ]
    assert len(rows) == len({row.user_id for row in rows})
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) > 4
