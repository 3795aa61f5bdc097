import random

import pytest

from cartcast.plans import serving, serving_sql
from tests.odd_tables import model
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("coefs", "intercept"),
    [
        ((0.9, -0.1, 0.3, 0.35, 0.45), -0.8),
        ((0.2, 0.5, 0.3, 0.1, -2.0), 0.0),
        ((-3.0, 0.5, 0.3, 0.1, 0.4), 0.0),
        ((-3.0, 0.5, 0.3, 0.1, -0.4), 0.0),
        ((0.5, 0.5, 0.5, 0.5, 0.5), 20.0),
    ],
    ids=["usual", "affinity hurts", "history hurts", "both hurt", "scores tie at one"],
)
def test_candidate_pruning_matches_full_catalog_scoring(
    spark, make_tables, coefs, intercept
):
    rng = random.Random(11)
    categories = ["casa"] * 20 + [None] * 12 + ["livros"] * 3 + ["moda"] * 45
    products = [
        (f"p_{n:03d}", category, 1.0 + n, rng.randrange(6), rng.randrange(5) / 4)
        for n, category in enumerate(categories)
    ]
    events = [
        (f"u{user}", f"p_{rng.randrange(85):03d}", "view")
        for user in range(40)
        for _ in range(rng.choice([1, 1, 3, 30, 400]))
    ]
    tables = make_tables(
        shop_events=[*events, ("u40", "p_unknown", "view")],
        products=products,
        model_versions=[model(1, "Approved", coefs, intercept)],
        api_requests=[{"user_id": f"u{user}"} for user in range(2, 43)],
    )
    result = serving.recommend_for_users(spark, tables.folder)
    assert_matches_sql(result, serving_sql.RECOMMEND_FOR_USERS, tables.folder)


@pytest.mark.parametrize("valid_products", [0, 2])
def test_recommendation_count_is_capped_by_valid_products(
    spark, make_tables, valid_products
):
    products = [
        (f"p{n}", "casa", 5.0 * (n < valid_products), 4.0, 0.5) for n in range(4)
    ]
    tables = make_tables(
        shop_events=[("known", "p0", "view")],
        products=products,
        model_versions=[model(1, "Approved", (1.0,) * 5)],
        api_requests=[{"user_id": "known"}, {"user_id": "new"}],
    )
    assert (
        serving.recommend_for_users(spark, tables.folder).count() == 2 * valid_products
    )
