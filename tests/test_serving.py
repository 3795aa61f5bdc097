import json
from decimal import Decimal
from pathlib import Path

import pytest

from cartcast.jobs.serve import serve_filtered_requests, serve_plain_requests
from cartcast.operators.catalog import Catalog
from cartcast.plans import serving

USER, NEWCOMER = "u_0231", "u_9999"
PRODUCTS = [
    ("p_001", "livros", 10.0, 4.5, 0.9),
    ("p_002", "esporte", 50.0, 3.0, 0.4),
    ("p_003", "moda", 30.0, 4.0, 0.7),
]


def stored(user_id, product_index, match, score):
    product_id, _, *features = PRODUCTS[product_index]
    return (
        user_id,
        product_id,
        False,
        match,
        *(Decimal(str(x)) for x in features),
        match,
        Decimal(score),
    )


SERVING_ROWS = [
    stored(USER, 0, 1, "0.95"),
    stored(USER, 1, 0, "0.0000001"),
    stored(USER, 2, 1, "0.8"),
    stored("u_0232", 1, 1, "0.99"),
]


def read_json_lines(folder) -> dict:
    parts = Path(folder.path).glob("batch=*/*.json")
    records = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    return {record.pop("request_id"): record for record in records}


def test_plain_requests_produce_json_responses(make_tables, output):
    requests = [
        (n, None, "GET", user_id)
        for n, user_id in enumerate([USER, NEWCOMER, "nobody"])
    ]
    tables = make_tables(
        api_requests=requests * 2, serving_predictions=SERVING_ROWS, products=PRODUCTS
    )
    assert serve_plain_requests(tables, output, n=2).count() == 3

    def make_response(user_id, is_cold, *scores):
        items = [
            {"product_id": p, "score": s} for p, s in zip(["p_001", "p_003"], scores)
        ]
        return {
            "user_id": user_id,
            "cold_start_flag": is_cold,
            "count": 2,
            "recommendations": items,
        }

    assert read_json_lines(output / "answers/accepted") == {
        0: make_response(USER, False, 0.95, 0.8),
        1: make_response(NEWCOMER, True, 0.9, 0.7),
    }
    rejected = read_json_lines(output / "answers/rejected")
    assert rejected == {2: {"user_id": "nobody", "reason": "user_id"}}


def test_filtered_requests_return_full_records(make_tables, output):
    bodies = [{"category": " esporte "}, {"min_price": 99}, {"min_price": True}]
    requests = [
        (request_id, None, "POST", None, json.dumps({"user_id": USER, **body}))
        for request_id, body in enumerate(bodies)
    ]
    tables = make_tables(
        api_requests=requests, serving_predictions=SERVING_ROWS, products=PRODUCTS
    )
    serve_filtered_requests(tables, output)
    responses = read_json_lines(output / "filtered_answers/accepted")
    assert (responses[0]["category"], responses[0]["count"]) == ("esporte", 1)
    assert responses[0]["recommendations"][0]["recommendation_score"] == 1e-7
    assert (responses[1]["count"], responses[1]["recommendations"]) == (0, [])
    assert (
        read_json_lines(output / "filtered_answers/rejected")[2]["reason"]
        == "price_range"
    )


def test_each_filter_returns_expected_products(spark, make_tables, either_plan):
    cases = [
        ({}, "132"),
        ({"result_limit": 2}, "13"),
        ({"exclude_product_ids": ["p_001"], "categories": ["moda", "esporte"]}, "32"),
        ({"category": "moda"}, "3"),
        ({"exclude_categories": ["moda"]}, "12"),
        ({"min_price": 30.0, "max_price": 50.0}, "32"),
        ({"min_avg_rating": 4.5}, "1"),
        ({"min_popularity_score": 0.7}, "13"),
        ({"min_recommendation_score": 0.9}, "1"),
        ({"only_affinity_match": True}, "13"),
        ({"exclude_cold_start": True}, "132"),
        ({"category": "esporte", "result_limit": 1}, "2"),
        ({"user_id": NEWCOMER, "category": "esporte"}, "2"),
        ({"user_id": NEWCOMER, "category": "esporte", "result_limit": 2}, ""),
        ({"user_id": NEWCOMER, "exclude_cold_start": True}, ""),
    ]
    requests = [
        {"request_id": n, "user_id": USER, **params}
        for n, (params, _) in enumerate(cases)
    ]
    tables = make_tables(
        filter_requests=requests, serving_predictions=SERVING_ROWS, products=PRODUCTS
    )
    actual = [""] * len(cases)
    for row in sorted(serving.filtered_recommendations(spark, tables.folder).collect()):
        actual[row.request_id] += row.product_id[-1]
    assert actual == [expected for _, expected in cases]


def test_empty_catalog_returns_no_recommendations_for_cold_start_users(
    spark, make_tables, output
):
    tables = make_tables(
        api_requests=[(1, None, "GET", NEWCOMER)],
        filter_requests=[(1, NEWCOMER)],
        serving_predictions=[],
        products=[],
    )
    assert serve_plain_requests(tables, output).collect() == [
        (1, NEWCOMER, 200, True, 0, [])
    ]
    assert serving.filter_audit(spark, tables.folder).collect() == [
        (1, True, [], 0, 0, 0)
    ]


def test_with_category_is_noop_when_column_exists(spark, make_tables):
    df = spark.sql("SELECT 'p_001' AS product_id, 'own' AS category")
    assert Catalog(make_tables(products=PRODUCTS).products).with_category(df) is df


@pytest.mark.parametrize(
    ("tail", "reason", "limit"),
    [
        (', "limit": 0, "limit": 3}', None, 3),
        (', "limit": 99999999999}', None, 99999999999),
        (', "limit": 99999999999999999999}', "limit", None),
        (', "min_price": NaN}', "body", None),
        ("}, {}", "body", None),
        ('}],"seal":0}', "body", None),
    ],
)
def test_request_body_parsing_edge_cases(spark, make_tables, tail, reason, limit):
    # Synthetic request bodies that cover JSON edge cases.
    tables = make_tables(
        api_requests=[(1, None, "POST", None, '{"user_id": "u_0001"' + tail)]
    )
    parsed = serving.request_body_parsing(spark, tables.folder).first()
    assert (parsed.reason, parsed.result_limit) == (reason, limit)
