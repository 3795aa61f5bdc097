"""Test queries against small hand-computed examples covering ties, nulls and boundary values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cartcast.plans import named_queries
from cartcast.schemas import FEATURES
from tests.support import assert_same_rows, utc, write_table

QUERIES = named_queries()
NAN = float("nan")
MONDAY = utc(2026, 3, 2)
FIRST, SECOND = (f"predictions_2026030{day}000000_0123abcd.csv" for day in (2, 3))
ANN, BOB, CY, DEE, EVE = (f"u_000{number}" for number in range(1, 6))


def after(**duration: float):
    return MONDAY + timedelta(**duration)


def sigmoid(z: float) -> float:
    return 1 / (1 + math.exp(-z))


def version(version_number: int, status: str, weight: float) -> tuple:
    """Build a model version row whose log-odds are `weight` * (interactions - 1) / 2."""
    features = [
        {
            "feature": name,
            "mean": 1.0,
            "std": 2.0,
            "coef": weight * (name == "interactions"),
        }
        for name in reversed(FEATURES)
    ]
    return version_number, "tag", status, MONDAY, 0.0, features


def predicted(
    snapshot_file, line_number, user_id, product_id, score, interactions=1, cold=False
) -> tuple:
    return (
        snapshot_file,
        line_number,
        user_id,
        product_id,
        cold,
        interactions,
        1.0,
        1.0,
        0.5,
        0,
        score,
    )


def stored(user_id, product_id, score: str, cold=False, match=0) -> tuple:
    return (
        user_id,
        product_id,
        cold,
        1,
        Decimal(1),
        Decimal(1),
        Decimal("0.5"),
        match,
        Decimal(score),
    )


def make_scrape(
    scrape_id, seconds, counters, quantiles=(), load_test=(None,) * 3, replica="r"
) -> tuple:
    metric_names = [
        "requests_total",
        "errors_total",
        "cold_start_total",
        "latency_avg_ms",
    ]
    samples = [*zip(metric_names, counters)]
    samples += zip(
        ['latency_ms{quantile="0.5"}', 'latency_ms{quantile="0.95"}'], quantiles
    )
    payload = "".join(
        f"recommendations_api_{name} {value}\n" for name, value in samples
    )
    return (
        scrape_id,
        replica,
        after(seconds=seconds),
        "text",
        *load_test,
        payload or None,
    )


TABLES = {
    "products": [
        *[("p_001", "casa", 1.0, 5.0, 0.5)] * 2,
        ("p_002", "moda", 3.0, 0.0, 0.5),
        ("p_003", "moda", 0.0, 4.0, 1.0),
        ("p_004", None, NAN, None, 1.0),
    ],
    "shop_events": [
        (ANN, "p_001", "view", MONDAY),
        (ANN, "p_001", "purchase", after(days=1)),
        *[(ANN, "p_002", "click", after(hours=1))] * 2,
        (BOB, "p_002", "Purchase", after(microseconds=-1)),
        (BOB, "p_004", None, None),
        (CY, "p_999", "add_to_cart", None),
        (DEE, "", "purchase", MONDAY),
        (None, "p_001", "view", MONDAY),
    ],
    "model_versions": [
        version(1, "Rejected", 2.0),
        version(2, "Approved", 0.0),
        version(3, "Approved", 0.0),
    ],
    "prediction_snapshots": [
        predicted(FIRST, 1, ANN, "p_001", 0.5, cold=None),
        predicted(FIRST, 2, ANN, "p_002", 0.5),
        predicted(FIRST, 3, BOB, "p_001", 0.5),
        predicted(FIRST, 4, BOB, "p_002", NAN),
        predicted(SECOND, 1, ANN, "p_001", 0.5),
        predicted(SECOND, 2, ANN, "p_001", 0.9, interactions=3),
        predicted(SECOND, 3, ANN, "p_002", 0.5),
        predicted(SECOND, 4, BOB, "p_002", NAN),
        predicted(SECOND, 5, CY, "p_001", 0.75),
    ],
    "serving_predictions": [
        stored(ANN, "p_002", "0.5"),
        stored(ANN, "p_001", "0.5", match=1),
        stored(BOB, "p_001", "0.1", cold=True),
        stored(BOB, "p_002", "0.9"),
        stored(DEE, "p_998", "1e-9"),
        stored(DEE, "p_999", "0.2", cold=True),
    ],
    "api_requests": [
        *[(1, MONDAY, "GET", ANN)] * 2,
        (2, MONDAY, "GET", ANN),
        (3, MONDAY, "GET", BOB),
        (4, after(days=1), "GET", DEE),
        (5, MONDAY, "GET", EVE),
        (6, MONDAY, "GET", "u_001"),
        (7, MONDAY, "GET", None),
        (8, MONDAY, "POST", CY),
    ],
    "filter_requests": [
        {
            "request_id": 1,
            "user_id": ANN,
            "category": "\tcasa ",
            "min_price": 1,
            "max_price": 1,
        },
        {"request_id": 2, "user_id": EVE, "min_avg_rating": 5.0, "categories": []},
        {"request_id": 3, "user_id": None, "result_limit": 0},
        {"request_id": 4, "user_id": CY, "result_limit": 0, "category": ""},
        {"request_id": 5, "user_id": CY, "exclude_product_ids": ["p_001", None]},
        {"request_id": 6, "user_id": CY, "categories": [" casa"]},
        {"request_id": 7, "user_id": CY, "min_popularity_score": NAN},
    ],
    "request_log": [
        *[(1, "r", MONDAY, "e", ANN, 10.0, None, True)] * 2,
        (2, "s", after(hours=1, microseconds=-1), "e", ANN, 30.0, False, None),
        (3, "r", MONDAY, "e", ANN, 30.0, True, True),
        (4, "r", after(hours=1), "e", BOB, NAN, False, False),
        (5, "r", after(hours=1), "e", CY, None, False, True),
    ],
    "api_log_lines": [
        (
            1,
            "r",
            MONDAY,
            '{"event":"api_metrics_snapshot","errors_total":5.0,"latency_p50_ms":2}',
        ),
        (
            2,
            "s",
            MONDAY,
            '{"event":"api_metrics_snapshot","requests_total":5,"errors_total":null}',
        ),
        (3, "r", after(days=1), '{"event":"api_metrics_snapshot","requests_total":5'),
    ],
    "metric_scrapes": [
        make_scrape(1, 0, (6, 3, 1, 9), (4, 4), load_test=(1, "known_users", "before")),
        make_scrape(2, 0, (9, 5, 1)),
        make_scrape(3, 1, ()),
        make_scrape(4, 1.5, (20, 0, 3, 9), (7,), load_test=(1, "known_users", "after")),
        make_scrape(5, 9, (1, 1, 1), replica="s"),
    ],
    "load_test_results": [
        *[(1, "known_users", 1, ANN, 200, 10.0, False, "")] * 2,
        (1, "known_users", 1, ANN, 200, 20.0, False, ""),
        (1, "known_users", 2, ANN, 0, 999.0, None, "timeout"),
        (1, "cold_start", 1, EVE, 200, 50.0, True, ""),
        (2, "cold_start", 1, EVE, 500, 5.0, None, ""),
    ],
}

# ANN has two events each in casa and moda; ties break alphabetically. BOB's top category is moda.
# The training rows are ANN's two pairs (two events each, one pair purchased) and BOB's p_002.
EXPECTED = {
    "dataset_overview": [(9, 7, 3, 5, 1, 1, 5, 4, ["casa", "moda"])],
    "price_quartiles": [
        (True, None, 3, 0.5, 2.0),
        (False, "casa", 1, 1.0, 1.0),
        (False, "moda", 2, 0.75, 2.25),
    ],
    "pair_interactions": [
        (ANN, "p_001", 2, 1, 0, 0, 1, 0, 1),
        (ANN, "p_002", 2, 0, 2, 0, 0, 0, 0),
        (BOB, "p_002", 1, 0, 0, 0, 0, 1, 0),
        (BOB, "p_004", 1, 0, 0, 0, 0, 1, 0),
        (CY, "p_999", 1, 0, 0, 1, 0, 0, 0),
    ],
    "user_category_counts": [
        (ANN, "casa", 2, 0.5),
        (ANN, "moda", 2, 0.5),
        (BOB, "moda", 1, 1.0),
    ],
    "scaled_features": [
        (ANN, "p_001", 0.5, 0.0, 2.0, -0.25, 0.0),
        (ANN, "p_002", 0.5, 1.0, -0.5, -0.25, -0.5),
        (BOB, "p_002", 0.0, 1.0, -0.5, -0.25, 0.0),
        (BOB, "p_004", 0.0, -0.5, -0.5, 0.0, -0.5),
        (CY, "p_999", 0.0, -0.5, -0.5, -0.5, -0.5),
    ],
    "requested_user_features": [
        (ANN, "p_001", False, 2, 1.0, 5.0, 0.5, 1),
        (ANN, "p_002", False, 2, 3.0, 0.0, 0.5, 0),
        (CY, "p_001", False, 0, 1.0, 5.0, 0.5, 0),
        (CY, "p_002", False, 0, 3.0, 0.0, 0.5, 0),
        (EVE, "p_001", True, 0, 1.0, 5.0, 0.5, 0),
        (EVE, "p_002", True, 0, 3.0, 0.0, 0.5, 0),
    ],
    "score_pairs": [
        (ANN, "p_001", False, 2, 1.0, 5.0, 0.5, 1, sigmoid(1)),
        (ANN, "p_002", False, 2, 3.0, 0.0, 0.5, 0, sigmoid(1)),
        (BOB, "p_001", False, 0, 1.0, 5.0, 0.5, 0, sigmoid(-1)),
        (BOB, "p_002", False, 1, 3.0, 0.0, 0.5, 1, 0.5),
        (CY, "p_001", False, 0, 1.0, 5.0, 0.5, 0, sigmoid(-1)),
        (CY, "p_002", False, 0, 3.0, 0.0, 0.5, 0, sigmoid(-1)),
    ],
    "model_version_comparison": [
        (1, "Rejected", 3, 2 / 3, 0.5, 1.0, 0.75, False),
        (2, "Approved", 3, 2 / 3, 0.0, 0.0, 0.5, True),
        (3, "Approved", 3, 2 / 3, 0.0, 0.0, 0.5, False),
    ],
    "snapshot_coverage_check": [
        (FIRST, 2, 2, 4, 2, 2, 4, True, True, True, True),
        (SECOND, 2, 2, 4, 3, 2, 5, False, True, False, False),
    ],
    "snapshot_diff": [(SECOND, FIRST, 3, 2, 1, 1, False)],
    "snapshot_score_audit": [
        (FIRST, 3, 0, 0.0, 0.0, 0, True),
        (SECOND, 4, 2, (0.25 + 0.9 - sigmoid(2)) / 2, 0.25, 1, False),
    ],
    "serving_change_set": [
        (ANN, "p_001", "update", 0.5, 0.9),
        (ANN, "p_002", "unchanged", 0.5, 0.5),
        (BOB, "p_001", "delete", 0.1, None),
        (BOB, "p_002", "delete", 0.9, None),
        (CY, "p_001", "insert", None, 0.75),
        (DEE, "p_998", "delete", 1e-9, None),
        (DEE, "p_999", "delete", 0.2, None),
    ],
    "stale_keys": [(BOB, "p_001"), (BOB, "p_002"), (DEE, "p_998"), (DEE, "p_999")],
    "evaluation_frame": [
        (1, ANN, "p_001", 0.5, 1, 0),
        (2, ANN, "p_001", 0.9, 1, 1),
        (3, ANN, "p_002", 0.5, 0, 0),
    ],
    "threshold_sweep": [
        *((FIRST, percent, 2, 1, 0.5, 1.0, False) for percent in range(5, 50, 5)),
        *((FIRST, percent, 0, 0, 0.0, 0.0, True) for percent in range(50, 100, 5)),
        *((SECOND, percent, 3, 2, 2 / 3, 1.0, False) for percent in range(5, 50, 5)),
        *((SECOND, percent, 1, 1, 1.0, 0.5, False) for percent in range(50, 90, 5)),
        *((SECOND, percent, 0, 0, 0.0, 0.0, True) for percent in (90, 95)),
    ],
    "recommendation_hit_rate": [
        (FIRST, 1, 1, 1, 1.0, 1.0),
        (SECOND, 0, 0, 0, None, None),
    ],
    "cold_start_fallback": [
        row
        for user_id in (BOB, EVE)
        for row in [
            (user_id, 1, "p_001", True, 0, 1.0, 5.0, 0.5, 0, 0.5, "casa"),
            (user_id, 2, "p_002", True, 0, 3.0, 0.0, 0.5, 0, 0.5, "moda"),
        ]
    ],
    "known_cold_split": [
        (ANN, 2, True, False, "known"),
        (BOB, 1, True, True, "awaiting_scores"),
        (DEE, 1, False, False, "stale"),
        (EVE, 1, False, True, "new"),
    ],
    "user_prediction_lookup": [
        (ANN, "p_001", False, 1, 1.0, 1.0, 0.5, 1, 0.5, "casa"),
        (ANN, "p_002", False, 1, 1.0, 1.0, 0.5, 0, 0.5, "moda"),
        (BOB, "p_001", True, 1, 1.0, 1.0, 0.5, 0, 0.1, "casa"),
        (BOB, "p_002", False, 1, 1.0, 1.0, 0.5, 0, 0.9, "moda"),
        (DEE, "p_998", False, 1, 1.0, 1.0, 0.5, 0, 1e-9, None),
        (DEE, "p_999", True, 1, 1.0, 1.0, 0.5, 0, 0.2, None),
    ],
    "user_event_history": [
        (ANN, 1, "p_001", "view", MONDAY, 4),
        (ANN, 2, "p_002", "click", after(hours=1), 4),
        (ANN, 3, "p_002", "click", after(hours=1), 4),
        (BOB, 1, "p_002", "Purchase", after(microseconds=-1), 2),
        (BOB, 2, "p_004", None, None, 2),
        (DEE, 1, "", "purchase", MONDAY, 1),
    ],
    "filter_request_validation": [
        (1, True, None),
        (2, True, None),
        (3, False, "user_id"),
        (4, False, "limit"),
        (5, False, "exclude_product_ids"),
        (6, False, "category_lists"),
        (7, False, "min_popularity_score"),
    ],
    "recommendation_diversity": [
        (ANN, 2, 2, "casa", 0.5, 1),
        (BOB, 2, 2, "casa", 0.5, 0),
        (DEE, 2, 0, None, 0.0, 0),
    ],
    "product_exposure": [
        ("p_001", 4, 2, 4, 3, 1.0),
        ("p_002", 4, 2, 0, 3, 2.0),
        ("p_998", 1, 0, 0, 1, 2.0),
        ("p_999", 1, 0, 1, 1, 1.0),
    ],
    # ANN made two simultaneous requests, clicked twice, and purchased exactly 24 hours after them.
    "recommendation_click_through": [
        (date(2026, 3, 2), False, 1, 2, 0, 1, 0.0, 0.5),
        (date(2026, 3, 2), False, 2, 2, 1, 0, 0.5, 0.0),
        *((date(2026, 3, 2), True, rank, 2, 0, 0, 0.0, 0.0) for rank in (1, 2)),
        *((date(2026, 3, 3), False, rank, 1, 0, 0, 0.0, 0.0) for rank in (1, 2)),
    ],
    "hourly_request_metrics": [
        (MONDAY, 3, 1, 2, 1 / 3, 3, 70 / 3, 30.0, 30.0),
        (after(hours=1), 2, 0, 1, 0.0, 0, 0.0, 0.0, 0.0),
    ],
    "cold_start_by_cohort": [
        (date(2026, 3, 2), 2, 1, 1, 0.5),
        (date(2026, 2, 23), 1, 1, 0, 0.0),
        (None, 1, 1, 1, 1.0),
    ],
    "metrics_log_query": [
        (2, 1, "s", MONDAY, 5, None, None, None),
        (1, 2, "r", MONDAY, None, None, 2.0, None),
    ],
    "counter_deltas": [
        (2, "r", 0.0, False, 3.0, 2.0, 0.0),
        (4, "r", 1.5, True, 20.0, 0.0, 3.0),
    ],
    "load_test_report": [
        (1, "known_users", 4, 3, 1, 0, 13.33, 10.0, 28.0, 14, 2, 7.0, None),
        (1, "cold_start", 1, 1, 0, 1, 50.0, 50.0, 50.0, None, None, None, None),
        (2, "cold_start", 1, 0, 1, *[None] * 8),
    ],
    "load_test_rounds": [
        (1, "known_users", 1, 3, 0, 0, 10.0, 28.0),
        (1, "known_users", 2, 0, 1, 0, None, None),
        (1, "cold_start", 1, 1, 0, 1, 50.0, 50.0),
        (2, "cold_start", 1, 0, 1, 0, None, None),
    ],
    "load_test_compare": [
        (1, 10.0, 50.0, 40.0, 28.0, 50.0, 22.0, True),
        (2, None, None, 0.0, None, None, 0.0, False),
    ],
}

# The training interactions are 1, 2 and 2, so their distinct deciles are 1, 1.2, ..., 2.
_INTERACTIONS_FILTER = f"snapshot_file = '{SECOND}' AND feature = 'interactions'"
EXPECTED_WHERE = {
    ("psi_histogram", _INTERACTIONS_FILTER): [
        (SECOND, "interactions", 1, 1.0, 1.2, 1, 3),
        *((SECOND, "interactions", n, 0.8 + n / 5, 1 + n / 5, 0, 0) for n in (2, 3, 4)),
        (SECOND, "interactions", 5, 1.8, 2.0, 2, 0),
    ],
    ("feature_ecdf", _INTERACTIONS_FILTER): [
        (SECOND, "interactions", 1.0, 1, 3, 1 / 3, 0.75),
        (SECOND, "interactions", 2.0, 2, 0, 1.0, 0.75),
        (SECOND, "interactions", 3.0, 0, 1, 1.0, 1.0),
    ],
    ("filter_selectivity", "checked_rows > 0"): [
        ("category", 2, 1, 0.5),
        ("max_price", 2, 0, 0.0),
        ("min_avg_rating", 2, 1, 0.5),
        ("min_price", 2, 0, 0.0),
    ],
    ("metrics_slo_checks", "scrape_id < 4 AND NOT passed"): [
        *((2, name, False) for name in ("required_metrics", "error_rate")),
        *(
            (3, name, False)
            for name in ("required_metrics", "min_requests", "cold_start_seen")
        ),
        *(
            (n, name, False)
            for n in (2, 3)
            for name in ("p50_available", "p95_available")
        ),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("shop")
    for name, rows in TABLES.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop_dir, name):
    assert_same_rows(QUERIES[name](spark, shop_dir), EXPECTED[name])


@pytest.mark.parametrize(
    ("name", "part"), EXPECTED_WHERE, ids=[n for n, _ in EXPECTED_WHERE]
)
def test_filtered_query_returns_expected_rows(spark, shop_dir, name, part):
    assert_same_rows(
        QUERIES[name](spark, shop_dir).filter(part), EXPECTED_WHERE[name, part]
    )


@pytest.mark.parametrize(
    ("name", "figures"),
    [("approx_coverage_counts", (0, 0, 0)), ("price_quartiles", (None, None))],
)
def test_returns_grand_total_row_without_valid_input_rows(
    spark, make_tables, name, figures
):
    tables = make_tables(
        shop_events=[(None, "p_001")], products=TABLES["products"][-1:]
    )
    assert_same_rows(QUERIES[name](spark, tables.folder), [(True, None, 0, *figures)])
