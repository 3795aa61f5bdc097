"""Small versions of every input table, populated with edge-case rows.

All data is synthetic, including the deliberately corrupted files, request bodies,
log lines and metric scrapes.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from cartcast.schemas import FEATURES
from tests.support import utc

NAN, INF = float("nan"), float("inf")
START = utc(2026, 3, 1, 22, 58)

COLD_START_USER = "u_0001"
USERS = [f"u_{number:04d}" for number in range(2, 14)] + ["u_123456"]
EDGE_CASE_USER_IDS = [
    None,
    "",
    " u_0002",
    "U_0002",
    "u_0002\n",
    "u_٠٠٠٢",
    'u,"x"\r\ny',
    "#u\\",
    "u_12",
]

PRODUCTS = [
    *(
        (
            f"p_{n:03d}",
            ("casa", "moda", "livros")[n % 3],
            9.5 + 7 * n,
            3 + n % 5 / 2,
            n % 7 / 7,
        )
        for n in range(14)
    ),
    ("p_020", "moda", 30.0, 4.0, 0.5),
    ("p_021", "moda", 30.0, 4.0, 0.5),
    ("p_021", "moda", 30.0, 4.0, 0.5),
    ("p_022", None, 12.0, 0.0, 1.0),
    ("p_023", "Moda", 1e-7, 5.0, 0.0),
    ("p_024", "", 15.0, 2.0, 0.25),
    ("p_025", ' decoração, "nova"\n', 44.0, 1.0, 0.75),
    ("p_030", "beleza", NAN, 4.0, 0.5),
    ("p_031", "beleza", 0.0, 5.5, None),
    ("p_032", "esporte", INF, None, -0.1),
    ("p_033", "esporte", None, NAN, 0.9),
]
PRODUCT_IDS = sorted({row[0] for row in PRODUCTS})
EDGE_CASE_PRODUCT_IDS = [None, "", "p_999", "P_001", "p_001 "]

SNAPSHOT_FILES = [
    "predictions_20260101000000.csv",
    "predictions_20260230000000_00000000.csv",
    "predictions_20260301230000_0a1b2c3d.csv",
    "predictions_20260302060000_0a1b2c3d.csv",
    "predictions_20260305000000_ffffffff.csv",
    "predictions_20260306000000_FFFFFFFF.csv",
    "predictions_20260307000000_12345678.csv\n",
]


def model(version: int, status: str, coefs, intercept: float = -0.8) -> tuple:
    scaler = [(2.0, 3.0), (50.0, 30.0), (3.8, 0.9), (0.4, 0.3), (0.4, 0.5)]
    weights = [
        {"feature": name, "mean": mean, "std": std, "coef": coef}
        for name, (mean, std), coef in zip(FEATURES, scaler, coefs, strict=True)
    ]
    random.Random(version).shuffle(weights)
    return version, "same-tag", status, START, intercept, weights


MODELS = [
    model(4, "Approved", (0.4, 0.1, -0.2, 0.6, -0.3)),
    model(2, "Rejected", (0.9, -0.1, 0.3, 0.35, 0.45)),
    model(7, "Approved", (0.0, 0.0, 0.0, 0.0, 0.0)),
    model(9, "approved", (2.0, -0.3, 0.1, 0.1, 0.2)),
]


def _random_timestamp(rng: random.Random, hours: float = 200):
    return START + timedelta(microseconds=rng.randrange(int(hours * 3600e6)))


def _make_events(rng: random.Random) -> list:
    users = [COLD_START_USER] * 12 + USERS + EDGE_CASE_USER_IDS
    types = ["view"] * 4 + [
        "click",
        "add_to_cart",
        "purchase",
        "purchase",
        "Purchase",
        "",
        None,
    ]
    rows = [
        (
            rng.choice(users),
            rng.choice(PRODUCT_IDS + EDGE_CASE_PRODUCT_IDS),
            rng.choice(types),
            rng.choice(
                [_random_timestamp(rng)] * 6
                + [None, START, utc(1969, 12, 31, 23, 59, 59, 5)]
            ),
        )
        for _ in range(700)
    ]
    orphan_rows = [("u_0050", "p_999", "purchase", utc(2026, 3, 1, 23))]
    tied_rows = [("u_0051", "p_000", "view", None), ("u_0051", "p_001", "view", None)]
    time_gap_rows = [
        ("u_0052", "p_000", "view", utc(2260, 1, 1)),
        ("u_0052", "p_001", "view", START),
    ]
    return rows + rows[:20] + orphan_rows + tied_rows + time_gap_rows


def _make_event_file_lines() -> list:
    header = "user_id,product_id,event_type,event_time"
    files = {
        "plain.csv": [
            header,
            "u_0001,p_001,view,2026-03-01T10:00:00Z",
            "u_0001,p_001,view,2026-03-01T10:00:00Z",
            "",
            "\r",
            " u_0002 ,p_001,,2026-02-30T10:00:00Z",
            '"u,3","p""4",click,2026-03-01T24:00:00Z',
            '"",p_001,view,',
            "u_0002,p_001,view,2026-03-01 10:00:00",
            'u_0002,p"1,view,',
            '"u_0002"x,p_001,view,',
            'u_0002,p_001,view,"cut',
            "u_0002,p_001,view",
            "u_0002,p_001,view,,",
            f'u_0002,p_001,"{"long, " * 20000}",',
            header,
        ],
        "marked.csv": [
            '\N{BOM}"event_type",note,product_id,user_id,user_id\r',
            "view,,p_1,a,b\r",
        ],
        "misnamed.csv": [
            "User_Id,product_id,event_type",
            "u_0001,p_001,view",
            '"broken',
        ],
        "headless.csv": ["u_0001,p_001,view", "u_0002,p_001,view"],
        "blank_header.csv": ["", header],
        "header_only.csv": [header],
    }
    return [
        (name, 3 * n - 2, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]


def _make_prediction(rng: random.Random, user, product, numeric_type=float) -> list:
    features = (
        rng.choice([9.5, 16.5, 30, 77.25, 950]),
        rng.randrange(6),
        rng.randrange(5) / 4,
    )
    score = rng.choice([0, 0.05, 0.5, 0.5, 0.95, 1, 1e-9, round(rng.random(), 9)])
    values = [numeric_type(str(value)) for value in (*features, score)]
    return [
        user,
        product,
        False,
        rng.randrange(4),
        *values[:3],
        rng.randrange(2),
        values[3],
    ]


def _make_snapshots(rng: random.Random) -> list:
    edge_cases_by_column = {
        0: EDGE_CASE_USER_IDS,
        1: EDGE_CASE_PRODUCT_IDS,
        2: [None, True],
        3: [None, -1],
        4: [None, NAN, INF, 0.0, 12.0000000005],
        5: [None, NAN, 5.1],
        6: [None, -0.1],
        7: [None, 2],
        8: [None, NAN, 1.5, -INF, 0.1234567895],
    }
    files = {}
    for name in SNAPSHOT_FILES:
        pairs = [
            (user, product)
            for user in [COLD_START_USER, *USERS[:3]]
            for product in PRODUCT_IDS[:13]
        ]
        rows = [
            _make_prediction(rng, *pair)
            for pair in pairs + [(COLD_START_USER, "p_001")] * 25
        ]
        for row in rng.sample(rows, 25):
            column = rng.choice(list(edge_cases_by_column))
            row[column] = rng.choice(edge_cases_by_column[column])
        files[name] = rows + rows[:5]
    files[SNAPSHOT_FILES[3]] = files[SNAPSHOT_FILES[2]][::-1]
    files[SNAPSHOT_FILES[4]] += files[SNAPSHOT_FILES[3]][:40]
    files["predictions_20260102000000_aaaaaaaa.csv"] = [[None] * 9]
    files["predictions_20260103000000_bbbbbbbb.csv"] = [
        _make_prediction(rng, "u_7777", "p_001")
    ]
    return [
        (name, 2 * n, *row)
        for name, rows in files.items()
        for n, row in enumerate(rows)
    ]


def _make_serving_predictions(rng: random.Random) -> list:
    products_by_user = {
        user: PRODUCT_IDS + ["p_999"]
        for user in [COLD_START_USER, *USERS[:4], "U_0002"]
    }
    products_by_user |= {USERS[4]: ["p_022", "p_998"], USERS[5]: PRODUCT_IDS[:3]}
    rows = [
        _make_prediction(rng, u, p, Decimal)
        for u, products in products_by_user.items()
        for p in products
    ]
    for row in rows:
        row[2] = (row[0], row[1]) in [
            (USERS[0], "p_000"),
            (USERS[1], "p_001"),
            (COLD_START_USER, "p_005"),
        ]
    return rows


def _make_filter_request(rng: random.Random) -> dict:
    choices = {
        "result_limit": [1, 3, 12, 2**31 - 1, 3, 5, 0],
        "exclude_product_ids": [
            [],
            ["p_001", "p_001", "p_022"],
            ["p_777"],
            ["p_006"],
            [None],
        ],
        "category": ["moda", " casa\t", "livros", "beleza", "", "Moda"],
        "categories": [[], ["casa", "moda"], ["livros"], ["moda"], [" moda"]],
        "exclude_categories": [[], ["casa"], ["moda", "moda"], ["livros"], [None]],
        "min_price": [0.0, -5.0, 16.5, 30.0, NAN],
        "max_price": [16.5, 77.25, INF, 100.0],
        "min_avg_rating": [0.0, 3.0, 5.0, 2.0, 5.5],
        "min_popularity_score": [0.0, 0.5, 1.0, 0.25, -0.1],
        "min_recommendation_score": [0.0, 0.5, 1e-9, 0.05, NAN],
        "only_affinity_match": [True, False],
        "exclude_cold_start": [True, False],
    }
    names = rng.sample(list(choices), rng.randrange(4))
    filters = {name: rng.choice(choices[name]) for name in names}
    return {
        "user_id": rng.choice([COLD_START_USER] * 25 + USERS * 4 + EDGE_CASE_USER_IDS),
        **filters,
    }


def _make_api_requests(rng: random.Random) -> list:
    users = (
        [COLD_START_USER] * 15
        + USERS
        + EDGE_CASE_USER_IDS
        + ["u_0050", "u_0051", "u_9999"]
    )
    bodies = [
        json.dumps(_make_filter_request(rng)).replace("result_limit", "limit")
        for _ in range(60)
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        '[{"user_id": "u_0001"}]',
        "{'user_id': 'u_0001'}",
        "{}",
    ]
    bodies += ['{"user_id": "u_0001"} x', '{"user_id": "u_0001",}', '{"user_id": 1234}']
    edge_case_values = [
        "5.0",
        '"5"',
        "true",
        "1e1",
        "[]",
        '["moda", 1]',
        "{}",
        "0",
        "0.0",
        '""',
        '"false"',
    ]
    bodies += [
        f' {{"user_id": "u_\\u0030001", "context": {{"limit": -1}}, "{key}": {value}}}\n'
        for key in (
            "limit",
            "category",
            "categories",
            "min_price",
            "only_affinity_match",
            "Limit",
        )
        for value in [*edge_case_values, "null"]
    ]
    requests = [("GET", user, None) for user in users] + [
        ("POST", None, body) for body in bodies
    ]
    rows = [
        (n, _random_timestamp(rng), *request)
        for n, request in enumerate([*requests, ("get", "u_4444", None)])
    ]
    return rows + rows[::5]


def _make_request_log(rng: random.Random) -> list:
    def make_entry(entry_id: int, replica: str, latencies: list) -> tuple:
        timestamp = rng.choice(
            [START, _random_timestamp(rng, 2), _random_timestamp(rng, 2)]
        )
        user = rng.choice(
            [COLD_START_USER] * 10 + USERS + EDGE_CASE_USER_IDS + ["u_0051", "u_9999"]
        )
        flags = [rng.choice([True, False, False, None]) for _ in range(2)]
        return (
            entry_id,
            replica,
            timestamp,
            rng.choice("ab"),
            user,
            rng.choice(latencies),
            *flags,
        )

    rows = [
        make_entry(
            entry_id,
            rng.choice("AAAAaB"),
            [rng.expovariate(0.05)] * 5 + [12.5, None, NAN, INF],
        )
        for entry_id in rng.sample(range(1000), 400)
    ]
    null_latency_row = (
        1001,
        "silent",
        utc(1969, 12, 31, 23, 59, 59, 5),
        "a",
        None,
        None,
        True,
        None,
    )
    return [*rows, *rows[:30], *[rows[0]] * 60, null_latency_row]


def _make_log_lines(rng: random.Random) -> list:
    def make_line(event, timestamp="2026-03-25T10:00:00Z", **fields) -> str:
        return json.dumps(
            {"timestamp": timestamp, "level": "INFO", "event": event, **fields}
        )

    metric = "api_request_metric"
    snapshot = "api_metrics_snapshot"
    timestamps = [
        "2026-03-25T07:30:00.5-03:00",
        "2026-03-25T16:15:00.123456+05:45",
        "n/a",
        None,
        5,
    ]
    timestamps += [
        "2026-02-30T10:00:00Z",
        "2026-03-25T10:00:00",
        "2026-03-25T10:00:00.1234567Z",
    ]
    lines = [
        make_line(metric, is_error=flag)
        for flag in [True] * 7 + [False, "true", 1, None]
    ]
    lines += [
        make_line(metric, "2026-03-25T11:00:00Z", is_error=True, latency_ms=12)
    ] * 5
    lines += [make_line(metric, timestamp, is_error=True) for timestamp in timestamps]
    lines += [make_line(event) for event in ("", None, 7, " padded ", 'é\n"quoted"')]
    lines += [
        make_line("done", count=v, latency_ms=v, user_id=v) for v in (3, 3.0, "3", [3])
    ]
    lines += [
        make_line(
            snapshot, None, requests_total=n, errors_total=n / 2, latency_p50_ms=n
        )
        for n in range(9)
    ]
    lines += [
        make_line(snapshot).replace("api_", "\\u0061pi_"),
        make_line("x", detail={"event": snapshot}),
    ]
    lines += [
        make_line(snapshot)[:-1],
        make_line(snapshot) + "}",
        make_line(metric, latency_ms=NAN),
    ]
    lines += ["", "[]", "204"]
    lines += [
        "Traceback (most recent call last):",
        make_line(metric).replace("event", "Event"),
    ]
    return [
        (n, "A", rng.choice([START, _random_timestamp(rng)]), text)
        for n, text in enumerate(lines)
    ]


def _make_text_payload(rng: random.Random) -> str | None:
    names = ["requests_total", "errors_total", "cold_start_total"] * 3
    names += ["latency_avg_ms", "latency_ms_count", "latency_ms_sum"]
    names += ['latency_ms{quantile="0.5"}', 'x{a="b c",quantile="0.95"}']
    names += ["Requests_total", "errors_total ", 'errors_total{code="500"}']
    values = ["0", "3", "6.0", "12.", "4e1", "1.2E+2", "+77"]
    values += ["NaN", "+Inf", "1e999", "0x10", "5d", ""]
    lines = [
        f"{rng.choice(['', '', '', ' \t', '# '])}recommendations_api_{name} {rng.choice(values)}"
        for name in rng.sample(names, 15)
    ]
    payload = rng.choice(["\n", "\r\n", " \n\n"]).join(lines)
    return rng.choice([payload] * 8 + [None, "<html>busy 503</html>"])


def _make_series_payloads() -> list:
    names = ["requests.total", "errors.total", "cold_start.total"]
    names += ["latency.avg_ms", "latency.p50_ms", "latency.p95_ms"]
    point = {"timestamp": 1, "value": 0}
    valid = [
        {"metric": f"recommendations_api.{n}", "type": 3, "points": [point]}
        for n in names
    ]
    extras = [{**valid[0], "type": metric_type} for metric_type in (3, 1.0, "1", True)]
    extras += [
        {**valid[0], "points": p} for p in ([], point, [{"value": 1}, point], [None])
    ]
    payloads = [{"series": [*valid, extra]} for extra in [*extras, None, 5, {}]]
    payloads += [
        {"series": value} for value in (valid[2:], [], None, "x", valid[0])
    ] + [valid, {}]
    return [*map(json.dumps, payloads), json.dumps({"series": valid})[:-1], None]


def _make_metric_scrapes(rng: random.Random) -> list:
    def make_labels() -> tuple:
        session = rng.choice(["known_users", "cold_start"])
        phase = rng.choice(["before", "after"])
        return rng.choice([(None, None, None), (rng.randrange(4), session, phase)])

    payloads = [("text", _make_text_payload(rng)) for _ in range(120)]
    payloads += [("series", payload) for payload in _make_series_payloads()]
    return [
        (
            n,
            rng.choice("AAAB"),
            rng.choice([START, _random_timestamp(rng)]),
            fmt,
            *make_labels(),
            payload,
        )
        for n, (fmt, payload) in enumerate(payloads)
    ]


def _make_load_test_results(rng: random.Random) -> list:
    def make_result(test_id: int, session: str, status: int) -> tuple:
        latency = rng.choice([rng.uniform(5, 90)] * 9 + [NAN, INF])
        is_cold_start = (
            (session == "cold_start") != (rng.random() < 0.02)
            if status == 200
            else None
        )
        return (
            test_id,
            session,
            rng.randrange(1, 3),
            COLD_START_USER,
            status,
            latency,
            is_cold_start,
            "",
        )

    sessions = ["known_users", "cold_start", "cold_start", "Cold_start"]
    test_ids = [0, 0, 0, 1, 2, 3]
    statuses = [200] * 4 + [0, 504]
    rows = [
        make_result(*map(rng.choice, (test_ids, sessions, statuses)))
        for _ in range(200)
    ]
    return [
        *rows,
        *rows[:10],
        make_result(8, "known_users", 200),
        make_result(9, "cold_start", 0),
    ]


def build_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "shop_events": _make_events(rng),
        "event_file_lines": _make_event_file_lines(),
        "products": PRODUCTS,
        "model_versions": MODELS,
        "prediction_snapshots": _make_snapshots(rng),
        "serving_predictions": _make_serving_predictions(rng),
        "api_requests": _make_api_requests(rng),
        "filter_requests": [
            {"request_id": n, **_make_filter_request(rng)} for n in range(250)
        ],
        "request_log": _make_request_log(rng),
        "api_log_lines": _make_log_lines(rng),
        "metric_scrapes": _make_metric_scrapes(rng),
        "load_test_results": _make_load_test_results(rng),
    }
