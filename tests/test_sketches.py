"""Approximate results must match the exact results within their error bounds."""

import numpy as np
import pytest

from cartcast.operators.drift import FeatureDrift
from cartcast.operators.drift_sketches import KS_TOLERANCE, approximate_ks
from cartcast.plans import inputs, monitoring, service
from cartcast.plans.features_sql import TRAINING_DATASET
from cartcast.plans.inputs_sql import USABLE_EVENTS
from cartcast.plans.monitoring_sql import KS_DRIFT
from cartcast.plans.snapshots_sql import VALID_ROWS
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(value, values, quantile, rank_tolerance):
    values = np.asarray(values)
    assert value in values
    assert (values < value).sum() <= (quantile + rank_tolerance) * len(values) + 1
    assert (values <= value).sum() >= (quantile - rank_tolerance) * len(values) - 1


def test_deciles(spark, folder):
    sources = dict(
        list(run_sql(VALID_ROWS, folder).to_pandas().groupby("snapshot_file"))
    )
    sources["training"] = run_sql(TRAINING_DATASET, folder).to_pandas()
    rows = monitoring.approx_feature_deciles(spark, folder).collect()
    assert len({row[:3] for row in rows}) == len(rows) == len(sources) * 5 * 11
    for row in rows:
        values = sources[row.source][row.feature]
        assert row.row_count == len(values)
        assert_near_quantile(row.feature_value, values, row.decile / 10, 0.01)
        if row.decile in (0, 10):
            assert row.feature_value == (values.max() if row.decile else values.min())


def test_ks_distance(spark, folder):
    exact = {
        (r["snapshot_file"], r["feature"]): r
        for r in run_sql(KS_DRIFT, folder).to_pylist()
    }
    rows = monitoring.approx_ks_drift(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        expected = exact[row[:2]]
        n = expected["training_rows"]
        m = expected["prediction_rows"]
        assert row.ks_estimate == pytest.approx(
            expected["ks_statistic"], abs=KS_TOLERANCE
        )
        assert row.critical_value == pytest.approx(1.3581 * ((n + m) / (n * m)) ** 0.5)
        assert row.verdict != (
            "stable" if expected["ks_statistic"] > row.critical_value else "drift"
        )


def test_ks_distance_with_high_cardinality_features(spark):
    def generate_sample(power: float):
        return spark.range(100_000).selectExpr(
            "'run' AS snapshot_file",
            "'u' AS user_id",
            "'p' AS product_id",
            "0.5D AS recommendation_score",
            "id % 3 AS interactions",
            f"1 + pow(rand(1), {power}) AS price",
            f"if(id % 3 = 0, 2 * {power}, 5 * rand(2)) AS avg_rating",
            "rand(3) AS popularity_score",
            "0 AS user_affinity_match",
        )

    samples = generate_sample(1.0), generate_sample(1.1)
    rows = (
        approximate_ks(*samples)
        .join(FeatureDrift(*samples).ks_test(), "feature")
        .collect()
    )
    assert {row.feature for row in rows if row.verdict == "drift"} == {
        "price",
        "avg_rating",
    }
    for row in rows:
        assert row.ks_estimate == pytest.approx(row.ks_statistic, abs=KS_TOLERANCE)


def test_latency_quantiles(spark, folder):
    groups = run_sql(
        """SELECT make_timestamp(epoch_us(logged_at))::DATE AS day, event_name,
                  list(latency_ms) AS latencies
           FROM (SELECT DISTINCT * FROM request_log) WHERE isfinite(latency_ms) GROUP BY ALL""",
        folder,
    )
    exact = {(g["day"], g["event_name"]): g["latencies"] for g in groups.to_pylist()}
    rows = service.approx_latency_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        assert row.latency_count == len(exact[row[:2]])
        assert_near_quantile(row.latency_p50_ms, exact[row[:2]], 0.5, 0.005)
        assert_near_quantile(row.latency_p95_ms, exact[row[:2]], 0.95, 0.005)


def test_distinct_counts(spark, folder):
    counts = run_sql(
        f"""SELECT grouping(day) = 1, day, count(*), count(DISTINCT user_id),
                   count(DISTINCT product_id), count(DISTINCT (user_id, product_id))
            FROM (SELECT *, make_timestamp(epoch_us(event_time))::DATE AS day
                  FROM ({USABLE_EVENTS}))
            GROUP BY ROLLUP (day)""",
        folder,
    )
    exact = {
        row[:2]: row
        for row in (tuple(record.values()) for record in counts.to_pylist())
    }
    rows = inputs.approx_coverage_counts(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.event_count == exact[row[:2]][2]
        assert row[3:] == pytest.approx(exact[row[:2]][3:], rel=0.05, abs=2)
