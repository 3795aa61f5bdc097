import json
import math

import numpy as np
import pandas as pd
import pytest

from cartcast.errors import InvalidDataError
from cartcast.jobs.monitor import monitor_snapshots, read_reports
from cartcast.operators.drift import FeatureDrift
from cartcast.operators.evaluation import classification_metrics
from cartcast.plans import monitoring, monitoring_sql
from cartcast.schemas import FEATURES
from cartcast.sources.tables import Tables
from tests.odd_tables import SNAPSHOT_FILES
from tests.support import assert_same_rows, run_sql, utc

SNAPSHOT_FILE = "predictions_20260301000000_0123abcd.csv"


def test_classification_metrics_give_ties_half_credit_in_auc(spark):
    df = spark.sql(
        """FROM VALUES ('a', 1, 0.9D), ('a', 1, 0.5D), ('a', 0, 0.5D), ('a', 0, 0.7D), ('b', 0, 0D)
           t(run, purchased, recommendation_score)"""
    )
    expected = [
        ("a", 4, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.625),
        ("b", 1, 0, 0, 0, 1, 1.0, 0.0, 0.0, None),
    ]
    assert_same_rows(classification_metrics(df, ["run"]), expected)


def sample_features(seed: int, size: int, shift: float) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    return pd.DataFrame(
        {
            "interactions": rng.poisson(2 + 3 * shift, size),
            "price": rng.lognormal(3 + shift / 10, 1 + shift, size),
            "avg_rating": np.full(size, 4.0 - shift),
            "popularity_score": rng.random(size),
            "user_affinity_match": rng.binomial(1, 0.3 + shift / 2, size),
        }
    ).assign(
        snapshot_file=SNAPSHOT_FILE,
        user_id="u",
        product_id="p",
        recommendation_score=0.5,
    )


def test_drift_metrics_match_numpy(spark, either_plan):
    training = sample_features(1, 404, 0)
    predicted = sample_features(2, 300, 1)
    drift = FeatureDrift(
        spark.createDataFrame(training), spark.createDataFrame(predicted)
    )
    report = {row.feature: row for row in drift.report().collect()}
    for feature in FEATURES:
        samples = [np.sort(pdf[feature]) for pdf in (training, predicted)]
        edges = np.unique(np.quantile(samples[0], np.linspace(0, 1, 11)))
        e, a = (np.maximum(np.histogram(x, edges)[0] / len(x), 1e-6) for x in samples)
        cdfs = [
            np.searchsorted(x, np.concatenate(samples), "right") / len(x)
            for x in samples
        ]
        row = report[feature]
        medians = [row.training_median, row.prediction_median]
        assert medians == pytest.approx([np.median(x) for x in samples])
        assert row.psi == pytest.approx(((a - e) * np.log(a / e)).sum())
        assert row.ks_statistic == pytest.approx(np.abs(cdfs[0] - cdfs[1]).max())
    assert [name for name in FEATURES if not report[name].drift_detected] == [
        "popularity_score"
    ]
    # Cross-check the p-value using the alternative series for the Kolmogorov distribution.
    scaled_ks = report["popularity_score"].ks_statistic * math.sqrt(404 * 300 / 704)
    series = sum(
        math.exp(-((k * math.pi / scaled_ks) ** 2) / 8) for k in range(1, 99, 2)
    )
    expected = 1 - math.sqrt(2 * math.pi) / scaled_ks * series
    assert report["popularity_score"].ks_p_value == pytest.approx(expected)


def test_drift_report_requires_training_rows(spark, make_tables):
    data_dir = make_tables(shop_events=[], products=[], prediction_snapshots=[]).folder
    with pytest.raises(InvalidDataError, match="training rows"):
        monitoring.feature_drift_report(spark, data_dir)


def test_healthy_snapshot_raises_no_alert(make_tables, output):
    tables = make_tables(
        shop_events=[("u_1", "p_1", "purchase"), ("u_2", "p_2", "view")],
        products=[("p_1", "livros", 10.0, 4.0, 0.8), ("p_2", "moda", 20.0, 3.5, 0.2)],
        prediction_snapshots=[
            (SNAPSHOT_FILE, 1, "u_1", "p_1", False, 1, 10.0, 4.0, 0.8, 1, 0.9),
            (SNAPSHOT_FILE, 2, "u_2", "p_2", False, 1, 20.0, 3.5, 0.2, 1, 0.1),
        ],
    )
    result_df = monitor_snapshots(tables, output, SNAPSHOT_FILE, strict=True).drop(
        "feature_drift"
    )
    assert_same_rows(
        result_df,
        [(SNAPSHOT_FILE, "0123abcd", 2, 1, 1, 1.0, 1.0, False, [], False, False)],
    )
    assert read_reports(output).count() == 1
    assert tables.spark.read.parquet((output / "alerts").path).isEmpty()


def test_monitoring_writes_report_per_snapshot_and_keeps_history(
    spark, odd_dir, output
):
    tables = Tables(spark, odd_dir)
    snapshot_count = monitor_snapshots(
        tables, output, monitored_at=utc(2026, 4, 1)
    ).count()
    monitor_snapshots(tables, output, SNAPSHOT_FILES[2], monitored_at=utc(2026, 4, 2))
    report_names = [report.name for report in (output / "reports").children()]
    assert len(report_names) == snapshot_count + 1
    assert (
        "model_performance_0a1b2c3d_20260301230000_20260402000000.parquet"
        in report_names
    )
    reports = read_reports(output).toArrow().to_pylist()
    assert {report["monitored_at"] for report in reports} == {
        utc(2026, 4, 1),
        utc(2026, 4, 2),
    }
    for report in reports:
        details = json.loads(report["feature_drift_details"])
        assert [record["feature"] for record in details] == sorted(FEATURES)
    quarantined_df = spark.read.parquet(
        (output / "quarantine/invalid_predictions").path
    )
    assert quarantined_df.selectExpr("min(size(reasons))").first()[0] == 1


@pytest.mark.parametrize(
    ("snapshot_file", "strict"),
    [
        (SNAPSHOT_FILES[0], False),
        (SNAPSHOT_FILE, False),
        ("predictions_20260102000000_aaaaaaaa.csv", False),
        (SNAPSHOT_FILES[2], True),
    ],
    ids=["badly named", "absent", "no valid row", "some invalid rows in strict mode"],
)
def test_invalid_snapshots_are_rejected(spark, odd_dir, output, snapshot_file, strict):
    with pytest.raises(InvalidDataError):
        monitor_snapshots(Tables(spark, odd_dir), output, snapshot_file, strict)
    assert not (output / "reports").exists()


def test_alerts_match_monitoring_results(spark, sample_dir):
    results = run_sql(monitoring_sql.DRIFT_MONITOR_JOB, sample_dir).to_pylist()
    drift_records = run_sql(monitoring_sql.FEATURE_DRIFT_REPORT, sample_dir).to_pylist()
    flags = {"data_drift": "data_drift_detected", "retrain": "retrain_triggered"}
    expected = {
        (r["snapshot_file"], kind): r
        for r in results
        for kind in flags
        if r[flags[kind]]
    }
    alerts = monitoring.drift_alerts(spark, sample_dir).collect()
    assert sorted(alert[:2] for alert in alerts) == sorted(expected)
    assert len({alert.subject for alert in alerts}) == len(alerts)
    for alert in alerts:
        result = expected[alert[:2]]
        payload = json.loads(alert.payload)
        assert 0 < len(alert.subject) <= 100
        assert (
            payload["precision"] == alert.precision_score == result["precision_score"]
        )
        assert payload["recall"] == alert.recall_score == result["recall_score"]
        assert payload[flags[alert.alert_type]] is True
        if alert.alert_type == "data_drift":
            expected_drift = [
                r for r in drift_records if r["snapshot_file"] == alert.snapshot_file
            ]
            assert_same_rows(payload["feature_drift"], expected_drift)
