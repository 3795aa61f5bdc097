"""Evaluate snapshots for drift, decide whether to retrain, and generate alerts."""

from pyspark.sql import DataFrame

from cartcast.functions.snapshot_names import RUN_HASH
from cartcast.functions.sql import array, columns, evaluate_once, struct
from cartcast.operators.evaluation import (
    confusion_count_aggs,
    with_precision_and_recall,
)

_MAX_SUBJECT_LENGTH = 100


def judge_snapshots(drift_report: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one verdict per validly named snapshot, with its five `feature_drift` records.

    Retraining is triggered if precision or recall is too low, or if any feature has drifted.
    """
    record_expr = f"struct({', '.join(drift_report.columns)})"
    drift_with_outcomes = (
        drift_report.groupBy("snapshot_file")
        .agg(*columns(feature_drift=f"sort_array(collect_list({record_expr}))"))
        .selectExpr("*", evaluate_once(RUN_HASH, "run_hash"))
        .filter("run_hash IS NOT NULL")
        .join(outcomes, "snapshot_file", "left")
        .fillna(0, list(confusion_count_aggs()))
    )
    return with_precision_and_recall(drift_with_outcomes).selectExpr(
        "snapshot_file",
        "run_hash",
        "evaluated_rows",
        "positive_labels",
        "predicted_positives",
        "precision_score",
        "recall_score",
        "performance_drift_detected",
        "filter(feature_drift, record -> record.drift_detected).feature AS drifted_features",
        "size(drifted_features) > 0 AS data_drift_detected",
        "performance_drift_detected OR data_drift_detected AS retrain_triggered",
        "feature_drift",
    )


def _alert_struct(
    alert_type: str, condition: str, subject_prefix: str, **details: str
) -> str:
    payload = struct(
        snapshot_file="snapshot_file",
        precision="precision_score",
        recall="recall_score",
        data_drift_detected="data_drift_detected",
        **details,
    )
    return struct(
        alert_type=f"'{alert_type}'",
        is_due=condition,
        subject=f"left(concat('{subject_prefix} ', snapshot_file), {_MAX_SUBJECT_LENGTH})",
        payload=f"to_json({payload})",
    )


def alerts(verdicts: DataFrame) -> DataFrame:
    """Return the 'data_drift' and 'retrain' alerts triggered by each verdict."""
    candidates = array(
        [
            _alert_struct(
                "data_drift",
                "data_drift_detected",
                "Features have drifted in",
                feature_drift="feature_drift",
            ),
            _alert_struct(
                "retrain",
                "retrain_triggered",
                "Retraining is due after",
                performance_drift_detected="performance_drift_detected",
                retrain_triggered="retrain_triggered",
            ),
        ]
    )
    return (
        verdicts.selectExpr("*", f"inline({candidates})")
        .filter("is_due")
        .select(
            "snapshot_file",
            "alert_type",
            "precision_score",
            "recall_score",
            "performance_drift_detected",
            "data_drift_detected",
            "subject",
            "payload",
        )
    )
