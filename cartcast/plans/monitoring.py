"""Model quality and feature drift of published snapshots."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.snapshot_names import new_run_id
from cartcast.jobs.monitor import (
    evaluate_snapshots,
    monitor_snapshots,
    read_reports,
    record_alerts,
)
from cartcast.operators import evaluation
from cartcast.operators.drift import FeatureDrift
from cartcast.operators.drift_sketches import approximate_deciles, approximate_ks
from cartcast.operators.events import observed_pairs
from cartcast.operators.snapshots import latest_run
from cartcast.plans.features import training_dataset
from cartcast.schemas import PAIR_KEY
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.tables import Tables
from cartcast.streaming.snapshots import track_quality, track_stability


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    pairs = observed_pairs(tables.shop_events)
    return evaluation.labelled_predictions(tables.prediction_snapshots, pairs)


def _load_training_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        training_dataset(spark, data_dir),
        Tables(spark, data_dir).prediction_snapshots,
    )


def drift_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all snapshots for drift, write reports and alerts, and return one row per snapshot."""
    drift_results = monitor_snapshots(
        Tables(spark, data_dir), new_scratch_path(spark, "monitor")
    )
    return drift_results.drop("feature_drift")


def monitoring_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monitoring and read back its reports, with timestamps and per-feature details."""
    output_path = new_scratch_path(spark, "reports")
    monitor_snapshots(Tables(spark, data_dir), output_path)
    return read_reports(output_path)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the drift and retraining alerts triggered by the snapshots, without sending them."""
    tables = Tables(spark, data_dir)
    drift_results = evaluate_snapshots(tables, tables.prediction_snapshots)
    return record_alerts(drift_results, new_scratch_path(spark, "alerts"), new_run_id())


def evaluation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest snapshot's predictions to purchase labels by user-product pair."""
    tables = Tables(spark, data_dir)
    latest_snapshot = latest_run(tables.prediction_snapshots)
    return evaluation.labelled_predictions(
        latest_snapshot, observed_pairs(tables.shop_events)
    ).selectExpr(
        "line_no",
        *PAIR_KEY,
        "recommendation_score",
        "purchased AS actual_purchase",
        f"int({evaluation.predicts_purchase()}) AS predicted_purchase",
    )


def snapshot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and exact ROC-AUC per snapshot."""
    metrics = evaluation.classification_metrics(
        _load_labelled_predictions(spark, data_dir), ["snapshot_file"]
    )
    return metrics.drop("evaluated_rows")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per snapshot at thresholds from 5% to 95%."""
    sweep = evaluation.threshold_sweep(
        _load_labelled_predictions(spark, data_dir), ["snapshot_file"]
    )
    return sweep.drop("evaluated_rows", "positive_labels")


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each snapshot's top 10 against the popularity baseline on subsequent purchases."""
    tables = Tables(spark, data_dir)
    return evaluation.hit_rates(tables.prediction_snapshots, tables.shop_events)


def median_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's median in each snapshot with its training median."""
    return FeatureDrift(*_load_training_and_snapshots(spark, data_dir)).median_shift()


def psi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and snapshot rows per training decile bin to locate distribution shifts."""
    return FeatureDrift(*_load_training_and_snapshots(spark, data_dir)).histogram()


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) per snapshot and feature."""
    return FeatureDrift(*_load_training_and_snapshots(spark, data_dir)).stability()


def feature_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's empirical CDF for the training data and each snapshot."""
    return FeatureDrift(*_load_training_and_snapshots(spark, data_dir)).ecdf()


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test per snapshot and feature."""
    return FeatureDrift(*_load_training_and_snapshots(spark, data_dir)).ks_test()


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the median, PSI and KS drift results into one row per snapshot and feature."""
    return FeatureDrift(*_load_training_and_snapshots(spark, data_dir)).report()


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature deciles from sketches of the training data and each snapshot."""
    return approximate_deciles(*_load_training_and_snapshots(spark, data_dir))


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic from sketches, to screen very large snapshots."""
    return approximate_ks(*_load_training_and_snapshots(spark, data_dir))


def stream_snapshot_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track validation counts, precision and recall per run from the snapshot stream."""
    return track_quality(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-quality")
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track PSI per run and feature from the snapshot stream."""
    return track_stability(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-stability")
    )
