"""Training, evaluation and scoring of purchase propensity models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.sql import aliased, columns
from cartcast.jobs.cycle import CYCLE_SUMMARY_SCHEMA, run_cycle
from cartcast.jobs.deploy import deploy_first_model, promote_models
from cartcast.jobs.predict import batch_predict, rescore_changed, score_versions
from cartcast.jobs.serving_table import ServingTable
from cartcast.jobs.train import train_model
from cartcast.operators.catalog import Catalog
from cartcast.operators.evaluation import compare_versions, predicts_purchase
from cartcast.operators.events import observed_pairs
from cartcast.operators.features import FeatureGrid, training_rows
from cartcast.operators.scoring import top_n_products, explode_ranked_items, with_score
from cartcast.operators.serving_changes import decimals_to_doubles
from cartcast.operators.split import stratified_split
from cartcast.operators.training import fit_model
from cartcast.plans.features import training_dataset
from cartcast.schemas import MODEL_VERSIONS, PAIR_KEY, Schema
from cartcast.sources.formats import from_records
from cartcast.sources.registry import ModelRegistry, collect_model_versions
from cartcast.sources.scratch import materialize, new_scratch_path
from cartcast.sources.snapshots import read_snapshot
from cartcast.sources.tables import Tables

_TRAINING_SUMMARY_SCHEMA: Schema = {
    "model_version": "bigint",
    "validated_rows": "bigint",
    "rejected_rows": "bigint",
    "positive_labels": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "accuracy": "double",
    "roc_auc": "double",
    "intercept": "double",
    "features": MODEL_VERSIONS["features"],
}
_MODEL_TERMS_SCHEMA: Schema = {
    "feature": "string",
    "mean": "double",
    "std": "double",
    "coef": "double",
}


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model version, returning one row of counts, metrics and parameters."""
    run = train_model(
        Tables(spark, data_dir), new_scratch_path(spark, "train"), "candidate"
    )
    return from_records(
        spark, [run.version.to_record() | run.metrics], _TRAINING_SUMMARY_SCHEMA
    )


def first_deployment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, register and deploy the initial model from events and catalog; return a summary row."""
    output_path = new_scratch_path(spark, "deploy")
    run = deploy_first_model(Tables(spark, data_dir), output_path).training
    schema = {
        "model_version": "bigint",
        "approval_status": "string",
        **_TRAINING_SUMMARY_SCHEMA,
    }
    serving_stats = decimals_to_doubles(ServingTable(output_path).read()).agg(
        *columns(
            user_count="count(DISTINCT user_id)",
            product_count="count(DISTINCT product_id)",
            prediction_rows="count(*)",
            min_score="min(recommendation_score)",
            mean_score="avg(recommendation_score)",
            max_score="max(recommendation_score)",
        )
    )
    summary = run.version.to_record() | run.metrics | serving_stats.first().asDict()
    summary_df = from_records(spark, [summary], schema | dict(serving_stats.dtypes))
    return summary_df.drop("positive_labels", "train_rows")


def promote_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve all pending versions, deploy the best approved one and return a row per version."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "promote")
    promotion = promote_models(tables, output_path)
    previous_statuses = tables.model_versions.selectExpr(
        "model_version", "approval_status AS previous_status"
    )
    stats_expr = "struct(count(*) AS size, avg(double(recommendation_score)) AS mean)"
    score_stats = promotion.scores.groupBy("model_version").agg(
        *columns(scored=stats_expr)
    )
    return (
        promotion.comparison.join(previous_statuses, "model_version")
        .join(score_stats, "model_version", "left")
        .withColumn(
            "served", ServingTable(output_path).read().selectExpr(stats_expr).scalar()
        )
        .selectExpr(
            "model_version",
            "previous_status",
            "approval_status",
            "roc_auc",
            *aliased(
                is_served="is_best",
                scored_rows="coalesce(scored.size, 0)",
                mean_score="scored.mean",
                served_rows="if(is_best, served.size, NULL)",
                served_mean_score="if(is_best, served.mean, NULL)",
            ),
        )
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all user-product pairs as a dry run, without writing any output."""
    tables = Tables(spark, data_dir)
    grid = FeatureGrid(observed_pairs(tables.shop_events), Catalog(tables.products))
    return with_score(grid.rows(), tables.served_model().model)


def batch_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all user-product pairs, publish the predictions and return the written snapshot."""
    run = batch_predict(Tables(spark, data_dir), new_scratch_path(spark, "predict"))
    return read_snapshot(run.snapshot)


def predict_monitor_retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring and monitoring, retrain if needed and return a summary row."""
    summary = run_cycle(
        Tables(spark, data_dir), new_scratch_path(spark, "cycle"), "first"
    )
    return from_records(spark, [summary], CYCLE_SUMMARY_SCHEMA)


def fit_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the full training dataset and return its parameters, one row per term."""
    model = fit_model(materialize(training_dataset(spark, data_dir).drop(*PAIR_KEY)))
    terms = [
        *map(asdict, model.features),
        {"feature": "intercept", "coef": model.intercept},
    ]
    return from_records(spark, terms, _MODEL_TERMS_SCHEMA).withColumnRenamed(
        "feature", "term"
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled pair with a model fitted on the 'train' split only."""
    split_dataset = stratified_split(materialize(training_dataset(spark, data_dir)))
    model = fit_model(split_dataset.filter("split_side = 'train'"))
    return with_score(split_dataset, model).selectExpr(
        *PAIR_KEY,
        "purchased",
        "split_side",
        "recommendation_score AS purchase_proba",
        f"int({predicts_purchase()}) AS predicted_purchase",
    )


def retrained_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and return the top 10 products for each known user."""
    tables = Tables(spark, data_dir)
    pairs = materialize(observed_pairs(tables.shop_events))
    catalog = Catalog(tables.products)
    model = fit_model(materialize(training_rows(pairs, catalog).drop(*PAIR_KEY)))
    ranked = explode_ranked_items(top_n_products(pairs, catalog, model))
    return ranked.select("user_id", "item_rank", "product_id", "recommendation_score")


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered models on current labelled pairs and flag the best approved one."""
    registry = Tables(spark, data_dir).model_versions
    training = training_dataset(spark, data_dir)
    return compare_versions(training, registry, collect_model_versions(registry))


def model_artifact_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model and model card; return per-feature scaling and coefficients."""
    registry = ModelRegistry(new_scratch_path(spark, "models"))
    registry.register_all(Tables(spark, data_dir).model_versions)
    return (
        registry.as_table()
        .selectExpr("*", "posexplode(features) AS (place, weight)")
        .selectExpr(
            "model_version",
            "weight.feature",
            "place + 1 AS feature_position",
            "weight.mean",
            "weight.std",
            "weight.coef",
            "intercept",
            "weight.coef / weight.std AS unit_coef",
        )
    )


def versioned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of every approved model version, for promotion or rollback."""
    return score_versions(Tables(spark, data_dir), new_scratch_path(spark, "versions"))


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and upsert the pairs that are new or changed since the serving table was written."""
    rescored = rescore_changed(
        Tables(spark, data_dir), new_scratch_path(spark, "rescore")
    )
    return rescored.predictions.select(*PAIR_KEY, "reason", "recommendation_score")
