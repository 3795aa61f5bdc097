"""Interaction counts, category affinity and the model's feature tables."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.quarantine import require_no_invalid_rows
from cartcast.operators import affinity, features, split, training
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import (
    aggregate_pairs,
    observed_pairs,
    pair_counts_by_type,
)
from cartcast.operators.serving import distinct_users
from cartcast.schemas import PAIR_KEY
from cartcast.sources.registry import served_model
from cartcast.sources.scratch import materialize, new_scratch_path
from cartcast.sources.tables import Tables
from cartcast.streaming.events import track_pairs


def pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user-product pair, in total and by event type."""
    return pair_counts_by_type(Tables(spark, data_dir).shop_events)


def stream_pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update interaction counts and purchase labels per pair from the event stream."""
    return track_pairs(Tables(spark, data_dir), new_scratch_path(spark, "stream-pairs"))


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and product category, with each category's share of the user's total."""
    tables = Tables(spark, data_dir)
    return affinity.category_shares(
        observed_pairs(tables.shop_events), Catalog(tables.products)
    )


def user_top_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top category, from which the affinity feature is derived."""
    tables = Tables(spark, data_dir)
    return affinity.top_affinity(
        observed_pairs(tables.shop_events), Catalog(tables.products)
    )


def affinity_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top category by all events, by purchases and by recency-weighted events."""
    tables = Tables(spark, data_dir)
    return affinity.affinity_variants(tables.shop_events, Catalog(tables.products))


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five features and the purchase label for every observed pair with a valid product."""
    tables = Tables(spark, data_dir)
    return features.training_rows(
        observed_pairs(tables.shop_events), Catalog(tables.products)
    )


def feature_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """The observed pairs that cannot become training rows, and why. `strict` fails on any."""
    tables = Tables(spark, data_dir)
    pairs = aggregate_pairs(tables.shop_events)
    rejected = features.rejected_pairs(pairs, Catalog(tables.products))
    if strict:
        require_no_invalid_rows("rejected_pairs", rejected)
    return rejected


def requested_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every filter-request user and valid product, including cold-start users."""
    tables = Tables(spark, data_dir)
    catalog = Catalog(tables.products)
    users = distinct_users(tables.filter_requests)
    return features.FeatureGrid(
        observed_pairs(tables.shop_events), catalog, users
    ).rows()


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each feature over the training dataset."""
    return training.fit_scaler(training_dataset(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all observed pairs' features with the baseline's scaler, imputing missing values as 0."""
    tables = Tables(spark, data_dir)
    raw_features = features.pair_features(
        observed_pairs(tables.shop_events), Catalog(tables.products)
    )
    return features.standardise_features(
        raw_features, served_model(tables.model_versions).model
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the training pairs, stratified by `purchased`."""
    tables = Tables(spark, data_dir)
    valid_products = Catalog(tables.products).valid
    labelled = observed_pairs(tables.shop_events).join(
        valid_products, "product_id", "left_semi"
    )
    return split.stratified_split(materialize(labelled.select(*PAIR_KEY, "purchased")))
