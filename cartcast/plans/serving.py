"""Plans for serving recommendations, filtering requests and computing serving metrics."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.serve import serve_filtered_requests, serve_plain_requests
from cartcast.operators import filter_requests, serving
from cartcast.operators.catalog import Catalog
from cartcast.operators.click_through import click_through_metrics
from cartcast.operators.events import observed_pairs
from cartcast.operators.filtering import FilteredRequests
from cartcast.operators.scoring import SCORE_DECIMALS, recommend
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.tables import Tables
from cartcast.streaming.events import track_recommendations
from cartcast.streaming.requests import answer_requests


def _load_filtered_requests(spark: SparkSession, data_dir: str) -> FilteredRequests:
    tables = Tables(spark, data_dir)
    requests = filter_requests.accepted_requests(tables.filter_requests)
    return FilteredRequests(
        requests, tables.serving_predictions, Catalog(tables.products)
    )


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested user's top 10 products from events, by model score or popularity."""
    tables = Tables(spark, data_dir)
    return recommend(
        serving.distinct_users(tables.api_requests),
        observed_pairs(tables.shop_events),
        Catalog(tables.products),
        tables.served_model().model,
        tie_decimals=SCORE_DECIMALS,
    )


def stream_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's top affinity category and top 10 products from the event stream."""
    return track_recommendations(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-lists")
    )


def serve_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response row per unfiltered request, from the serving table or the fallback."""
    return serve_plain_requests(
        Tables(spark, data_dir), new_scratch_path(spark, "serve")
    )


def serve_filtered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve filtered requests from their raw JSON bodies, returning a full record per item."""
    return serve_filtered_requests(
        Tables(spark, data_dir), new_scratch_path(spark, "serve-filtered")
    )


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of unfiltered requests, returning one row per recommended item."""
    return answer_requests(
        Tables(spark, data_dir), new_scratch_path(spark, "stream-answers")
    )


def top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-scoring products for each user in the serving table."""
    top_n = serving.top_n_stored_predictions(
        Tables(spark, data_dir).serving_predictions
    )
    return top_n.select("user_id", "item_rank", "product_id", "recommendation_score")


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular products for each requested user without usable stored scores."""
    tables = Tables(spark, data_dir)
    users = serving.requested_users(tables.api_requests)
    return serving.fallback_rows(
        users, tables.serving_predictions, Catalog(tables.products)
    )


def known_cold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requested users as known, awaiting scores, stale or new."""
    tables = Tables(spark, data_dir)
    users = serving.requests_per_user(tables.api_requests)
    return serving.classify_users(users, tables.serving_predictions, tables.shop_events)


def user_prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested users' stored predictions, adding categories and casting decimals to double."""
    tables = Tables(spark, data_dir)
    users = serving.requested_users(tables.api_requests)
    return serving.stored_predictions(
        users, tables.serving_predictions, Catalog(tables.products)
    )


def user_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's event count and first three events."""
    tables = Tables(spark, data_dir)
    return serving.first_events(
        serving.requested_users(tables.api_requests), tables.shop_events
    )


def filter_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate typed filter requests, reporting the first failed rule for each rejected one."""
    validated = filter_requests.validate(Tables(spark, data_dir).filter_requests)
    return validated.select("request_id", "accepted", "reason")


def request_body_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON request bodies into typed, validated filter requests."""
    return filter_requests.parse_bodies(Tables(spark, data_dir).api_requests)


def filtered_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked products that pass each accepted request's filters."""
    return _load_filtered_requests(spark, data_dir).items()


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active filters and remaining candidate count for each accepted request."""
    return _load_filtered_requests(spark, data_dir).audit()


def filter_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates each filter type removes independently, to diagnose empty results."""
    return _load_filtered_requests(spark, data_dir).selectivity()


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category count and most frequent category in each user's top 10."""
    tables = Tables(spark, data_dir)
    return serving.list_diversity(tables.serving_predictions, Catalog(tables.products))


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model and fallback impressions per product across all unfiltered requests."""
    tables = Tables(spark, data_dir)
    catalog = Catalog(tables.products)
    return serving.product_exposure(
        tables.api_requests, tables.serving_predictions, catalog
    )


def recommendation_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily click-through and purchase rates by rank for model and fallback items."""
    tables = Tables(spark, data_dir)
    predictions = tables.serving_predictions
    catalog = Catalog(tables.products)
    return click_through_metrics(
        tables.api_requests, predictions, catalog, tables.shop_events
    )
