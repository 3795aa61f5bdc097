"""Ingestion and profiling of the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.ingest import ingest_events
from cartcast.operators import catalog, events
from cartcast.schemas import SHOP_EVENTS
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.tables import Tables


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw event files and return the ingestion status of each line."""
    ingestion = ingest_events(
        Tables(spark, data_dir), new_scratch_path(spark, "ingest-events")
    )
    return ingestion.outcomes(list(SHOP_EVENTS))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary counts for the event history and the catalog."""
    tables = Tables(spark, data_dir)
    return events.overview(tables.shop_events, tables.products)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, products and pairs per day and overall, for capacity planning."""
    return events.approximate_coverage(Tables(spark, data_dir).shop_events)


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p25 and p75 prices overall and per category, as bounds for price filters."""
    return catalog.price_quartiles(catalog.Catalog(Tables(spark, data_dir).products))
