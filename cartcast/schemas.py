"""Declared schemas of the input tables, as ordered maps from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from cartcast.errors import MissingColumnsError

Schema = Mapping[str, str]

PAIR_KEY = ("user_id", "product_id")
FEATURES = (
    "interactions",
    "price",
    "avg_rating",
    "popularity_score",
    "user_affinity_match",
)
PRODUCT_FEATURES = ("price", "avg_rating", "popularity_score")

# The serving table stores these columns as exact decimals.
DECIMAL_COLUMNS = (*PRODUCT_FEATURES, "recommendation_score")
STORED_DECIMAL = "decimal(18,9)"

SHOP_EVENTS: Schema = {
    "user_id": "string",
    "product_id": "string",
    "event_type": "string",
    "event_time": "timestamp",
}

EVENT_FILE_LINES: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

PRODUCTS: Schema = {
    "product_id": "string",
    "category": "string",
    "price": "double",
    "avg_rating": "double",
    "popularity_score": "double",
}

MODEL_VERSIONS: Schema = {
    "model_version": "bigint",
    "release_tag": "string",
    "approval_status": "string",
    "registered_at": "timestamp",
    "intercept": "double",
    "features": "array<struct<feature:string,mean:double,std:double,coef:double>>",
}

PREDICTIONS: Schema = {
    "user_id": "string",
    "product_id": "string",
    "is_cold_start": "boolean",
    "interactions": "bigint",
    "price": "double",
    "avg_rating": "double",
    "popularity_score": "double",
    "user_affinity_match": "int",
    "recommendation_score": "double",
}

PREDICTION_SNAPSHOTS: Schema = {
    "snapshot_file": "string",
    "line_no": "bigint",
    **PREDICTIONS,
}

SERVING_PREDICTIONS: Schema = {
    **PREDICTIONS,
    **dict.fromkeys(DECIMAL_COLUMNS, STORED_DECIMAL),
}

API_REQUESTS: Schema = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "http_method": "string",
    "user_id": "string",
    "request_body": "string",
}

FILTER_REQUESTS: Schema = {
    "request_id": "bigint",
    "user_id": "string",
    "result_limit": "int",
    "exclude_product_ids": "array<string>",
    "category": "string",
    "categories": "array<string>",
    "exclude_categories": "array<string>",
    "min_price": "double",
    "max_price": "double",
    "min_avg_rating": "double",
    "min_popularity_score": "double",
    "min_recommendation_score": "double",
    "only_affinity_match": "boolean",
    "exclude_cold_start": "boolean",
}

REQUEST_LOG: Schema = {
    "entry_id": "bigint",
    "replica_id": "string",
    "logged_at": "timestamp",
    "event_name": "string",
    "user_id": "string",
    "latency_ms": "double",
    "is_error": "boolean",
    "is_cold_start": "boolean",
}

API_LOG_LINES: Schema = {
    "line_id": "bigint",
    "replica_id": "string",
    "ingested_at": "timestamp",
    "log_line": "string",
}

METRIC_SCRAPES: Schema = {
    "scrape_id": "bigint",
    "replica_id": "string",
    "scraped_at": "timestamp",
    "scrape_format": "string",
    "test_id": "bigint",
    "session_name": "string",
    "test_phase": "string",
    "payload": "string",
}

LOAD_TEST_RESULTS: Schema = {
    "test_id": "bigint",
    "session_name": "string",
    "round_num": "int",
    "user_id": "string",
    "status_code": "int",
    "latency_ms": "double",
    "cold_start_flag": "boolean",
    "error_text": "string",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "shop_events": SHOP_EVENTS,
    "event_file_lines": EVENT_FILE_LINES,
    "products": PRODUCTS,
    "model_versions": MODEL_VERSIONS,
    "prediction_snapshots": PREDICTION_SNAPSHOTS,
    "serving_predictions": SERVING_PREDICTIONS,
    "api_requests": API_REQUESTS,
    "filter_requests": FILTER_REQUESTS,
    "request_log": REQUEST_LOG,
    "api_log_lines": API_LOG_LINES,
    "metric_scrapes": METRIC_SCRAPES,
    "load_test_results": LOAD_TEST_RESULTS,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError`, naming `source`, if any required column is missing."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
