"""Batch-process recommendation requests, writing responses and rejected requests as JSON Lines."""

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.functions.snapshot_names import new_run_id
from cartcast.operators.catalog import Catalog
from cartcast.operators.filter_requests import parse_bodies
from cartcast.operators.filtering import FilteredRequests
from cartcast.operators.scoring import DEFAULT_LIST_LENGTH
from cartcast.operators.serving import (
    build_responses,
    select_get_requests,
    rejected_requests,
    stored_recommendation_lists,
)
from cartcast.schemas import Schema
from cartcast.sources.scratch import materialize
from cartcast.sources.sinks import AppendTable
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables

REJECTED_REQUESTS_SCHEMA: Schema = {
    "request_id": "bigint",
    "user_id": "string",
    "reason": "string",
}


def serve_plain_requests(
    tables: Tables,
    output: Location,
    n: int = DEFAULT_LIST_LENGTH,
    run_id: str | None = None,
) -> DataFrame:
    """Write the user's top `n` products for each GET request to `answers/`."""
    requests = select_get_requests(tables.api_requests)
    recommendations = stored_recommendation_lists(
        tables.serving_predictions, n, wanted=requests
    )
    responses = build_responses(requests, recommendations, Catalog(tables.products), n)
    return _write_responses(
        responses, rejected_requests(requests), output / "answers", run_id
    )


def serve_filtered_requests(
    tables: Tables, output: Location, run_id: str | None = None
) -> DataFrame:
    """Apply the filters in each POST request body and write responses to `filtered_answers/`."""
    requests = materialize(parse_bodies(tables.api_requests))
    accepted = requests.filter("reason IS NULL")
    rejected = requests.filter("reason IS NOT NULL")
    filtered = FilteredRequests(
        accepted, tables.serving_predictions, Catalog(tables.products)
    )
    return _write_responses(
        filtered.answers(), rejected, output / "filtered_answers", run_id
    )


def _write_responses(
    accepted: DataFrame, rejected: DataFrame, output_dir: Location, run_id: str | None
) -> DataFrame:
    """Write responses and rejected requests, and return them with `status_code` 200 or 400."""
    run_id = run_id or new_run_id()
    responses = accepted.withColumnRenamed("item_count", "count")
    accepted_table = AppendTable(
        output_dir / "accepted", dict(responses.dtypes), "json"
    )
    rejected_table = AppendTable(
        output_dir / "rejected", REJECTED_REQUESTS_SCHEMA, "json"
    )
    run_concurrently(
        output_dir.spark,
        lambda: accepted_table.append(responses, run_id),
        lambda: rejected_table.append(rejected, run_id),
    )
    id_cols = ["request_id", "user_id"]
    body_cols = [name for name in responses.columns if name not in id_cols]
    successes = accepted_table.read(run_id).selectExpr(
        *id_cols, "200 AS status_code", *body_cols
    )
    errors = rejected_table.read(run_id).selectExpr(*id_cols, "400 AS status_code")
    return successes.withColumnRenamed("count", "item_count").unionByName(
        errors, allowMissingColumns=True
    )
