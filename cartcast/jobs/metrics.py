"""Compute each replica's metrics and export them for monitoring systems."""

from pyspark.sql import DataFrame

from cartcast.errors import CartcastError
from cartcast.functions.snapshot_names import new_run_id
from cartcast.operators.metrics_export import scrape_payloads
from cartcast.operators.service_metrics import replica_metrics
from cartcast.schemas import Schema
from cartcast.sources.scratch import materialize
from cartcast.sources.sinks import AppendTable
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables

FORMATS = {"text": ["text"], "series": ["series"], "both": ["text", "series"]}

PAYLOAD_SCHEMA: Schema = {
    "replica_id": "string",
    "scraped_at": "timestamp",
    "scrape_format": "string",
    "payload": "string",
}


def export_metrics(
    tables: Tables,
    output: Location,
    payload_format: str = "both",
    run_id: str | None = None,
) -> DataFrame:
    """Append one payload per replica and selected format to `metrics/` and return the metrics."""
    if payload_format not in FORMATS:
        raise CartcastError(
            f"the format must be one of {', '.join(FORMATS)}: {payload_format!r}"
        )
    metrics_df = materialize(replica_metrics(tables.request_log))
    payloads_df = scrape_payloads(metrics_df, FORMATS[payload_format])
    get_payload_table(output).append(payloads_df, run_id or new_run_id())
    return metrics_df


def get_payload_table(output: Location) -> AppendTable:
    return AppendTable(output / "metrics", PAYLOAD_SCHEMA)
