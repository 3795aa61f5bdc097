"""Ingest raw event files and log lines into typed tables, quarantining invalid records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartcast.concurrency import run_concurrently
from cartcast.functions.snapshot_names import new_run_id
from cartcast.operators.event_files import parse_event_lines
from cartcast.operators.logs import LOG_FIELDS, parse_lines
from cartcast.schemas import API_LOG_LINES, EVENT_FILE_LINES, SHOP_EVENTS
from cartcast.sources.scratch import cached
from cartcast.sources.sinks import AppendTable
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables


@dataclass(frozen=True)
class Ingestion:
    """A typed table and its quarantine table. Both store the `keys` that identify an input line."""

    typed: AppendTable
    quarantine: AppendTable
    keys: Sequence[str]

    def load(self, parsed_df: DataFrame) -> None:
        """Append lines to the typed or quarantine table, skipping existing keys for idempotency."""
        batch_id = new_run_id()
        with cached(parsed_df):
            valid_df = parsed_df.filter("status = 'ok'")
            invalid_df = parsed_df.filter("status <> 'ok'")
            run_concurrently(
                parsed_df.sparkSession,
                lambda: self.typed.append_unseen(valid_df, self.keys, batch_id),
                lambda: self.quarantine.append_unseen(invalid_df, self.keys, batch_id),
            )

    def outcomes(self, value_columns: Sequence[str]) -> DataFrame:
        """Return every ingested line with its `status`, plus `value_columns` for 'ok' lines."""
        valid_df = self.typed.read().selectExpr(
            *self.keys, "'ok' AS status", *value_columns
        )
        invalid_df = self.quarantine.read().select(*self.keys, "status")
        return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def ingest_events(tables: Tables, output: Location) -> Ingestion:
    """Append valid lines from raw CSV event files to `events/`."""
    ingestion = Ingestion(
        AppendTable(
            output / "events",
            {"file_name": "string", "line_no": "bigint", **SHOP_EVENTS},
        ),
        AppendTable(
            output / "quarantine/event_lines", {**EVENT_FILE_LINES, "status": "string"}
        ),
        ["file_name", "line_no"],
    )
    ingestion.load(parse_event_lines(tables.event_file_lines))
    return ingestion


def ingest_logs(tables: Tables, output: Location) -> Ingestion:
    """Append the service's well-formed JSON log lines to `logs/`."""
    metadata_schema = {
        name: dtype for name, dtype in API_LOG_LINES.items() if name != "log_line"
    }
    ingestion = Ingestion(
        AppendTable(output / "logs", {**metadata_schema, **LOG_FIELDS}),
        AppendTable(
            output / "quarantine/log_lines", {**API_LOG_LINES, "status": "string"}
        ),
        ["line_id"],
    )
    ingestion.load(parse_lines(tables.api_log_lines))
    return ingestion
