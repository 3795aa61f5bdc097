"""Keep the serving table, which backs recommendation requests, in sync with the predictions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from cartcast.errors import PublishError
from cartcast.functions.rules import HAS_IDS
from cartcast.functions.sql import columns
from cartcast.operators.coverage import FullGrid
from cartcast.operators.serving_changes import to_storage_types, stale_keys
from cartcast.operators.skew import Salting, repartition_by_row_count
from cartcast.operators.snapshots import accepted_rows, last_line_per_pair, latest_run
from cartcast.schemas import DECIMAL_COLUMNS, PAIR_KEY, SERVING_PREDICTIONS
from cartcast.sources.sinks import KeyedTable, Verifier
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplaceResult:
    rows_written: int
    rows_deleted: int


class ServingTable:
    """The table in `serving/`. Updates are atomic and never expose a partial or empty table."""

    def __init__(self, output: Location) -> None:
        self._table = KeyedTable(output / "serving", SERVING_PREDICTIONS, PAIR_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, tables: Tables) -> None:
        """If the table is new, initialize it from the existing serving predictions, if any."""
        if self._table.version < 0 and tables.has("serving_predictions"):
            self._table.replace(tables.serving_predictions)

    def replace(
        self,
        predictions: DataFrame,
        stale_count: int | None = None,
        before_publishing: Verifier | None = None,
        covering: FullGrid | None = None,
    ) -> ReplaceResult:
        """Atomically upsert `predictions` (one row per key) and delete all other keys.

        Deleted keys are counted for the result unless `stale_count` is provided.
        If `covering` is set, the scan that counts the stored rows also checks they match that grid.
        `before_publishing` is called with the stored rows and can raise to abort the commit.
        """
        previous = self.read()
        rows, verify_count, observation = _prepare_verified_write(
            predictions, may_be_empty=False, covering=covering
        )

        def verify(written: DataFrame) -> None:
            verify_count(written)
            if before_publishing:
                before_publishing(written)

        self._table.replace(rows, verify)
        if stale_count is None:
            stale_count = stale_keys(previous, covering or self.read()).count()
        result = ReplaceResult(observation.get["rows"], stale_count)
        _log.info("replaced %s: %s", self._table.folder, result)
        return result

    def upsert(self, predictions: DataFrame) -> int:
        """Upsert `predictions`, leaving other keys unchanged, and return the upserted row count."""
        rows, verify, observation = _prepare_verified_write(
            predictions, may_be_empty=True
        )
        self._table.upsert(rows, verify=verify)
        return observation.get["rows"]


def _prepare_verified_write(
    predictions: DataFrame, may_be_empty: bool, covering: FullGrid | None = None
) -> tuple[DataFrame, Verifier, Observation]:
    """Return the rows to write, a post-write verifier and the observation that counts the rows."""
    observation = Observation()
    overflow_condition = " OR ".join(f"{name} IS NULL" for name in DECIMAL_COLUMNS)
    count_exprs = columns(rows="count(*)", too_large=f"count_if({overflow_condition})")

    def verify(written: DataFrame) -> None:
        input_count = observation.get["rows"]
        overflow_count = observation.get["too_large"]
        if overflow_count:
            raise PublishError(
                f"{overflow_count} predictions hold a number too large to store"
            )
        if not input_count and not may_be_empty:
            raise PublishError(
                "refusing to replace the serving table with no predictions"
            )
        written_count = (
            covering.require_covered(written) if covering else written.count()
        )
        if written_count != input_count:
            raise PublishError(
                f"stored {written_count} rows for {input_count} incoming keys"
            )

    return (
        to_storage_types(predictions).observe(observation, *count_exprs),
        verify,
        observation,
    )


def get_latest_predictions(snapshots: DataFrame, join_row_count: int = 0) -> DataFrame:
    """Return the last accepted row for each pair in the latest snapshot.

    The result is partitioned by pair and sized for a join with `join_row_count` additional rows.
    """
    snapshot = latest_run(snapshots)
    row_count = snapshot.count() + join_row_count
    salting = Salting(snapshot.filter(HAS_IDS), PAIR_KEY)
    latest = salting.per_key(accepted_rows(snapshot), row_count, last_line_per_pair)
    return repartition_by_row_count(latest, PAIR_KEY, row_count) if salting else latest


def serve_latest_snapshot(tables: Tables, output: Location) -> ReplaceResult:
    """Replace the serving table with the latest snapshot, leaving it unchanged on failure."""
    serving = ServingTable(output)
    serving.start_from(tables)
    return serving.replace(get_latest_predictions(tables.prediction_snapshots))
