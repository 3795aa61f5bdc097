"""Quarantine invalid rows, or fail on them in strict mode."""

from pyspark.sql import DataFrame

from cartcast.errors import InvalidDataError
from cartcast.sources.sinks import AppendTable
from cartcast.sources.storage import Location


def require_no_invalid_rows(category: str, invalid_rows: DataFrame) -> None:
    """Raise `InvalidDataError` with a sample row if `invalid_rows` is not empty."""
    if sample := invalid_rows.first():
        raise InvalidDataError(
            f"strict mode allows no {category}, but found {sample.asDict()}"
        )


class Quarantine:
    """Writes a run's invalid rows to `quarantine/<category>`, or fails the run in strict mode."""

    def __init__(self, output: Location, run_id: str, strict: bool = False) -> None:
        self._folder = output / "quarantine"
        self._run_id = run_id
        self._strict = strict

    def set_aside(self, category: str, rows: DataFrame | None) -> None:
        """Quarantine `rows`. Pass None if the input cannot contain rows of this category."""
        if rows is None:
            return
        if self._strict:
            require_no_invalid_rows(category, rows)
        else:
            AppendTable(self._folder / category, dict(rows.dtypes)).append(
                rows, self._run_id
            )
