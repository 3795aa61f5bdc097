"""Helpers for writing small input tables and comparing results with DuckDB or expected rows."""

import math
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cartcast.schemas import INPUT_TABLES, MODEL_VERSIONS
from cartcast.sources.storage import Location

_WEIGHT = pa.struct(
    {
        "feature": pa.string(),
        "mean": pa.float64(),
        "std": pa.float64(),
        "coef": pa.float64(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,9)": pa.decimal128(18, 9),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    MODEL_VERSIONS["features"]: pa.list_(_WEIGHT),
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def write_table(path: Path, name: str, rows) -> None:
    """Write an input table to Parquet from dict or tuple rows. Omitted columns are null."""
    schema = INPUT_TABLES[name]
    records = [
        r if isinstance(r, dict) else dict(zip(schema, r, strict=False)) for r in rows
    ]
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return repr([_sort_key(part) for part in value])
    return "" if isinstance(value, float) else repr(value)


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to nested tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(
        map(_normalize_value, result), key=lambda row: (_sort_key(row), repr(row))
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert _close(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb_over(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def _interrupt_publish(path_part: str, is_published: bool) -> AbstractContextManager:
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        should_interrupt = path_part in target.path
        if is_published or not should_interrupt:
            original_move_to(source, target)
        if should_interrupt:
            raise Stop(target.path)

    return patch.object(Location, "move_to", failing_move_to)


def interrupt_before_publish(path_part: str) -> AbstractContextManager:
    """Interrupt a job between writing and publishing a path that contains `path_part`."""
    return _interrupt_publish(path_part, is_published=False)


def interrupt_after_publish(path_part: str) -> AbstractContextManager:
    return _interrupt_publish(path_part, is_published=True)
