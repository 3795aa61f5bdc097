"""Parse incoming CSV files into typed events, using each file's own header."""

from pyspark.sql import DataFrame

from cartcast.functions.csv_line import (
    split_fields,
    strip_byte_order_mark,
    strip_carriage_return,
)
from cartcast.functions.sql import evaluate_once
from cartcast.functions.times import UTC_SECONDS_PATTERN, parse_timestamp
from cartcast.operators.skew import Salting, ensure_parallelism, top_k
from cartcast.schemas import SHOP_EVENTS

_REQUIRED_COLUMNS = ("user_id", "product_id", "event_type")
_LINE = strip_carriage_return("line_text")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, column count and column positions (null if absent)."""
    positions = (
        f"nullif(int(array_position(names, '{n}')), 0) AS {n}_at" for n in SHOP_EVENTS
    )
    return (
        top_k(lines, ["file_name"], "line_no", 1)
        .selectExpr("*", f"{strip_byte_order_mark(_LINE)} AS header")
        .selectExpr("*", evaluate_once(split_fields("header"), "names"))
        .selectExpr(
            "file_name",
            "line_no AS header_no",
            "array_size(names) AS width",
            *positions,
        )
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a `status` and, if that is 'ok', the event fields.

    Lines are joined to their file's header, so a single large file can be parsed in parallel.
    """
    values = {
        name: f"nullif(try_element_at(fields, {name}_at), '')" for name in SHOP_EVENTS
    }
    status = f"""CASE
        WHEN {" OR ".join(f"{name}_at IS NULL" for name in _REQUIRED_COLUMNS)} THEN 'missing_columns'
        WHEN (array_size(fields) = width) IS NOT TRUE THEN 'malformed'
        WHEN {values["user_id"]} IS NULL OR {values["product_id"]} IS NULL THEN 'missing_id'
        ELSE 'ok'
    END"""
    values["event_time"] = parse_timestamp(values["event_time"], UTC_SECONDS_PATTERN)
    return (
        Salting(lines, ["file_name"])
        .join(
            ensure_parallelism(lines, ["file_name", "line_no"]),
            _parse_headers(lines),
            ["line_no"],
        )
        .selectExpr("*", f"{_LINE} AS line")
        .filter("line_no > header_no AND line <> ''")
        .selectExpr("*", evaluate_once(split_fields("line"), "fields"))
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"if(status = 'ok', {value}, NULL) AS {name}"
                for name, value in values.items()
            ),
        )
    )
