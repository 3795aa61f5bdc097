"""Strict CSV reading against a declared schema, and lossless CSV writing."""

import csv
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from cartcast.errors import InvalidDataError
from cartcast.functions import csv_line
from cartcast.functions.sql import columns, evaluate_once, text
from cartcast.schemas import Schema, to_ddl, require_columns
from cartcast.sources.formats import require_exists
from cartcast.sources.scratch import materialize_as_parquet
from cartcast.sources.storage import Location

FINISHED_MARK = "_SUCCESS"

# Use RFC 4180 quoting, treat NUL as a regular character, and parse naive timestamps as UTC.
_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "timeZone": "UTC"}

# Multiline CSV files are not splittable, so keep them small.
_ROWS_PER_FILE = 2_000_000

_MAX_HEADER_BYTES = 16_384

# The low bits of `monotonically_increasing_id` are the row index within the partition.
_ROW_IN_TASK = f"(monotonically_increasing_id() & {2**33 - 1})"


def read_header(source: Location) -> str:
    """Return the header line and its terminator from a file or a folder's first non-empty file."""
    require_exists(source)
    files = [source] if source.is_file() else source.each_child()
    head = next(filter(None, (file.head(_MAX_HEADER_BYTES) for file in files)), b"")
    return b"".join(head.splitlines(keepends=True)[:1]).decode(
        "utf-8-sig", errors="replace"
    )


def read_csv(
    sources: Sequence[Location], schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Read the declared columns by header name; unparseable values become null.

    All files must have the same header. Quoted values may span lines, so each file is read by a
    single task.
    """
    header = read_header(sources[0])
    file_schema = _layout(sources[0], header, schema, optional)
    reader = sources[0].spark.read.schema(to_ddl(file_schema)).options(**_OPTIONS)
    paths = [source.path for source in sources]
    # When auto-detecting the line separator, the parser also normalizes line breaks within values.
    line_sep = None if "\r" in header else "\n"
    df = reader.csv(
        paths, header=True, multiLine=True, enforceSchema=False, lineSep=line_sep
    )
    return df.selectExpr(*_build_select_exprs(schema, file_schema))


def read_csv_lines(
    source: Location, schema: Schema, optional: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read CSV with one record per line, returning the parsed rows and the malformed lines.

    Like `read_csv`, but scales to files of any size. A line is malformed if its quoting is invalid
    or its field count differs from the header's. A file is rejected if it lacks the header or if
    a line ends inside quotes, since the following lines could be mistaken for records.
    """
    file_schema = _layout(source, read_header(source), schema, optional)
    options = ", ".join(
        f"{text(name)}, {text(value)}" for name, value in _OPTIONS.items()
    )
    record_expr = f"from_csv(line_text, {text(to_ddl(file_schema))}, map({options}))"
    status_expr = f"""CASE
        WHEN fields = array({", ".join(map(text, file_schema))}) THEN 'header'
        WHEN array_size(fields) = {len(file_schema)} THEN 'ok'
        WHEN {csv_line.has_unclosed_quote("line_text")} THEN 'unclosed'
        ELSE 'malformed'
    END"""
    lines_df = materialize_as_parquet(
        source.spark.read.text(source.path)
        .filter("value <> ''")
        .selectExpr("_metadata.file_name", "value AS line_text")
        .selectExpr("*", evaluate_once(csv_line.split_fields("line_text"), "fields"))
        .selectExpr("*", evaluate_once(status_expr, "status"))
        .selectExpr(
            "file_name",
            "status",
            "if(status = 'ok', NULL, line_text) AS line_text",
            f"if(status = 'ok', {record_expr}, NULL) AS record",
        ),
        "csv-lines",
    )
    checks = columns(
        unclosed="bool_or(status = 'unclosed')", headed="bool_or(status = 'header')"
    )
    if (
        bad_file := lines_df.groupBy("file_name")
        .agg(*checks)
        .filter("unclosed OR NOT headed")
        .first()
    ):
        reason = (
            "a line that ends inside quotes"
            if bad_file.unclosed
            else "a header of its own"
        )
        raise InvalidDataError(f"{bad_file.file_name} in {source} has {reason}")
    valid_df = (
        lines_df.filter("status = 'ok'")
        .select("record.*")
        .selectExpr(*_build_select_exprs(schema, file_schema))
    )
    return valid_df, lines_df.filter("status = 'malformed'").select(
        "file_name", "line_text"
    )


def write_csv(rows: DataFrame, target: Location) -> None:
    """Write a folder of CSV part files, each with a header, preserving row order.

    Lines are formatted manually because Spark's CSV writer drops NUL characters from quoted values.
    """
    header = ",".join(rows.columns) + "\n"
    line_expr = " || ',' || ".join(
        csv_line.format_csv_field(name, dtype) for name, dtype in rows.dtypes
    )
    header_expr = f"if({_ROW_IN_TASK} % {_ROWS_PER_FILE} = 0, {text(header)}, '')"
    writer = rows.selectExpr(f"{header_expr} || {line_expr}").write
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).text(target.path)
    if not read_header(target):
        (target / "part-header.txt").write_text(header)
    if not (target / FINISHED_MARK).exists():
        (target / FINISHED_MARK).write_text("")


def _layout(
    source: Location, header: str, schema: Schema, optional: Collection[str]
) -> Schema:
    """Validate the header and return its columns in file order, with their declared types."""
    names = next(csv.reader([header]))
    require_columns(names, set(schema) - set(optional), source.path)
    if len(set(names)) < len(names):
        raise InvalidDataError(f"{source} names a column twice")
    return {name: schema.get(name, "string") for name in names}


def _build_select_exprs(schema: Schema, file_schema: Schema) -> list[str]:
    return [
        n if n in file_schema else f"CAST(NULL AS {dtype}) AS {n}"
        for n, dtype in schema.items()
    ]
