"""Load Parquet tables and in-memory records using a declared schema."""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InvalidDataError
from cartcast.schemas import Schema, to_ddl, require_columns
from cartcast.sources.storage import Location


def require_exists(source: Location) -> None:
    if not source.exists():
        raise InvalidDataError(f"the input {source} does not exist")


def read_parquet(
    source: Location, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Read the declared columns. A missing column is null if `optional` and raises otherwise."""
    require_exists(source)
    if not source.is_file() and not source.children(last=1):
        raise InvalidDataError(f"the input {source} is an empty folder")
    require_columns(source.parquet_columns(), set(schema) - set(optional), source.path)
    return (
        source.spark.read.schema(to_ddl(schema))
        .parquet(source.path)
        .selectExpr(*schema)
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few summary records without starting Python workers."""
    parsed = F.from_json(F.lit(json.dumps(records)), f"array<struct<{to_ddl(schema)}>>")
    df = spark.range(1, numPartitions=1).select(F.inline(parsed))
    return df if records else df.limit(0)
