"""`python -m cartcast.llm <query> --data <dir> --output <dir>` writes query results as Parquet."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartcast.errors import CartcastError
from cartcast.llm import queries
from cartcast.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="cartcast.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="a folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        queries_by_name[args.query](spark, args.data).write.parquet(args.output)
    except CartcastError as error:
        print(f"cartcast.llm: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
