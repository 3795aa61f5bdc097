"""Every query that has a DuckDB statement must return the same rows as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cartcast.operators.skew import MAX_GROUP_ROWS_SETTING
from cartcast.plans import named_queries, sql_statements
from tests.support import assert_matches_sql

QUERIES = named_queries()
STATEMENTS = sql_statements()


def run_all_comparisons(spark, data_dir: str) -> dict[str, Future]:
    """Run the comparisons concurrently, since each is too small to saturate a single core."""

    def compare_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        return result_df

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare_query, name) for name in STATEMENTS}


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_dir):
    return run_all_comparisons(spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_tables(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "4")
    return run_all_comparisons(session, odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_tables(on_sample_tables, name, capsys):
    on_sample_tables[name].result().explain()
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_skew_handling(on_odd_tables, name):
    on_odd_tables[name].result()
