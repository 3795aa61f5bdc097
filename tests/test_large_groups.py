"""Tests comparing skew-handling operators with brute-force results on data with a hot key."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from cartcast.functions.statistics import MEDIAN, Quantile
from cartcast.operators.ordered import running_totals, with_previous
from cartcast.operators.quantiles import aggregate_with_quantiles
from cartcast.operators.skew import (
    Salting,
    estimate_max_group_size,
    max_group_rows,
    prefilter_by_keys,
    top_k,
)
from tests.support import assert_same_rows

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 8 + ["warm", None, f"rare{row_id}"]),
        row_id,
        _rng.choice(
            [7.0, 7.0, 7 + _rng.random() / 1e6, _rng.uniform(-1e6, 1e6), -0.0, None]
        ),
    )
    for row_id in _rng.sample(range(10_000), 500)
]


def group_by_key() -> dict:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        ROWS, "key string, id bigint, value double"
    ).checkpoint()


def test_running_totals(rows, either_plan):
    result_df = running_totals(
        rows, ["key"], ["id"], {"place": "1", "so_far": "id"}, {"size": "1"}
    )
    expected = [
        (*row, index + 1, total, len(group))
        for group in group_by_key().values()
        for index, (row, total) in enumerate(
            zip(group, accumulate(r[1] for r in group))
        )
    ]
    assert_same_rows(result_df, expected)


def test_running_totals_without_groups(rows, either_plan):
    result_df = running_totals(rows.select("id"), [], ["id"], {"place": "1"})
    assert_same_rows(
        result_df, [(n, rank) for rank, n in enumerate(sorted(r[1] for r in ROWS), 1)]
    )


def test_with_previous_preserves_nulls(rows, either_plan):
    expected = [
        (*row, previous_row and (previous_row[2],))
        for group in group_by_key().values()
        for previous_row, row in zip([None, *group], group)
    ]
    assert_same_rows(with_previous(rows, ["key"], ["id"], ["value"]), expected)


def test_exact_quantiles(rows, either_plan):
    specs = {
        "low": Quantile(0),
        "mid": MEDIAN,
        "high": Quantile(95),
        "far": Quantile(95, True),
    }
    result_df = aggregate_with_quantiles(
        rows, ["key"], "value", specs, {"size": "count(*)"}
    )
    expected = []
    for key, group in group_by_key().items():
        values = [row[2] for row in group if row[2] is not None]
        if len(values) > 1:
            inclusive = np.quantile(values, [0, 0.5, 0.95]).tolist()
            quantiles = [*inclusive, statistics.quantiles(values, n=20)[-1]]
        else:
            quantiles = (values or [None]) * 4
        expected.append((key, len(group), *quantiles))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, tiny_tasks, how):
    dim_df = spark.sql(
        "FROM VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('absent', 4) t(key, tag)"
    )
    salted_df = Salting(rows, ["key"]).join(rows, dim_df, ["id"], how)
    assert_same_rows(salted_df, rows.join(dim_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(1_200_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    dim_df = fact_df.select("key").distinct().hint("merge")
    joined_df = Salting(fact_df, ["key"]).join(fact_df, dim_df, ["id"])
    partitions_df = joined_df.selectExpr(
        "spark_partition_id() AS task", "int(key = -1) AS is_hot"
    )
    hot_row_counts = [
        row[1] for row in partitions_df.groupBy("task").sum("is_hot").collect()
    ]
    assert sum(hot_row_counts) == 400_000
    assert max(hot_row_counts) < 200_000


def test_max_group_size_is_estimated_from_sample(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert estimate_max_group_size(df, ["key"]) == pytest.approx(1_000_000, rel=0.1)
    assert estimate_max_group_size(df.filter("key >= 0"), ["key"]) == max_group_rows(
        spark
    )


def test_top_k_above_map_side_limit(spark, tiny_tasks):
    df = spark.range(60_010).selectExpr("id", "id < 10 AS is_small")
    result_df = top_k(df, ["is_small"], "id DESC", 1001)
    expected = [(9 - index, True, index + 1) for index in range(10)]
    expected += [(60_009 - index, False, index + 1) for index in range(1001)]
    assert_same_rows(result_df, expected)


def test_salting_splits_every_key_when_many_are_hot(spark, tiny_tasks):
    df = spark.range(1500 * 40).selectExpr("id", "id % 1500 AS key")
    counts_df = Salting(df, ["key"]).deal(df, ["id"]).groupBy("key", "salt").count()
    key_count, max_group_size = counts_df.selectExpr(
        "count(DISTINCT key)", "max(count)"
    ).first()
    assert key_count == 1500 and max_group_size <= 8


def test_prefilter_applies_despite_heavily_duplicated_key(spark):
    keys_df = spark.range(1_500_000).selectExpr("7L AS id")
    assert prefilter_by_keys(spark.range(100), keys_df, "id").collect() == [(7,)]
