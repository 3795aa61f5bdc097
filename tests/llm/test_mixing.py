import math
from collections import Counter

import pytest

from cartcast.errors import CartcastError
from cartcast.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN NULL ELSE 'spam' END"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_temperature_upsamples_small_sources(corpus):
    assert_same_rows(
        compute_sampling_rates(corpus),
        [
            ("web", 64_000, 4 / 7, 0.75),
            (None, 16_000, 2 / 7, 1.5),
            ("spam", 4000, 1 / 7, 3.0),
        ],
    )


def test_copy_counts_match_poisson_inverse_cdf_and_source_weights(corpus):
    mixed = mix_sources(corpus, {"web": 1, None: 3, "absent": 5}, epochs=2).collect()
    assert sum(row.source is None for row in mixed) / len(mixed) == pytest.approx(
        0.75, abs=0.01
    )
    assert len(mixed) == pytest.approx(42_000, rel=0.02)

    def invert_poisson_cdf(probability: float, rate: float) -> int:
        count = 0
        while (
            probability := probability
            - math.exp(-rate) * rate**count / math.factorial(count)
        ) >= 0:
            count += 1
        return count

    rates = {"web": 10_500 / 16_000, None: 31_500 / 4000, "spam": 0}
    hashed = corpus.selectExpr(
        "doc_id", "source", "xxhash64(0L, xxhash64(doc_id), xxhash64(text))"
    )
    expected = [
        (doc_id, copy_no)
        for doc_id, source, doc_hash in hashed.collect()
        for copy_no in range(
            invert_poisson_cdf((doc_hash % 2**64 >> 11) / 2**53, rates[source])
        )
    ]
    assert sorted((row.doc_id, row.copy_no) for row in mixed) == expected


def test_output_is_shuffled_deterministically_by_seed(corpus):
    shuffled_ids = [row.doc_id for row in mix_sources(corpus).collect()]
    assert shuffled_ids == [
        row.doc_id for row in mix_sources(corpus.repartition(5)).collect()
    ]
    assert shuffled_ids != [row.doc_id for row in mix_sources(corpus, seed=1).collect()]
    assert sum(
        doc_id < 16_000 for doc_id in shuffled_ids[:2000]
    ) / 2000 == pytest.approx(4 / 7, abs=0.04)


def test_handles_edge_case_rows_and_high_sampling_rates(spark):
    rows = [
        (1, None, None, "a"),
        (None, "", None, "b"),
        *[(2, "x" * 30_000, None, None)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS copy_no"
    )
    mixed = mix_sources(docs, {"a": 1, "b": 1, None: 98}, epochs=5)
    assert mixed.columns == [*docs.columns, "shuffle_key"]
    copy_counts = Counter(row[:-2] for row in mixed.collect())
    first_count, second_count, duplicate_count = (
        copy_counts[*row, *CONFLICTING_COLUMNS] for row in rows[:3]
    )
    assert (first_count, second_count) == pytest.approx((3000, 3000), abs=250)
    assert duplicate_count % 2 == 0 < duplicate_count


def test_handles_empty_input_or_weights_and_rejects_negative_weights(spark, corpus):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(corpus, {}).isEmpty()
    with pytest.raises(CartcastError):
        mix_sources(corpus, {"web": -1})
