from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import quantile_sketch
from cartcast.llm.quality_rules import filter_by_rules, evaluate_quality_rules
from cartcast.llm.text_statistics import compute_text_counts
from tests.llm.support import (
    documents,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


_TEXT_FRAGMENTS = ["a ", "b ", "long" * 7, *"aé😀#\0\n\r\t\x0b\x1c\xa0"]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_text_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in METRIC_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    df = spark.range(20_000).selectExpr(
        "id % 7 AS part", "'k' AS key", "id * id / 1e4 AS value"
    )
    partial_sketches = quantile_sketch.build_sketches(df, ["key", "part"], "value")
    global_sketch = quantile_sketch.build_sketches(df, ["key"], "value")
    assert_same_rows(quantile_sketch.merge(partial_sketches, ["key"]), global_sketch)
    estimates = quantile_sketch.quantiles(
        partial_sketches, ["key"], low=0.1, high=0.9
    ).first()
    exact = np.quantile(np.arange(20_000) ** 2 / 1e4, [0.1, 0.9], method="inverted_cdf")
    assert estimates[2:] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_applies_thresholds_per_language_and_source(spark):
    def generate_code(seed: object) -> str:
        return " ".join(f"${word}" for word in words(80, seed))

    rows = [(n, generate_text(80, n), "en", "news") for n in range(60)]
    rows += [(n, generate_code(n), "en", None) for n in range(60, 120)]
    rows += [
        (n, generate_text(80, n, syllables=8), "de", "news") for n in range(120, 180)
    ]
    rows += [
        (200, generate_code(200), "en", "news"),
        (201, generate_text(80, 201, syllables=8), "en", "news"),
        (
            202,
            generate_text(80, 202, syllables=8),
            "de",
            "too small for its own thresholds",
        ),
        (203, generate_text(80, 203), "de", "too small for its own thresholds"),
    ]
    failed = evaluate_quality_rules(documents(spark, rows)).filter("NOT kept")
    assert dict(failed.select("doc_id", "failed_rules").collect()) == {
        200: ["symbols_per_word", "punctuation_share"],
        201: ["word_length"],
        203: ["word_length"],
    }


def test_handles_edge_case_rows(spark):
    distinct = [
        f"w{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    valid_rows = [
        (1, " ".join(distinct[:50])),
        (2, " ".join(distinct[:75] + distinct[:25])),
        *[(None, generate_text(200_000, "long"))] * 2,
    ]
    too_short = " ".join(distinct[:49])
    too_repetitive = " ".join(distinct[:74] + distinct[:26])
    invalid_rows = [(3, None), (4, ""), (1, too_short), (5, too_repetitive)]
    docs = with_conflicting_columns(documents(spark, valid_rows + invalid_rows))
    expected = [
        (
            doc_id,
            *plain_counts(text),
            (doc_id, text) in invalid_rows,
            (doc_id, text) in valid_rows,
        )
        for doc_id, text in valid_rows + invalid_rows
    ]
    assert_same_rows(
        evaluate_quality_rules(docs, reach=5).drop("failed_rules"), expected
    )
    assert_same_rows(
        filter_by_rules(docs, reach=5),
        with_conflicting_columns(documents(spark, valid_rows)),
    )


def test_handles_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()
