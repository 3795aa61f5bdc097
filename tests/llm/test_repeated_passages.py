import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.repeated_passages import BUCKET_BYTES, remove_repeated_passages
from cartcast.llm.suffix_sort import SuffixSorter, difference_cover
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_repeated_passages(texts: list[str | None], size: int) -> list[tuple]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


@pytest.mark.parametrize("period", [1, 4, 13, 14, 64, 200])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, database=None)
@given(st.sampled_from([8, 9, 30, 131, 400]), st.randoms(use_true_random=True))
def test_suffix_ranks_match_naive_sort(depth, rng):
    pattern = bytes(rng.choices(b"\0a\xff", k=rng.choice([1, 3, 50, 500])))
    data = bytearray((pattern * 2000)[: rng.randrange(depth, 2000)])
    for _ in range(rng.randrange(4)):
        data[rng.randrange(len(data))] = rng.choice(b"\0a\xff")
    starts = [i for i in range(len(data) - depth + 1) if i == 0 or rng.random() < 0.8]
    prefixes = [data[i : i + depth] for i in starts]
    sorted_prefixes = sorted(prefixes)
    ranks = SuffixSorter(np.frombuffer(data, np.uint8), depth).ranks(np.array(starts))
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize(
    ("size", "bucket_bytes"), [(400, BUCKET_BYTES), (60, 500)], ids=["whole", "divided"]
)
def test_removal_matches_brute_force(spark, size, bucket_bytes):
    rng = random.Random(2)
    passage, exact, short = (
        generate_text(size, n)[:n] for n in (2 * size, size, size - 1)
    )
    texts = [
        generate_text(rng.randrange(size), [n]) + passage + generate_text(30, -n)
        for n in range(3, 60)
    ]
    texts += [
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        exact + "5" + exact,
    ]
    texts += ["z" * size, "y" * (size + 1), "né " * size, "x" * 50_000]
    texts += [generate_text(40_000, "long") + exact]
    texts += [
        f"é{short}é",
        f"è{short}è",
        passage[: size // 2],
        passage[size // 2 : size],
        None,
        "",
    ]
    result = remove_repeated_passages(
        documents(spark, enumerate(texts)), size, bucket_bytes
    )
    expected = [
        (n, *row) for n, row in enumerate(brute_force_repeated_passages(texts, size))
    ]
    assert_same_rows(result.select("doc_id", "removed_spans", "kept_bytes"), expected)


def test_handles_edge_case_rows(spark, tiny_tasks):
    rows = [
        *[(1, "the same row")] * 6,
        (None, "é12345678é"),
        (None, "é12345678è"),
        (1, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS kept_text"
    )
    outputs = [([(0, 12)], b"", "")] * 6
    outputs += [([(0, 11)], b"\xa9", "�"), ([(0, 11)], b"\xa8", "�"), ([], b"", "")]
    expected = [
        (*row, None, None, *CONFLICTING_COLUMNS, *values)
        for row, values in zip(rows, outputs)
    ]
    assert_same_rows(remove_repeated_passages(docs, min_bytes=8), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
