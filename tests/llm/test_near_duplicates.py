import random
from itertools import combinations

import numpy as np
import pytest

from cartcast.llm.batches import HASH_MULTIPLIER, mix64
from cartcast.llm.components import EDGE_SCHEMA, connected_components
from cartcast.llm.near_duplicates import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    group_near_duplicates,
)
from cartcast.llm.shingles import superminhash
from tests.llm.support import (
    find_connected_components,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set:
    tokens = [word.encode().lower() for word in split(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    group_ids = find_connected_components(range(len(sets)), edges)
    return [
        (n, len(ngrams), group_ids[n], group_ids[n] == n)
        for n, ngrams in enumerate(sets)
    ]


def build_edge_case_corpus() -> list[str | None]:
    rng = random.Random(1)

    def mutate(original: list[str], n_edits: int) -> str:
        positions = set(rng.sample(range(len(original)), n_edits))
        return " ".join(
            str(rng.random()) if n in positions else w for n, w in enumerate(original)
        )

    template = words(150, "flood")
    passage = generate_text(70, "passage")
    chain_words = words(400, "road")
    numbered = [f"w{n}" for n in range(104)]
    texts = [mutate(template, rng.choice([0, 1, 1, 2, 3, 5])) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng.randrange(1, 60), n)}" for n in range(120)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [" ".join(numbered), " ".join(numbered[:89]), " ".join(numbered[16:])]
    texts += [None, None, "", " \n", "One two", "one\tTWO", "one two three"]
    texts += ["É", "é", "a " * 9, "a " * 5]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_weight", [BLOCK_WEIGHT, 1500], ids=["whole", "split"])
def test_groups_match_brute_force(spark, block_weight):
    texts = build_edge_case_corpus()
    groups = group_near_duplicates(
        documents(spark, enumerate(texts)), 0.85, block_weight
    )
    assert_same_rows(groups, brute_force_near_duplicates(texts, 85))


def test_keeps_one_row_per_group(spark, tiny_tasks):
    long = generate_text(100_000, "long")
    short = generate_text(30, "short")
    expected_rows = [
        (1, long),
        (3, short),
        (5, None),
        (6, ""),
        (None, short),
        (None, short),
    ]
    duplicates = [
        (2, long + " and more"),
        (3, short),
        *((n, short) for n in range(10, 30)),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, expected_rows + duplicates))
    )
    assert_same_rows(result, with_conflicting_columns(documents(spark, expected_rows)))


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_superminhash_early_stopping_matches_full_permutations():
    def reference_signature(elements: np.ndarray, n_slots: int) -> list[int]:
        signature = [2**64] * n_slots
        for element in elements:
            order = list(range(n_slots))
            draws = mix64(
                element + np.arange(1, n_slots + 1, dtype=np.uint64) * HASH_MULTIPLIER
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw & 0xFFFFFF) * (n_slots - rank) >> 24)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                signature[order[rank]] = min(
                    signature[order[rank]], rank << 40 | draw >> 24
                )
        return signature

    rng = np.random.default_rng(0)
    sets = [rng.integers(2**63, size=size, dtype=np.uint64) for size in (1, 3, 40, 500)]
    assert superminhash(sets, 24).tolist() == [
        reference_signature(elements, 24) for elements in sets
    ]


def test_superminhash_estimates_jaccard_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**63, size=(2000, 30), dtype=np.uint64)
    left, right = (
        superminhash(list(part), 120) for part in (unions[:, :20], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 120


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-150, 150), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(n, 1000) for n in range(1001, 1200)] * 2
    expected = [(n, -150) for n in range(-149, 150)] + [
        (n, 1000) for n in range(1001, 1200)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)), expected
    )
