import numpy as np
import pytest

from cartcast.llm.binary_codes import BinaryQuantizer, normalize_rows
from cartcast.llm.embedding_duplicates import (
    choose_lsh_params,
    group_similar_embeddings,
)
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "block_rows", [1024, 100, 3], ids=["one tile", "many tiles", "bands"]
)
def test_groups_match_brute_force_comparison(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = normalize_rows(rng.normal(size=(40, 20)))
    unit_vectors = generate_vectors_at_cosine(
        centroids[rng.zipf(1.5, 400) % 40], 0.962, rng
    )[rng.integers(400, size=500)]
    labels = (rng.random(500) < 0.2).astype(int)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    component_ids = find_connected_components(
        range(500), np.argwhere(adjacency).tolist()
    )
    assert (choose_lsh_params(250, 0.93, block_rows)[0] > 1) == (block_rows == 3)

    rows = zip(range(500), (3 * unit_vectors).tolist(), labels.tolist())
    result = group_similar_embeddings(
        spark.createDataFrame(rows, VECTORS_SCHEMA), block_rows=block_rows
    )
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(500)
    ]
    assert_same_rows(result, expected)


def test_handles_edge_case_rows(spark, tiny_tasks):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 1),
        (33, [1.0], 0),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1e300, 0.0], 0), (2, [1e-300, 0.0], 0), *[(3, [1.0, 0.0], 0)] * 6]
    rows += [(None, [1.0, 0.0], 0)]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    expected_cluster = [(1, 7, 1, True), (2, 7, 1, False), *[(3, 7, 1, False)] * 6]
    assert_same_rows(
        group_similar_embeddings(vectors, 1.0),
        [*expected_singletons, *expected_cluster, (None, 0, None, True)],
    )


def test_handles_empty_input(spark):
    assert group_similar_embeddings(spark.createDataFrame([], VECTORS_SCHEMA)).isEmpty()


def test_similarity_estimate_is_unbiased_over_rotations():
    vector = np.eye(1, 8)
    query = np.array([[0.6, 0.8, 0, 0, 0, 0, 0, 0]])
    quantizers = map(BinaryQuantizer, range(2000))
    estimates = [
        quantizer.estimate(*quantizer.encode(vector), query).item()
        for quantizer in quantizers
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.006)


def test_similarity_bound_keeps_pairs_at_threshold_and_prunes_most_others():
    rng = np.random.default_rng(0)
    quantizer = BinaryQuantizer()
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    candidate_mask = quantizer.may_reach(
        *quantizer.encode(unit_vectors),
        generate_vectors_at_cosine(unit_vectors, 0.93, rng),
        0.93
    )
    assert candidate_mask.diagonal().all()
    assert candidate_mask.sum() < 2000 + 400
