"""Near-duplicate embedding detection: filter pairs by binary code, then verify by exact cosine.

Vectors are compared in tiles (pairs of bounded-size blocks). Each tile returns only link counts and
a spanning forest, so a large duplicate cluster is spread over many tasks and its pairs are never
materialized. A label with too many blocks for that is first partitioned by random-hyperplane LSH.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import columns, is_finite
from cartcast.llm.batches import (
    Batches,
    to_list_array,
    unflatten_bytes,
    flatten_bytes,
    group_bounds,
)
from cartcast.llm.binary_codes import BinaryQuantizer, normalize_rows
from cartcast.llm.components import connected_components, union_find, with_component_id
from cartcast.llm.staging import (
    join_large_lookup,
    join_summary_lookup,
    map_groups,
    materialize,
)

MIN_COSINE = 0.93
BLOCK_ROWS = 1024

# Maximum probability that a pair exactly at the threshold shares no LSH cell in any band.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_MAX_BITS = 40
_DIGEST_FIELD = "digest struct<a: bigint, b: bigint>"


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link `vectors` (vec_id, embedding, label) with the same label and cosine >= `min_cosine`.

    Returns one row per input row: vec_id, n_links (number of directly linked rows), component_id
    (smallest id in the connected component) and kept (whether vec_id equals component_id).

    Every link is verified in double precision, and the threshold is inclusive. A row is never
    linked if its id or label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows link with
    each other, and rows that share an id share a component. Empty input returns no rows; other
    columns are ignored.
    """
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        f" AND forall(vector, x -> x IS NOT NULL AND {is_finite('x')})"
    )
    digest = "struct(xxhash64(label, vector) AS a, xxhash64(vector, label) AS b)"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    ).selectExpr(
        "vec_id",
        "vector",
        "xxhash64(label, size(vector)) AS space",
        f"if({is_valid}, {digest}, NULL) AS digest",
    )
    distinct_vectors = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "space", "vector")
        .agg(*columns(node="min(vec_id)", copies="count(*)")),
        "distinct-vectors",
    )

    coder = BinaryQuantizer(seed)
    tiles = _assign_tiles(
        _encode_vectors(distinct_vectors, coder, min_cosine, block_rows), block_rows
    )
    link_fn = partial(_link_tiles, coder=coder, min_cosine=min_cosine)
    schema = f"{_DIGEST_FIELD}, node bigint, parent bigint, links bigint"
    tile_links = materialize(map_groups(tiles, "tile", link_fn, schema), "tile-links")

    link_counts = (
        distinct_vectors.selectExpr("digest", "node", "copies - 1 AS links")
        .union(tile_links.select("digest", "node", "links"))
        .groupBy("digest")
        .agg(*columns(original="min(node)", n_links="sum(links)"))
        .filter("n_links > 0")
    )
    rows = rows.select("vec_id", "digest")
    rows = join_large_lookup(
        rows, materialize(link_counts, "link-counts"), "digest", ["vec_id"], "left"
    )
    rows = materialize(rows.drop("digest"), "linked-vectors")
    duplicate_edges = rows.filter("vec_id != original").select("vec_id", "original")
    similarity_edges = tile_links.filter("node != parent").select("node", "parent")
    forest = connected_components(similarity_edges.union(duplicate_edges))
    row_link_counts = rows.selectExpr("vec_id", "coalesce(n_links, 0) AS n_links")
    return with_component_id(row_link_counts, "vec_id", forest).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def choose_lsh_params(
    n_vectors: int, min_cosine: float, block_rows: int
) -> tuple[int, int]:
    """Return (bands, bits per band) that minimize replication within `MAX_FALSE_NEGATIVE_RATE`."""
    bit_collision_prob = 1 - math.acos(min_cosine) / math.pi

    def compute_num_bands(bits: int) -> int:
        miss_prob = 1 - bit_collision_prob**bits
        return (
            math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    def estimate_replication(bits: int) -> float:
        return compute_num_bands(bits) * max(1, n_vectors / 2**bits / block_rows)

    bits = min(range(_MAX_BITS), key=estimate_replication)
    return compute_num_bands(bits), bits


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))


def _encode_vectors(
    distinct_vectors: DataFrame,
    coder: BinaryQuantizer,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Materialize each vector with its binary `code`, correction `factor` and LSH cell per band."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("space")
            for start, stop in group_bounds(batch["space"].to_numpy()):
                group = batch[start:stop]
                unit_vectors, row_offsets = _to_unit_vectors(group), np.arange(
                    len(group) + 1
                )
                codes, factors = coder.encode(unit_vectors)
                bands, bits = choose_lsh_params(
                    group["count"][0].as_py(), min_cosine, block_rows
                )
                cells = np.column_stack(
                    [coder.cells(unit_vectors, band, bits) for band in range(bands)]
                )
                new_columns = {
                    "code": unflatten_bytes(
                        codes.ravel(), row_offsets * codes.shape[1]
                    ),
                    "factor": factors,
                    "bits": np.full(len(group), bits),
                    "cells": to_list_array(cells.ravel(), row_offsets * bands),
                }
                yield pa.record_batch(
                    {name: group[name] for name in input_columns} | new_columns
                )

    input_columns = distinct_vectors.columns
    sizes = materialize(distinct_vectors.groupBy("space").count(), "label-sizes")
    with_sizes = join_summary_lookup(distinct_vectors, sizes, "space", ["digest"])
    code_fields = "code binary, factor double, bits bigint, cells array<bigint>"
    return materialize(
        with_sizes.mapInArrow(
            encode, f"{distinct_vectors.schema.toDDL()}, {code_fields}"
        ),
        "codes",
    )


def _assign_tiles(encoded_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Hash each LSH cell into blocks and build one tile per block pair, including self-pairs."""
    members = (
        encoded_vectors.selectExpr("*", "posexplode(cells) AS (band, sides)")
        .withColumn("cell", F.xxhash64("space", "band", "sides"))
        .drop("cells", "space", "sides")
    )
    layout = members.groupBy("cell").count().filter("count > 1")
    layout = layout.selectExpr("cell", f"ceil(count / {block_rows:d}) AS blocks")
    return (
        join_summary_lookup(
            members, materialize(layout, "cell-layout"), "cell", ["digest"]
        )
        .withColumn("own", F.expr("pmod(digest.a, blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "tile", F.expr("xxhash64(cell, least(own, other), greatest(own, other))")
        )
        .withColumn("side", F.expr("int(sign(own - other))"))
        .drop("cell", "blocks", "own", "other")
    )


def _link_tiles(
    tiles: pa.RecordBatch, coder: BinaryQuantizer, min_cosine: float
) -> Batches:
    """For each linked vector in a tile, yield its linked row count and smallest reachable node."""
    results = []
    for start, stop in group_bounds(tiles["tile"].to_numpy()):
        tile = tiles[start:stop].sort_by("node")
        left, right = _find_similar_pairs(tile, coder, min_cosine)
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        parents = tile["node"].take(union_find(len(tile), left, right))
        result = {
            "digest": tile["digest"],
            "node": tile["node"],
            "parent": parents,
            "links": link_counts,
        }
        results.append(pa.record_batch(result).filter(link_counts > 0))
    yield pa.concat_batches(results)


def _find_similar_pairs(
    tile: pa.RecordBatch, coder: BinaryQuantizer, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs across the tile's two blocks, or within its only block.

    Pairs that share a cell in an earlier band are excluded to avoid double counting.
    """
    unit_vectors = _to_unit_vectors(tile)
    side = tile["side"].to_numpy()
    codes = flatten_bytes(tile["code"])[0].reshape(len(tile), -1)
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    factors = tile["factor"].to_numpy()
    candidates = coder.may_reach(
        codes[left], factors[left], unit_vectors[right], min_cosine
    )
    if side[0] == 0:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left, right = left[row_mask], right[column_mask]
    verified = candidates[row_mask][:, column_mask] & (
        unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    )
    row, column = np.nonzero(verified)
    left, right = left[row], right[column]

    for earlier_band in range(tile["band"][0].as_py()):
        if not len(left):
            break
        cells = coder.cells(unit_vectors, earlier_band, tile["bits"][0].as_py())
        cells_differ = cells[left] != cells[right]
        left = left[cells_differ]
        right = right[cells_differ]
    return left, right
