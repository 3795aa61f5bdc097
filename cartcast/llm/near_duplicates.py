"""Near-duplicate document detection: SuperMinHash LSH candidates, verified on full shingle sets.

The result is equivalent to verifying every pair that shares a band, but pairs are never
materialized and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Members of oversized buckets are verified in two random blocks each. This merges a large cluster
   of near-duplicates into one component at linear cost.
3. Buckets that still span multiple components are verified in tiles, skipping pairs within their
   largest component. Documents that share too few shingles with other components are pruned
   first, which empties buckets caused only by a common passage.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import columns
from cartcast.llm.batches import (
    Batches,
    to_list_array,
    group_bounds,
    lengths_to_offsets,
    slice_batches,
    slice_batch_by_group,
)
from cartcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
    with_component_id,
)
from cartcast.llm.shingles import (
    compute_band_keys,
    compute_num_bands,
    shingle_sets,
    find_similar_pairs,
)
from cartcast.llm.staging import (
    PassthroughColumns,
    join_large_lookup,
    map_groups,
    materialize,
)
from cartcast.operators.skew import top_k

JACCARD_THRESHOLD = 0.8

# Maximum probability that a pair at the threshold shares no band. It drops sharply above that.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# A document's weight is its shingle count plus a constant, which bounds a block's bytes and rows.
BLOCK_WEIGHT = 100_000
_WEIGHT_PER_DOCUMENT = 200


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group `docs` (doc_id, text) into connected components by Jaccard similarity >= `threshold`.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest id in the component)
    and kept (whether doc_id equals component_id).

    Texts are never truncated, and the threshold is inclusive. A text that is null or has no words
    is never linked. A row with a null id is never linked either, and is kept with a null
    component. Rows that share an id are treated as one document, linked through any of their
    texts. Empty input returns no rows; other columns are ignored.
    """
    signatures = _compute_signatures(docs, threshold)
    forest = _find_duplicate_components(docs, signatures, threshold, block_weight)
    return with_component_id(
        signatures.select("doc_id", "n_shingles"), "doc_id", forest
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with all columns unchanged.

    If several rows share a kept id, only the one whose text sorts first is returned.
    """
    forest = _find_duplicate_components(
        docs, _compute_signatures(docs, threshold), threshold, BLOCK_WEIGHT
    )
    passthrough = PassthroughColumns(docs)
    rows = docs.filter("doc_id IS NOT NULL").select(*passthrough.renamed())
    return (
        top_k(rows, [passthrough["doc_id"]], f"{passthrough['text']} NULLS LAST", 1)
        .join(forest, F.col(passthrough["doc_id"]) == F.col("node"), "left_anti")
        .select(*passthrough.restored())
        .union(docs.filter("doc_id IS NULL"))
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")


def _compute_signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """Compute each row's shingle count, shingle set digest, and LSH bucket per band."""
    bands = compute_num_bands(threshold, MAX_FALSE_NEGATIVE_RATE)

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            doc_shingles = shingle_sets(batch["text"])
            buckets = to_list_array(
                compute_band_keys(doc_shingles, bands).ravel(),
                np.arange(len(doc_shingles) + 1) * bands,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(values) for values in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(values) for values in doc_shingles
                    ],
                    "buckets": buckets,
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return materialize(
        _select_texts(docs).mapInArrow(compute_batch_signatures, schema), "signatures"
    )


def _find_duplicate_components(
    docs: DataFrame, signatures: DataFrame, threshold: float, block_weight: int
) -> DataFrame:
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    weight = f"max(n_shingles) + {_WEIGHT_PER_DOCUMENT}"
    representatives = materialize(
        signatures.groupBy("digest").agg(
            *columns(doc_id="min(doc_id)", weight=weight, buckets="first(buckets)")
        ),
        "distinct-sets",
    )
    doc_to_representative = join_large_lookup(
        signatures.selectExpr("digest", "doc_id AS node"),
        representatives.selectExpr("digest", "doc_id AS parent"),
        "digest",
        ["node"],
    )
    edges = doc_to_representative.filter("node != parent").select("node", "parent")

    members = representatives.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "weight"
    )
    members = materialize(_with_bucket_load(members), "shared-buckets")
    candidate_ids = members.select("doc_id").distinct().hint("merge")
    texts = materialize(
        _select_texts(docs).join(candidate_ids, "doc_id").distinct(), "candidate-texts"
    )

    oversized_buckets = members.filter(f"load > {block_weight:d}")
    if not oversized_buckets.isEmpty():
        top_buckets = materialize(
            top_k(oversized_buckets, ["doc_id"], "load DESC, bucket", 2),
            "crowded-buckets",
        )
        block_index = f"pmod(xxhash64(bucket, doc_id), ceil(load / {block_weight:d}))"
        blocks = _with_bucket_load(top_buckets).selectExpr(
            "doc_id",
            "doc_id AS component_id",
            f"array(xxhash64(bucket, {block_index})) AS tiles",
        )
        edges = edges.union(_verify_candidates(blocks, texts, exact_threshold))
    forest = connected_components(edges)

    candidates = _find_candidate_groups(
        materialize(with_component_id(members, "doc_id", forest), "bucket-components")
    )
    candidates = _prune_candidates(candidates, texts, exact_threshold, block_weight)
    return connected_components(
        forest.union(
            _verify_candidates(
                _assign_tiles(candidates, block_weight), texts, exact_threshold
            )
        )
    )


def _with_bucket_load(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add each remaining bucket's total weight as `load`."""
    members = members.select("bucket", "doc_id", "weight")
    loads = members.groupBy("bucket").agg(*columns(load="sum(weight)", n="count(*)"))
    return join_large_lookup(
        members,
        materialize(loads.filter("n > 1").drop("n"), "loads"),
        "bucket",
        ["doc_id"],
    )


def _find_candidate_groups(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, keyed by the bucket's largest component (`core`).

    Buckets with the same core are merged, so pairs that collide in many bands are verified once.
    """
    largest_components = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            *columns(core="min_by(component_id, (-count, component_id))", n="count(*)")
        )
        .filter("n > 1")
    )
    candidates = join_large_lookup(
        members, materialize(largest_components, "open-buckets"), "bucket", ["doc_id"]
    )
    return materialize(
        candidates.select("core", "doc_id", "component_id", "weight").distinct(),
        "rivals",
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Drop members of large groups that cannot reach the threshold with another component.

    A document's overlap with another component is limited to shingles found in multiple components.
    """
    loads = candidates.groupBy("core").agg(*columns(load="sum(weight)"))
    large_groups = materialize(
        loads.filter(f"load > {2 * block_weight:d}"), "large-groups"
    )
    if large_groups.isEmpty():
        return candidates

    def extract_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            doc_shingles = shingle_sets(batch["text"])
            offsets = lengths_to_offsets([len(values) for values in doc_shingles])
            shingles = to_list_array(
                np.concatenate(doc_shingles).view(np.int64), offsets
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    candidates = join_large_lookup(candidates, large_groups, "core", ["doc_id"], "left")
    candidate_shingles = (
        candidates.filter("load IS NOT NULL")
        .select("doc_id", "component_id")
        .distinct()
        .join(texts, "doc_id")
        .mapInArrow(
            extract_shingles,
            "doc_id bigint, component_id bigint, shingles array<bigint>",
        )
    )
    occurrences = materialize(candidate_shingles, "shingle-sets").selectExpr(
        "doc_id",
        "component_id",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    spans_components = "min(component_id) < max(component_id)"
    shingle_flags = occurrences.groupBy("shingle").agg(
        *columns(bridges=spans_components)
    )
    eligible_docs = (
        join_large_lookup(
            occurrences,
            materialize(shingle_flags.filter("bridges"), "bridges"),
            "shingle",
            ["doc_id"],
        )
        .groupBy("doc_id")
        .agg(*columns(shared="count(*)", size="min(size)"))
        .filter(f"{threshold.denominator} * shared >= {threshold.numerator}L * size")
    )
    remaining = candidates.join(eligible_docs, "doc_id", "left").filter(
        "load IS NULL OR shared IS NOT NULL"
    )
    return materialize(
        remaining.select("core", "doc_id", "component_id", "weight"), "rivals"
    )


def _assign_tiles(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Assign each candidate to the `tiles` that cover all of its required comparisons.

    A group's non-core members are hashed into the first `outer` blocks, and its core into the rest.
    A tile is a pair of blocks, at least one of them outer; a two-block group is a single tile.
    """
    is_non_core = "component_id != core"
    layout = (
        candidates.groupBy("core")
        .agg(
            *columns(
                outer=f"ceil(sum(if({is_non_core}, weight, 0)) / {block_weight:d})",
                inner=f"ceil(sum(if({is_non_core}, 0, weight)) / {block_weight:d})",
            )
        )
        .filter("outer > 0")
    )
    doc_hash = "xxhash64(core, doc_id)"
    paired_blocks = (
        f"sequence(0, if({is_non_core}, greatest(outer + inner, 2), outer) - 1)"
    )
    tile_id = "xxhash64(core, least(own, other), greatest(own, other))"
    return (
        join_large_lookup(
            candidates, materialize(layout, "tile-layout"), "core", ["doc_id"]
        )
        .selectExpr(
            "*",
            f"if({is_non_core}, pmod({doc_hash}, outer), outer + pmod({doc_hash}, inner)) AS own",
        )
        .selectExpr(
            "doc_id",
            "component_id",
            f"transform(array_remove({paired_blocks}, own), other -> {tile_id}) AS tiles",
        )
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare full shingle sets within each tile and return a spanning forest of the matches."""

    def link_tiles(tiles: pa.RecordBatch) -> Batches:
        for batch in slice_batch_by_group(tiles, "tile", "text"):
            doc_shingles = shingle_sets(batch["text"])
            pairs = [
                start + find_similar_pairs(doc_shingles[start:stop], threshold)
                for start, stop in group_bounds(batch["tile"].to_numpy())
            ]
            yield build_spanning_forest(
                batch["component_id"].to_numpy(), *np.hstack(pairs)
            )

    members = members.join(texts, "doc_id")
    tile_members = members.selectExpr("explode(tiles) AS tile", "component_id", "text")
    return map_groups(tile_members, "tile", link_tiles, EDGE_SCHEMA)
