"""Distributed connected components for graphs of any size, using union-find within each task.

Edges are (node, parent) rows with parent < node. A hub appears only as a parent, so its edges are
distributed across all tasks, and each task processes at most one batch of them at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.functions.sql import columns
from cartcast.llm.batches import Batches
from cartcast.llm.staging import join_large_lookup, map_groups, materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to `n_nodes` - 1 to the smallest node in its connected component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def build_spanning_forest(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the edges (`ids[left]`, `ids[right]`) to one from each non-root ID to its root."""
    nodes, node_idx = np.unique(ids, return_inverse=True)
    parents = nodes[union_find(len(nodes), node_idx[left], node_idx[right])]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(parents != nodes)


def _merge_parents(links: pa.RecordBatch) -> Batches:
    endpoints = np.concatenate((links["node"], links["parent"]))
    yield build_spanning_forest(endpoints, *np.arange(len(endpoints)).reshape(2, -1))


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Find non-root nodes with children or multiple parents; `above` is the smallest parent."""
    endpoints = forest.selectExpr("stack(2, node, parent, parent, NULL) AS (id, above)")
    nodes = endpoints.groupBy("id").agg(*columns(above="min(above)", n="count(*)"))
    return nodes.filter("above IS NOT NULL AND n > 1").selectExpr(
        "id AS parent", "above"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, parent) rows mapping each non-root node to its component's smallest node.

    Each iteration points every edge at its grandparent (pointer jumping), which halves all path
    lengths, and then merges the parents of each node.
    """
    forest = materialize(links.select("node", "parent"), "links")
    while not (
        unconverged := materialize(_find_unconverged_nodes(forest), "unsettled")
    ).isEmpty():
        compressed = join_large_lookup(
            forest, unconverged, "parent", ["node"], "left"
        ).selectExpr("node", "coalesce(above, parent) AS parent")
        merged = map_groups(compressed, "node", _merge_parents, EDGE_SCHEMA)
        forest = materialize(merged, "links", replacing=[forest, unconverged])
    return forest


def with_component_id(df: DataFrame, id_column: str, forest: DataFrame) -> DataFrame:
    """Add `component_id` from the `connected_components` result, defaulting to the row's own ID."""
    roots = forest.toDF(id_column, "component_id")
    return df.join(roots, id_column, "left").selectExpr(
        *df.columns, f"coalesce(component_id, {id_column}) AS component_id"
    )
