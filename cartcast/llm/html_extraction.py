"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. Branches whose layout and text repeat across pages
have low entropy and are treated as boilerplate. The tree is a table with one row per node, built by
aggregation, so even a very large host is never collected in one place. Each page is then pruned
using only the rows for its own nodes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import columns
from cartcast.llm.batches import Batches, slice_batches
from cartcast.llm.html_tree import Page, parse_page
from cartcast.llm.page_importance import MIN_IMPORTANCE, StyleNode, get_main_text
from cartcast.llm.staging import (
    ROW_KEY_TYPE,
    join_large_lookup,
    join_summary_lookup,
    compress_texts,
    materialize,
    decompress_texts,
)
from cartcast.llm.url_filter import extract_host


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return page_id, url and the article `text` for each row of `pages` (page_id, url, html).

    Text blocks are trimmed, have whitespace and `<br>` collapsed to single spaces, and are joined
    with newlines. A null or empty page produces empty text, and long pages are not truncated. A
    page whose URL is null or has no host is treated as its own site. Duplicate pages count once
    in the site's tree, but every input row produces one output row, with or without an id. Empty
    input returns no rows. A branch exactly at `min_importance` is kept. Other columns are ignored.
    """
    pages = _with_page_key(pages)
    nodes = _extract_page_nodes(pages)
    tree = materialize(_build_site_style_tree(nodes).filter("pages > 1"), "style-trees")
    page_styles = (
        join_summary_lookup(nodes.select("key", "path"), tree, "path", ["key"])
        .groupBy("key")
        .agg(*columns(nodes="collect_list((path, pages, presentation, content))"))
    )
    page_styles = materialize(page_styles, "page-styles", replacing=[nodes, tree])
    pages = pages.withColumn("html", compress_texts("html"))
    pages = join_large_lookup(pages, page_styles, "key", ["page_id", "url"], "left")
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return pages.mapInArrow(
        partial(_prune_boilerplate, min_importance=min_importance), schema
    )


def _with_page_key(pages: DataFrame) -> DataFrame:
    """Add a `key` struct holding the site hash (`id`) and the HTML hash (`content`)."""
    site_hash = f"xxhash64(coalesce(nullif({extract_host('url')}, ''), html))"
    key = f"struct({site_hash} AS id, xxhash64(html) AS content) AS key"
    return pages.selectExpr("page_id", "url", key, "binary(html) AS html")


def _parse_pages(batch: pa.RecordBatch, markup: pa.Array) -> Iterator[Page]:
    decoded_html = (
        (raw or b"").decode("utf-8-sig", errors="replace") for raw in markup.to_pylist()
    )
    return map(parse_page, decoded_html, batch["key"].field("id").to_pylist())


def _iter_page_nodes(page: Page) -> Iterator[tuple[int, int, int]]:
    """Yield (path, style hash, text hash) per node, where the style is its sequence of children."""
    children = defaultdict(list)
    texts = defaultdict(list)
    for element in page.elements:
        children[element.path] += (child.path for child in element.children)
        texts[element.path] += element.texts
    for path in children:
        style = repr([child for child, _ in groupby(children[path])])
        yield path, *map(xxhash.xxh3_64_intdigest, (style, "\n".join(texts[path])))


def _extract_page_nodes(pages: DataFrame) -> DataFrame:
    """Return (key, path, style, text) for every node of every distinct page."""

    def extract_nodes(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            parsed = enumerate(_parse_pages(batch, batch["html"]))
            rows = [
                (row_index, *node)
                for row_index, page in parsed
                for node in _iter_page_nodes(page)
            ]
            row_indices, *digests = np.array(rows, np.uint64).view(np.int64).T
            names = ["key", "path", "style", "text"]
            yield pa.record_batch([batch["key"].take(row_indices), *digests], names)

    schema = f"key {ROW_KEY_TYPE}, path bigint, style bigint, text bigint"
    return materialize(
        pages.select("key", "html").mapInArrow(extract_nodes, schema).distinct(),
        "page-nodes",
    )


def _build_site_style_tree(nodes: DataFrame) -> DataFrame:
    """Compute each node's page count (`pages`) and its style and text entropy, in base `pages`."""
    variant_counts = (
        nodes.selectExpr(
            "path", "stack(2, true, style, false, text) AS (is_style, variant)"
        )
        .groupBy("path", "is_style", "variant")
        .agg(F.count("*").alias("n"))
    )

    def build_entropy_expr(condition: str) -> str:
        sum_n_log_n = f"sum(if({condition}, n * ln(n), 0))"
        return f"round(1 - try_divide({sum_n_log_n}, sum(n) / 2 * ln(sum(n) / 2)), 6)"

    entropies = {
        "presentation": build_entropy_expr("is_style"),
        "content": build_entropy_expr("NOT is_style"),
    }
    return variant_counts.groupBy("path").agg(
        *columns(pages="sum(n) DIV 2", **entropies)
    )


def _prune_boilerplate(batches: Batches, min_importance: float) -> Batches:
    for batch in slice_batches(batches, "html"):
        texts = []
        for page, nodes in zip(
            _parse_pages(batch, decompress_texts(batch["html"])),
            batch["nodes"].to_pylist(),
        ):
            tree = {node.pop("path") % 2**64: StyleNode(**node) for node in nodes or ()}
            texts.append(get_main_text(page, tree, min_importance))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
