"""Brute-force, all-pairs DuckDB equivalents of the `queries` that can be fully expressed in SQL."""


def _connected_components_ctes(id_column: str) -> str:
    """Build CTEs that label each row of `nodes` with the lowest id reachable via `links` (a, b)."""
    return f"""
    reached AS (
        SELECT {id_column}, {id_column} AS other FROM nodes
        UNION SELECT {id_column}, b FROM reached JOIN links ON a = other
    ), components AS (SELECT {id_column}, min(other) AS component_id FROM reached GROUP BY ALL)
    """


NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), nodes AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1 : i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, sign(len(words))))
    ]) AS found
    FROM worded
), uses AS (SELECT doc_id, len(found) AS size, unnest(found) AS shingle FROM nodes
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM uses x JOIN uses y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), {_connected_components_ctes("doc_id")}
SELECT doc_id, len(found) AS n_shingles, component_id, doc_id = component_id AS kept
FROM nodes JOIN components USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id FROM embeddings
), usable AS (
    SELECT vec_id, label, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.93
), {_connected_components_ctes("vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM components
"""
