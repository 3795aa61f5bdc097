"""DuckDB queries for `inputs`, and SQL fragments shared with the other plan modules."""


def up_to(column: str, upper_bound: int) -> str:
    """Build a SQL predicate checking that `column` is between 0 and `upper_bound`, inclusive.

    NaN is excluded explicitly because DuckDB relies on Parquet statistics, which omit it.
    """
    return f"(NOT isnan({column}) AND {column} BETWEEN 0 AND {upper_bound})"


USABLE_EVENTS = "SELECT * FROM shop_events WHERE user_id <> '' AND product_id <> ''"

DISTINCT_PRODUCTS = "SELECT DISTINCT * FROM products"

VALID_PRODUCTS = f"""
SELECT DISTINCT * FROM products
WHERE isfinite(price) AND price > 0
  AND {up_to("avg_rating", 5)} AND {up_to("popularity_score", 1)}
"""

FAILED_PRODUCT_RULES = f"""
list_filter([
    CASE WHEN isfinite(price) AND price > 0 THEN NULL ELSE 'price' END,
    CASE WHEN {up_to("avg_rating", 5)} THEN NULL ELSE 'avg_rating' END,
    CASE WHEN {up_to("popularity_score", 1)} THEN NULL ELSE 'popularity_score' END
], lambda rule: rule IS NOT NULL)
"""

INGEST_EVENT_FILES = r"""
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM event_file_lines
), terminated AS (
    SELECT *, if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line) || ',' AS body FROM lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(body, '("([^"]|"")*"|[^",]*),', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM terminated
), picked AS (
    SELECT l.file_name, l.line_no,
           list_has_all(h.fields, ['user_id', 'product_id', 'event_type']) IS TRUE AS known,
           coalesce(len(l.fields) = len(h.fields), false) AS whole,
           nullif(l.fields[list_position(h.fields, 'user_id')], '') AS user_text,
           nullif(l.fields[list_position(h.fields, 'product_id')], '') AS product_text,
           nullif(l.fields[list_position(h.fields, 'event_type')], '') AS type_text,
           l.fields[list_position(h.fields, 'event_time')] AS time_text
    FROM split l JOIN split h ON h.file_name = l.file_name AND h.is_header
    WHERE NOT l.is_header AND l.line <> ''
)
SELECT file_name, line_no,
       CASE WHEN NOT known THEN 'missing_columns'
            WHEN NOT whole THEN 'malformed'
            WHEN user_text IS NULL OR product_text IS NULL THEN 'missing_id'
            ELSE 'ok' END AS status,
       if(status = 'ok', user_text, NULL) AS user_id,
       if(status = 'ok', product_text, NULL) AS product_id,
       if(status = 'ok', type_text, NULL) AS event_type,
       if(status = 'ok' AND regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
          try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ'), NULL) AS event_time
FROM picked
"""

DATASET_OVERVIEW = f"""
SELECT (SELECT count(*) FROM shop_events) AS event_rows,
       count(*) AS usable_events,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT (user_id, product_id)) AS observed_pairs,
       count(DISTINCT (user_id, product_id)) FILTER (event_type = 'purchase') AS purchased_pairs,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS orphan_events,
       (SELECT count(*) FROM products) AS product_rows,
       (SELECT count(DISTINCT product_id) FROM products) AS product_count,
       (SELECT list_sort(list_distinct(list(category))) FROM products) AS categories
FROM ({USABLE_EVENTS})
"""

PRICE_QUARTILES = f"""
SELECT grouping(category) = 1 AS is_overall, category, count(*) AS product_count,
       quantile_cont(price, 0.25) AS price_p25, quantile_cont(price, 0.75) AS price_p75
FROM ({DISTINCT_PRODUCTS}) WHERE isfinite(price)
GROUP BY ROLLUP (category)
"""
