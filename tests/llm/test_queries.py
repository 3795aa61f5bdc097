"""Compare query results on the sample tables with SQL and Python reference implementations."""

import hashlib
import html
import re

import duckdb
import pytest

from cartcast.llm import queries, queries_sql
from cartcast.llm.__main__ import main
from cartcast.llm.corpus import read_table
from tests.llm.test_repeated_passages import brute_force_repeated_passages
from tests.support import assert_same_rows


@pytest.mark.parametrize("table", ["documents", "embeddings"])
def test_near_duplicates_match_sql_reference(spark, sample_dir, table):
    query_name = f"near_duplicate_{table}"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
        expected = connection.sql(
            getattr(queries_sql, query_name.upper())
        ).to_arrow_table()
    assert_same_rows(getattr(queries, query_name)(spark, sample_dir), expected)


def test_repeated_passage_removal_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_repeated_passages([doc.text for doc in docs], 400)
    ):
        n_bytes = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc.doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passage_removal(spark, sample_dir), expected)


def test_cli_writes_article_text_from_sample_pages(spark, sample_dir, output):
    expected = []
    for page_id, url, markup in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert (
        main(["page_texts", "--data", f"{output}/absent", "--output", output.path]) == 1
    )
    assert main(["page_texts", "--data", sample_dir, "--output", output.path]) == 0
    assert_same_rows(spark.read.parquet(output.path), expected)
