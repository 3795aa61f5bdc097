"""Queries that run each operator on a full table, as `(spark, data_dir) -> DataFrame` functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.sql import aliased, array, columns, evaluate_once
from cartcast.llm.corpus import (
    IS_HOLDOUT,
    fit_pii_detector,
    fit_quality_classifier,
    load_piece_model,
    read_table,
)
from cartcast.llm.embedding_duplicates import group_similar_embeddings
from cartcast.llm.html_extraction import extract_main_text
from cartcast.llm.mixing import mix_sources
from cartcast.llm.near_duplicates import group_near_duplicates
from cartcast.llm.pii_candidates import PII_TYPES
from cartcast.llm.quality_classifier import MIN_SCORE
from cartcast.llm.quality_rules import evaluate_quality_rules
from cartcast.llm.repeated_passages import remove_repeated_passages
from cartcast.llm.tokenizer import encode
from cartcast.llm.url_filter import UrlRule, classify_urls, label_spam_pages

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the holdout labels."""
    score = fit_quality_classifier(spark, data_dir).score(F.col("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", *columns(held_out=IS_HOLDOUT), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, label_spam_pages(pages), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a shingle Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and group within its label, at cosine similarity >= 0.93."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return per-document counts and an output hash."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *aliased(
            n_bytes="bigint(coalesce(octet_length(text), 0))",
            n_removed="aggregate(removed_spans, 0L, (n, span) -> n + span.stop - span.start)",
            n_spans="bigint(size(removed_spans))",
            kept_sha256="sha2(kept_bytes, 256)",
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:stop, and count and hash the `certain` ones."""

    def serialize_spans(condition: str) -> str:
        by_kind = array(
            f"filter(found, s -> s.kind = '{kind}' AND {condition})"
            for kind in PII_TYPES
        )
        formatted = f"transform(flatten({by_kind}), s -> concat_ws(':', s.kind, s.start, s.stop))"
        return f"array_join({formatted}, ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(found, s -> s.kind = '{kind}' AND s.certain)))"
        for kind in PII_TYPES
    }
    annotated_docs = fit_pii_detector(spark).find(
        read_table(spark, data_dir, "documents")
    )
    return annotated_docs.selectExpr(
        "doc_id", evaluate_once("pii_spans", "found")
    ).selectExpr(
        "doc_id",
        *aliased(
            **counts,
            base_sha256=f"sha2({serialize_spans('s.certain')}, 256)",
            spans=serialize_spans("true"),
        ),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the ids round-trip."""
    encoded = encode(
        read_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )
    n_tokens = "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens"
    return encoded.selectExpr("doc_id", "token_ids", n_tokens, "round_trips")
