"""Build a shuffled, tokenized training set from raw documents. Part of `cartcast.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables.
Every stage but the last returns the `documents` schema. See the operators for how nulls,
duplicates and empty input are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.corpus import (
    TABLE_SCHEMAS,
    fit_pii_detector,
    fit_quality_classifier,
    load_piece_model,
    read_table,
)
from cartcast.llm.mixing import mix_sources
from cartcast.llm.near_duplicates import drop_near_duplicates
from cartcast.llm.staging import materialize
from cartcast.llm.tokenizer import encode


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*TABLE_SCHEMAS["documents"])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in `sf_dir` and drop documents scoring below 0.3."""
    return fit_quality_classifier(spark, sf_dir).filter(_select_document_columns(docs))


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping each cluster's lowest ID."""
    return drop_near_duplicates(_select_document_columns(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, which is null for null text."""
    redacted = fit_pii_detector(spark).redact(_select_document_columns(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their original document IDs.
    """
    return _select_document_columns(mix_sources(_select_document_columns(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, preserving their shuffled order.

    The output columns are doc_id, lang, source, token_ids and n_tokens.
    """
    texts = docs.select("doc_id", "lang", "source", "text")
    encoded = encode(texts, load_piece_model(), keep_order=True)
    return encoded.withColumn(
        "n_tokens", F.expr("bigint(coalesce(array_size(token_ids), 0))")
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_originals),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
