"""Load corpus tables from a data directory and provide the models and settings used on them."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartcast.errors import ModelError
from cartcast.llm.piece_model import PieceModel
from cartcast.llm.pii import PiiDetector
from cartcast.llm.pii_examples import generate_synthetic_examples
from cartcast.llm.quality_classifier import QualityClassifier
from cartcast.sources.formats import read_parquet
from cartcast.sources.storage import Location

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Hold out 20% of the documents; their labels are used only to evaluate the classifier.
IS_HOLDOUT = "crc32(binary(string(doc_id))) % 5 = 0"

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of `<data_dir>/<name>.parquet`, widening narrower numeric types."""
    return read_parquet(
        Location(spark, data_dir) / f"{name}.parquet", TABLE_SCHEMAS[name]
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the labelled documents in `data_dir`, excluding `IS_HOLDOUT` rows."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HOLDOUT})")
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def fit_pii_detector(spark: SparkSession) -> PiiDetector:
    """Fit a PII detector on built-in synthetic examples, as the corpus has no annotated spans."""
    return PiiDetector.fit(generate_synthetic_examples(spark))


def load_piece_model(path: str | None = None) -> PieceModel:
    """The SentencePiece model at `path`, by default the one in the folder `$TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ModelError(
                f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return PieceModel.from_bytes(Path(path).read_bytes())
