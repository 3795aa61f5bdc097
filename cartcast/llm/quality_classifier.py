"""A boosted-tree quality classifier that uses only document-level text statistics as features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import columns
from cartcast.llm.boosted_trees import BoostedTrees, fit_trees, sigmoid
from cartcast.llm.staging import materialize
from cartcast.llm.text_statistics import (
    COUNTS,
    RATIOS,
    compute_text_counts,
    text_counts_column,
)
from cartcast.sources.storage import Location

MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 50_000


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[num] / np.maximum(counts[denom], 1) for num, denom in RATIOS.values()
    ]
    return np.column_stack([counts["n_words"], counts["n_lines"], *ratios])


@dataclass(frozen=True)
class QualityClassifier:
    trees: BoostedTrees

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> "QualityClassifier":
        """Train on `docs` (doc_id, text) and `labels` (doc_id, quality of 0 or 1).

        Samples the `max_rows` labelled documents with the lowest id hashes; only their statistics
        are collected to the driver. Null labels and labels without a matching document are
        ignored, and multiple labels for an id are averaged. Duplicate rows count once. If there
        are no valid labels, every score is 0.5.
        """
        sampled_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(*columns(label="avg(quality)"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_rows)
        )
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(materialize(sampled_labels, "training-ids")), "doc_id")
            .select(
                "doc_id", "label", text_counts_column(F.col("text")).alias("counts")
            )
            .select("doc_id", "label", "counts.*")
            .distinct()
            .orderBy("doc_id", *COUNTS)
            .limit(max_rows)
            .toArrow()
        )
        features = _build_feature_matrix(
            {name: sample[name].to_numpy() for name in COUNTS}
        )
        return cls(fit_trees(features, sample["label"].to_numpy()))

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is high quality. Null is scored as an empty string."""
        trees = self.trees

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    trees.margins(_build_feature_matrix(compute_text_counts(texts)))
                )
            )

        return predict_quality(text.cast("binary"))

    def filter(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Keep rows whose full text scores at least `min_score`, without a shuffle.

        The score depends only on the text, so duplicate rows are all kept or all dropped. All
        columns pass through unchanged, including nulls. Empty input produces empty output.
        """
        return docs.filter(self.score(F.col("text")) >= min_score)

    def save(self, target: Location) -> None:
        target.write_json(self.trees.as_json())

    @classmethod
    def load(cls, source: Location) -> "QualityClassifier":
        return cls(BoostedTrees.from_json(source.read_json()))
