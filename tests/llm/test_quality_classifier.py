import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm.boosted_trees import fit_trees
from cartcast.llm.corpus import IS_HOLDOUT, read_table
from cartcast.llm.quality_classifier import QualityClassifier
from cartcast.llm.queries import quality_scores
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)
    trees = fit_trees(features[:2500], labels[:2500], n_trees=30)
    margins = trees.margins(features[2500:])
    assert ((margins > 0) == labels[2500:]).mean() > 0.96
    holdout_df = spark.createDataFrame(
        features[2500:].tolist(), "a double, b double, c double"
    )
    sql_margins = [
        row[0] for row in holdout_df.selectExpr(trees.margin_sql("abc")).collect()
    ]
    assert sql_margins == pytest.approx(margins)


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    holdout_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert {row.quality for row in holdout_rows} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in holdout_rows]) >= 0.95

    flipped = labels.selectExpr(
        "doc_id", f"if({IS_HOLDOUT}, 1 - quality, quality) AS quality"
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    metadata_overrides = {"lang": F.lit("x"), "source": F.lit("y")}
    modified_docs = read_table(spark, sample_dir, "documents").withColumns(
        metadata_overrides
    )
    modified_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)


def test_reloaded_model_filters_edge_case_rows(spark, output):
    high_quality = [(n, generate_text(40 + n, n)) for n in range(60)] + [
        (None, generate_text(200_000, "long"))
    ] * 2
    # Synthetic low-quality documents.
    low_quality = [(n, generate_text(n, n).upper()) for n in range(60, 90)]
    low_quality += [(n, [None, ""][n % 2]) for n in range(90, 120)]
    docs = with_conflicting_columns(documents(spark, high_quality + low_quality))
    labels = [(n, int(n < 60)) for n in range(120)] * 2 + [
        (1, None),
        (None, 0),
        (999, 0),
    ]
    QualityClassifier.fit(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=100
    ).save(output)
    classifier = QualityClassifier.load(output)
    assert_same_rows(
        classifier.filter(docs),
        with_conflicting_columns(documents(spark, high_quality)),
    )
    assert classifier.filter(documents(spark, [])).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    classifier = QualityClassifier.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert docs.select(classifier.score(docs.text)).collect() == [(0.5,), (0.5,)]
