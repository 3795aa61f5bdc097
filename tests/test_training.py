"""Test fitted models against the exact optimum, computed in NumPy with Newton's method."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from cartcast.errors import InvalidDataError, ModelError
from cartcast.jobs.train import train_model
from cartcast.operators.split import allocate_holdout_counts, stratified_split
from cartcast.plans import features, models
from cartcast.plans.features_sql import FEATURE_VALIDATION, TRAINING_DATASET
from cartcast.plans.models_sql import BATCH_PREDICT_JOB
from cartcast.schemas import FEATURES, PAIR_KEY
from cartcast.sources.registry import ModelRegistry, served_model
from cartcast.sources.tables import Tables
from tests.odd_tables import MODELS, PRODUCTS
from tests.support import assert_same_rows, run_sql


class ReferenceModel:
    def __init__(self, rows):
        values = rows[list(FEATURES)].to_numpy(float)
        labels = rows["purchased"].to_numpy()
        self.mean = values.mean(axis=0)
        self.std = np.where(np.ptp(values, axis=0) == 0, 1, values.std(axis=0))
        design = self._design(rows)
        penalty = np.diag([0.0] + [1.0] * len(FEATURES))
        self.weights = np.zeros(len(penalty))
        for _ in range(300):
            proba = self.score(rows)
            gradient = design.T @ (proba - labels) + penalty @ self.weights
            hessian = (design.T * proba * (1 - proba)) @ design + penalty
            self.weights -= 0.5 * np.linalg.solve(hessian, gradient)

    def _design(self, rows):
        scaled = (rows[list(FEATURES)].to_numpy(float) - self.mean) / self.std
        return np.insert(scaled, 0, 1, axis=1)

    def score(self, rows):
        return np.exp(-np.logaddexp(0, -self._design(rows) @ self.weights))


def training_rows(folder):
    return run_sql(TRAINING_DATASET, folder).to_pandas()


def assert_optimal(spark, folder):
    reference = ReferenceModel(training_rows(folder))
    terms = {
        row.term: row for row in models.fit_propensity_model(spark, folder).collect()
    }
    fitted_weights = [terms[name].coef for name in ("intercept", *FEATURES)]
    assert fitted_weights == pytest.approx(reference.weights, rel=1e-4, abs=1e-4)
    assert [terms[name].mean for name in FEATURES] == pytest.approx(reference.mean)
    assert [terms[name].std for name in FEATURES] == pytest.approx(reference.std)


def test_fit_converges_to_optimum(spark, sample_dir, odd_dir):
    assert_optimal(spark, sample_dir)
    assert_optimal(spark, odd_dir)


def test_fit_handles_outlier_user_and_constant_features(spark, make_tables):
    rng = random.Random(1)
    products = [(f"p{n}", "casa", 0.1, n / 2, 0.3) for n in range(10)]
    pairs = [(f"u{rng.randrange(400)}", f"p{rng.randrange(10)}") for _ in range(12_000)]
    pairs += [("guest", "p0")] * 100_000
    events = [(*pair, "purchase" if rng.random() < 0.1 else "view") for pair in pairs]
    assert_optimal(spark, make_tables(shop_events=events, products=products).folder)


def test_fit_requires_both_classes(spark, make_tables):
    folder = make_tables(shop_events=[("u", "p_001", "view")], products=PRODUCTS).folder
    with pytest.raises(ModelError, match="both"):
        models.fit_propensity_model(spark, folder)


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (2, 2), (3, 3), (7, 93), (10**12 + 1, 3)]
)
def test_holdout_counts_are_proportional_to_class_sizes(sizes):
    counts = {label: size for label, size in enumerate(sizes) if size}
    holdout_counts = allocate_holdout_counts(counts, Fraction(1, 5))
    holdout_size = math.ceil(Fraction(sum(sizes), 5))
    assert sum(holdout_counts.values()) == holdout_size
    assert all(
        abs(holdout_counts[label] - Fraction(holdout_size * counts[label], sum(sizes)))
        < 1
        for label in counts
    )


def test_split_is_exact_unbiased_and_independent_of_partitioning(spark, either_plan):
    df = spark.range(10_003).selectExpr(
        "if(id < 4000, 'guest', string(id div 7)) AS user_id",
        "string(id) AS product_id",
        "int(id % 10 < 3) AS purchased",
    )
    holdout_df = stratified_split(df).where("split_side = 'test'")
    holdout_pdf = holdout_df.toPandas()
    assert holdout_pdf["purchased"].value_counts().to_dict() == {0: 1400, 1: 601}
    assert (holdout_pdf["user_id"] == "guest").mean() == pytest.approx(0.4, abs=0.04)
    assert_same_rows(
        stratified_split(df.repartition(3)).where("split_side = 'test'"), holdout_df
    )
    other_seed_df = stratified_split(df, seed=1).where("split_side = 'test'")
    assert other_seed_df.intersect(holdout_df).count() < 600


def test_holdout_rows_do_not_leak_into_training(spark, odd_dir):
    scored_df = models.holdout_predictions(spark, odd_dir)
    assert_same_rows(
        scored_df.select(scored_df.columns[:4]),
        features.stratified_split(spark, odd_dir),
    )
    rows = training_rows(odd_dir).merge(scored_df.toPandas(), "outer", validate="1:1")
    assert (rows["split_side"] == "test").sum() == math.ceil(len(rows) / 5)
    expected = ReferenceModel(rows[rows["split_side"] == "train"]).score(rows)
    assert rows["purchase_proba"].to_numpy() == pytest.approx(expected, abs=1e-5)
    assert (rows["predicted_purchase"] == (rows["purchase_proba"] > 0.5)).all()


def test_retrained_recommendations_match_reference_top_k(spark, odd_dir):
    candidates = run_sql(BATCH_PREDICT_JOB, odd_dir).to_pandas()
    candidates["exact"] = ReferenceModel(training_rows(odd_dir)).score(candidates)
    actual = models.retrained_recommendations(spark, odd_dir).toPandas()
    actual = actual.merge(candidates[[*PAIR_KEY, "exact"]]).sort_values(
        ["user_id", "item_rank"]
    )
    ranked = candidates.sort_values(["user_id", "exact"], ascending=[True, False])
    expected = ranked.groupby("user_id").head(10)
    for column in ("exact", "recommendation_score"):
        assert actual[column].to_numpy() == pytest.approx(
            expected["exact"].to_numpy(), abs=1e-5
        )


def test_training_job_reports_correct_holdout_metrics(spark, sample_dir):
    report = models.train_model_job(spark, sample_dir).first()
    rows = training_rows(sample_dir).merge(
        features.stratified_split(spark, sample_dir).toPandas()
    )
    train, test = (rows[rows["split_side"] == split] for split in ("train", "test"))
    scores = ReferenceModel(train).score(test)
    is_positive = test["purchased"].to_numpy() == 1
    pairwise_signs = np.sign(scores[is_positive][:, None] - scores[~is_positive])
    rejected_count = len(run_sql(FEATURE_VALIDATION, sample_dir))
    assert report[:6] == (
        7,
        len(rows),
        rejected_count,
        rows["purchased"].sum(),
        len(train),
        len(test),
    )
    assert report.accuracy == pytest.approx(((scores > 0.5) == is_positive).mean())
    assert report.roc_auc == pytest.approx((pairwise_signs.mean() + 1) / 2)
    assert report.roc_auc > 0.7


def test_registry_retains_baseline_and_all_trained_versions(spark, odd_dir, output):
    tables = Tables(spark, odd_dir)
    registry = ModelRegistry(output / "models")
    first_run = train_model(tables, output, "spring", run_id="a")
    second_run = train_model(tables, output, "summer", run_id="b")
    assert train_model(tables, output, "spring", run_id="a") == first_run
    assert registry.versions() == [2, 10, 11]
    model_card = registry.card(11)
    assert (model_card["version"], model_card["release_tag"]) == (11, "summer")
    assert model_card["input_features"] == list(FEATURES)
    assert model_card["training_metrics"] == second_run.metrics
    versions_df = Tables(spark, model_versions=registry.folder.path).model_versions
    assert served_model(versions_df, 10).model == first_run.version.model
    quarantined_df = spark.read.parquet(
        (output / "quarantine/rejected_pairs/batch=a").path
    )
    assert_same_rows(quarantined_df, run_sql(FEATURE_VALIDATION, odd_dir))


def test_strict_training_registers_no_new_version(spark, odd_dir, output):
    with pytest.raises(InvalidDataError):
        train_model(Tables(spark, odd_dir), output, "tag", strict=True)
    assert ModelRegistry(output / "models").versions() == [2]


def test_training_requires_two_rows_per_class(make_tables, output):
    events = [(f"u{n}", "p_001", "view" if n else "purchase") for n in range(9)]
    tables = make_tables(shop_events=events, products=PRODUCTS, model_versions=MODELS)
    with pytest.raises(ModelError, match="at least two"):
        train_model(tables, output, "tag")
