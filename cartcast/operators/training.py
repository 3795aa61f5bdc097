"""Feature scaler fitting and logistic regression training."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import ModelError
from cartcast.functions.sql import array, number, struct
from cartcast.model import FeatureWeight, PurchaseModel
from cartcast.schemas import FEATURES
from cartcast.sources.scratch import materialize

MAX_ITERATIONS = 1000
_TOLERANCE = 1e-10


def _scaler_stats_expr(feature: str) -> str:
    is_constant = f"min({feature}) = max({feature})"
    return struct(
        feature=f"'{feature}'",
        row_count="count(*)",
        mean=f"if({is_constant}, min({feature}), avg({feature}))",
        std=f"if({is_constant}, 1D, stddev_pop({feature}))",
        is_constant=is_constant,
    )


_SCALER = array(map(_scaler_stats_expr, FEATURES))


def fit_scaler(df: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation (1 for a constant feature)."""
    return df.selectExpr(f"inline({_SCALER})").filter("row_count > 0")


def fit_model(df: DataFrame, l2: float = 1.0) -> PurchaseModel:
    """Fit a logistic regression on `purchased`, minimising summed log loss + `l2`/2 * ||weights||^2.

    Pairs with identical features and label are first aggregated into one weighted example. The
    objective is unchanged, and the optimiser iterates over a table that scales with the catalog
    rather than the number of users. `df` is read twice, so it should be materialized.
    """
    summary = df.selectExpr("count(*)", "count_if(purchased = 1)", _SCALER).first()
    row_count, purchase_count, scaler_stats = summary
    if not 0 < purchase_count < row_count:
        raise ModelError("fitting needs both purchased and unpurchased pairs")

    scaled_expr = array(
        f"({s.feature} - {number(s.mean)}) / {number(s.std)}" for s in scaler_stats
    )
    # Materialize because the estimator plans its input four times and would re-aggregate each time.
    aggregated = materialize(df.groupBy(*FEATURES, "purchased").count())
    examples = aggregated.withColumn("features", array_to_vector(F.expr(scaled_expr)))
    # Spark minimises the mean loss, so the penalty is divided by the number of rows as well.
    model = LogisticRegression(
        labelCol="purchased",
        weightCol="count",
        regParam=l2 / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(examples)
    weights = zip(scaler_stats, model.coefficients.toArray(), strict=True)
    return PurchaseModel(
        model.intercept,
        tuple(
            FeatureWeight(s.feature, s.mean, s.std, float(coef)) for s, coef in weights
        ),
    )
