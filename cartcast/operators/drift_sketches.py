"""Approximate feature profiling and drift detection.

Uses fixed-size quantile sketches in a single pass and shuffles only the sketches. Unlike the
exact metrics, the cost does not depend on feature cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import array, columns, number, struct
from cartcast.operators.snapshots import accepted_rows
from cartcast.schemas import FEATURES

TRAINING = "training"

# A sketch has a rank error of at most 1/1000, and a grid of 400 quantiles adds 1/800. The
# combined error of two such distributions is therefore less than half the tolerance.
KS_TOLERANCE = 0.01
_SKETCH_ACCURACY = 1000
_GRID_POINTS = 400

# The two-sample Kolmogorov-Smirnov coefficient at the 5% significance level.
_KS_COEFFICIENT = 1.3581


def _feature_profiles(
    training: DataFrame, snapshots: DataFrame, probabilities: str
) -> DataFrame:
    """Compute the row count, exact range and approximate quantiles per source and feature."""
    sources = training.selectExpr("string(NULL) AS snapshot_file", *FEATURES).union(
        accepted_rows(snapshots).select("snapshot_file", *FEATURES)
    )
    profiles = array(
        struct(
            feature=f"'{name}'",
            lowest=f"double(min({name}))",
            highest=f"double(max({name}))",
            quantiles=f"percentile_approx(double({name}), {probabilities}, {_SKETCH_ACCURACY})",
        )
        for name in FEATURES
    )
    return (
        sources.groupBy("snapshot_file")
        .agg(*columns(row_count="count(*)", profiles=profiles))
        .selectExpr("snapshot_file", "row_count", "inline(profiles)")
    )


def approximate_deciles(training: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deciles 0 to 10 of each feature, for the training rows and for every snapshot."""
    probabilities = array(number(decile / 10) for decile in range(1, 10))
    deciles = "concat(array(lowest), quantiles, array(highest))"
    return (
        _feature_profiles(training, snapshots, probabilities)
        .selectExpr(
            "*",
            f"coalesce(snapshot_file, '{TRAINING}') AS source",
            f"posexplode({deciles}) AS (decile, feature_value)",
        )
        .select("source", "feature", "decile", "row_count", "feature_value")
    )


def approximate_ks(training: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic from quantile grids and classify it as 'drift',
    'stable' or 'unsure', allowing for the approximation error."""
    grid = array(number((point + 0.5) / _GRID_POINTS) for point in range(_GRID_POINTS))
    profiles = _feature_profiles(training, snapshots, grid)
    # One row per feature.
    baseline = profiles.filter("snapshot_file IS NULL").selectExpr(
        "feature", "row_count AS training_rows", "quantiles AS training_quantiles"
    )
    cdf_steps = (
        profiles.filter("snapshot_file IS NOT NULL")
        .join(F.broadcast(baseline), "feature")
        .selectExpr(
            "snapshot_file",
            "feature",
            f"{_KS_COEFFICIENT}D * sqrt(1D / row_count + 1D / training_rows) AS critical_value",
            """inline(concat(
                transform(quantiles, v -> struct(v AS value, 1 AS step)),
                transform(training_quantiles, v -> struct(v AS value, -1 AS step))))""",
        )
    )
    cdf_diff = f"sum(step) OVER (PARTITION BY snapshot_file, feature ORDER BY value) / {_GRID_POINTS}"
    verdict = f"""CASE
        WHEN ks_estimate - {number(KS_TOLERANCE)} > critical_value THEN 'drift'
        WHEN ks_estimate + {number(KS_TOLERANCE)} < critical_value THEN 'stable'
        ELSE 'unsure'
    END"""
    return (
        cdf_steps.selectExpr("*", f"{cdf_diff} AS gap")
        .groupBy("snapshot_file", "feature")
        .agg(
            *columns(ks_estimate="max(abs(gap))", critical_value="max(critical_value)")
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )
