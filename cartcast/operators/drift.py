"""Feature drift between the training data and prediction snapshots.

Both datasets are first aggregated to counts per distinct feature value. Medians, deciles, the
population stability index (PSI) and the Kolmogorov-Smirnov (KS) statistic are computed exactly
from those counts, so each large input is scanned once and never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import InvalidDataError
from cartcast.functions.sql import aliased, array, columns, number
from cartcast.functions.statistics import (
    MEDIAN,
    Quantile,
    weighted_histogram,
    ks_p_value,
    population_stability_index,
)
from cartcast.operators.ordered import running_totals
from cartcast.operators.skew import Salting, colocate, fits_one_task
from cartcast.operators.snapshots import accepted_rows
from cartcast.schemas import FEATURES
from cartcast.sources.scratch import materialize_with_metrics

# Drift thresholds for the median shift, PSI and KS tests.
MAX_MEDIAN_SHIFT = 0.5
MAX_STABILITY_INDEX = 0.25
KS_SIGNIFICANCE = 0.05

BINS = 10
_MEDIAN_EPSILON = 1e-9
_GROUP_KEYS = ("snapshot_file", "feature")
_SIDES = ("training", "prediction")

_ROW_COUNT_AGGS = {f"{side}_rows": f"sum({side}_count)" for side in _SIDES}
_MEDIAN_AGGS = {
    f"{side}_median": MEDIAN.of_cumulative(
        "feature_value", f"{side}_so_far", f"{side}_total"
    )
    for side in _SIDES
}
_KS_STATISTIC_AGG = {"ks_statistic": "max(abs(training_cdf - prediction_cdf))"}
_BIN_COUNT_AGGS = {
    f"{side}_bins": weighted_histogram("feature_value", "edges", BINS, f"{side}_count")
    for side in _SIDES
}


def with_stability_index(binned: DataFrame) -> DataFrame:
    """Add the PSI and its drift flag, given `edges` and each side's `_bins` and `_rows` columns."""
    psi_expr = population_stability_index(
        "slice(training_bins, 1, bin_count)",
        "training_rows",
        "slice(prediction_bins, 1, bin_count)",
        "prediction_rows",
    )
    return binned.selectExpr(
        "*",
        "size(edges) - 1 AS bin_count",
        f"{psi_expr} AS psi",
        f"psi > {number(MAX_STABILITY_INDEX)} AS psi_drift_detected",
    )


def _with_median_shift(medians: DataFrame) -> DataFrame:
    scale = f"greatest(abs(training_median), {_MEDIAN_EPSILON})"
    return medians.selectExpr(
        "*",
        f"abs(prediction_median - training_median) / {scale} AS median_relative_diff",
        f"median_relative_diff > {number(MAX_MEDIAN_SHIFT)} AS median_drift_detected",
    )


def _with_ks_test(ks_stats: DataFrame) -> DataFrame:
    return ks_stats.selectExpr(
        "*",
        f"{ks_p_value('ks_statistic', 'training_rows', 'prediction_rows')} AS ks_p_value",
        f"ks_p_value < {number(KS_SIGNIFICANCE)} AS ks_drift_detected",
    )


def _aggregate_and_join_training(df: DataFrame, **aggs: str) -> DataFrame:
    """Aggregate each side alone, then give every snapshot's figures those of the training rows."""
    training_template = (
        "max(if(snapshot_file IS NULL, {}, NULL)) OVER (PARTITION BY feature)"
    )
    return (
        df.groupBy(*_GROUP_KEYS)
        .agg(*columns(**aggs))
        .selectExpr(
            *_GROUP_KEYS,
            *(f"{training_template.format(name)} AS training_{name}" for name in aggs),
            *(f"{name} AS prediction_{name}" for name in aggs),
        )
        .filter("snapshot_file IS NOT NULL")
    )


def value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each `feature_value` per `feature`.

    Rows are pre-aggregated by full feature vector to reduce the data before unpivoting.
    """
    stack_args = ", ".join(f"'{feature}', double({feature})" for feature in FEATURES)
    return (
        df.groupBy(*group_cols, *FEATURES)
        .count()
        .selectExpr(
            "*", f"stack({len(FEATURES)}, {stack_args}) AS (feature, feature_value)"
        )
        .groupBy(*group_cols, "feature", "feature_value")
        .agg(*columns(value_count="sum(count)"))
    )


def decile_edges(counts: DataFrame, distinct_count: int) -> DataFrame:
    """Compute distinct decile `edges` per feature from `value_counts` (at most five small rows)."""
    cumulative = running_totals(
        counts,
        ["feature"],
        ["feature_value"],
        {"so_far": "value_count"},
        {"total": "value_count"},
        group_rows=distinct_count,
    )
    deciles = array(
        Quantile(100 * step // BINS).of_cumulative("feature_value", "so_far", "total")
        for step in range(BINS + 1)
    )
    return cumulative.groupBy("feature").agg(
        *columns(edges=f"array_distinct({deciles})")
    )


def training_baseline(training: DataFrame) -> DataFrame:
    """Compute each feature's drift baseline: `edges`, `training_bins` and `training_rows`."""
    counts, metrics = materialize_with_metrics(value_counts(training), rows="count(*)")
    if not metrics["rows"]:
        raise InvalidDataError("drift cannot be measured without training rows")
    edges = F.broadcast(decile_edges(counts, metrics["rows"]))
    aggs = columns(
        training_bins=weighted_histogram("feature_value", "edges", BINS, "value_count"),
        training_rows="sum(value_count)",
    )
    return (
        counts.join(edges, "feature")
        .groupBy("feature")
        .agg(*aggs)
        .join(edges, "feature")
    )


class FeatureDrift:
    """Compares the accepted rows of every snapshot with the training rows, feature by feature."""

    def __init__(self, training: DataFrame, snapshots: DataFrame) -> None:
        combined = training.selectExpr(
            "string(NULL) AS snapshot_file", *FEATURES
        ).union(accepted_rows(snapshots).select("snapshot_file", *FEATURES))
        counts, metrics = materialize_with_metrics(
            value_counts(combined, ["snapshot_file"]),
            values="count(*)",
            training_values="count_if(snapshot_file IS NULL)",
        )
        if not metrics["training_values"]:
            raise InvalidDataError("drift cannot be measured without training rows")
        self._distinct_values = metrics["values"]
        self._training_values = metrics["training_values"]
        self._counts = counts
        self._training = counts.filter("snapshot_file IS NULL").drop("snapshot_file")
        self._predictions = counts.filter("snapshot_file IS NOT NULL")

    def ecdf(self) -> DataFrame:
        """Return the training and prediction empirical CDFs at every value in either dataset."""
        return self._cumulative().select(
            *_GROUP_KEYS,
            "feature_value",
            "training_count",
            "prediction_count",
            "training_cdf",
            "prediction_cdf",
        )

    def median_shift(self) -> DataFrame:
        cumulative = running_totals(
            self._counts,
            _GROUP_KEYS,
            ["feature_value"],
            {"so_far": "value_count"},
            {"total": "value_count"},
            group_rows=self._distinct_values,
        )
        median = MEDIAN.of_cumulative("feature_value", "so_far", "total")
        return _with_median_shift(
            _aggregate_and_join_training(cumulative, median=median)
        )

    def ks_test(self) -> DataFrame:
        ks_stats = (
            self._cumulative()
            .groupBy(*_GROUP_KEYS)
            .agg(*columns(**_ROW_COUNT_AGGS, **_KS_STATISTIC_AGG))
        )
        return _with_ks_test(ks_stats)

    def stability(self) -> DataFrame:
        """Compute the PSI. Values outside the training range count only in the denominator."""
        psi_stats = with_stability_index(self._histograms())
        return psi_stats.select(*_GROUP_KEYS, "bin_count", "psi", "psi_drift_detected")

    def histogram(self) -> DataFrame:
        """Return training and prediction counts per training decile bin, including empty bins."""
        upper_edges = "posexplode(slice(edges, 2, size(edges))) AS (place, upper_edge)"
        return (
            self._histograms()
            .selectExpr("*", upper_edges)
            .selectExpr(
                *_GROUP_KEYS,
                *aliased(bin_no="place + 1", lower_edge="edges[place]"),
                "upper_edge",
                *(f"{side}_bins[place] AS {side}_count" for side in _SIDES),
            )
        )

    def report(self) -> DataFrame:
        """Run all three tests and set `drift_detected` if any of them detects drift."""
        edges = self._edges()
        aggs = columns(
            **_ROW_COUNT_AGGS, **_BIN_COUNT_AGGS, **_MEDIAN_AGGS, **_KS_STATISTIC_AGG
        )
        stats = (
            self._cumulative().join(edges, "feature").groupBy(*_GROUP_KEYS).agg(*aggs)
        )
        stats = stats.join(edges, "feature")
        return _with_ks_test(
            with_stability_index(_with_median_shift(stats))
        ).selectExpr(
            *_GROUP_KEYS,
            *_MEDIAN_AGGS,
            "median_relative_diff",
            "median_drift_detected",
            "psi",
            "psi_drift_detected",
            "ks_statistic",
            "ks_p_value",
            "ks_drift_detected",
            "median_drift_detected OR psi_drift_detected OR ks_drift_detected AS drift_detected",
        )

    def _side_by_side(self) -> DataFrame:
        """Return training and prediction counts per snapshot, feature and value."""
        key_cols = [*_GROUP_KEYS, "feature_value"]
        snapshot_features = self._predictions.select(*_GROUP_KEYS).distinct()
        if fits_one_task(snapshot_features, self._training_values):
            joined = self._training.join(snapshot_features, "feature")
        else:
            salting = Salting(self._training, ["feature"])
            joined = salting.join(self._training, snapshot_features, ["feature_value"])
        training = joined.selectExpr(
            *key_cols, "value_count AS training_count", "0L AS prediction_count"
        )
        combined = training.union(
            self._predictions.selectExpr(*key_cols, "0L", "value_count")
        )
        return (
            colocate(combined, _GROUP_KEYS, self._distinct_values)
            .groupBy(*key_cols)
            .agg(*columns(**{f"{side}_count": f"sum({side}_count)" for side in _SIDES}))
        )

    def _cumulative(self) -> DataFrame:
        return running_totals(
            self._side_by_side(),
            _GROUP_KEYS,
            ["feature_value"],
            {f"{side}_so_far": f"{side}_count" for side in _SIDES},
            {f"{side}_total": f"{side}_count" for side in _SIDES},
            group_rows=self._distinct_values,
        ).selectExpr(
            "*", *(f"{side}_so_far / {side}_total AS {side}_cdf" for side in _SIDES)
        )

    def _edges(self) -> DataFrame:
        return F.broadcast(decile_edges(self._training, self._training_values))

    def _histograms(self) -> DataFrame:
        edges = self._edges()
        bins = weighted_histogram("feature_value", "edges", BINS, "value_count")
        binned = self._counts.join(edges, "feature")
        return _aggregate_and_join_training(
            binned, rows="sum(value_count)", bins=bins
        ).join(edges, "feature")
