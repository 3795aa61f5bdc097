"""SQL expressions for scores, quantiles and drift metrics."""

from collections.abc import Mapping
from dataclasses import dataclass

# Minimum bin proportion for PSI, which keeps the logarithm finite for empty bins.
PSI_SHARE_FLOOR = 1e-6

# Below this scaled distance the Kolmogorov series converges slowly and equals 1 to 12 decimal
# places. At or above it, 100 terms are enough for full double precision.
_KS_SMALL_DISTANCE = 0.2
_KS_TERMS = 100
_KS_MIN_P_VALUE = 1e-300


def logistic_score(
    intercept: str, feature_params: Mapping[str, tuple[str, str, str]]
) -> str:
    """Compute a logistic regression probability from each feature's (mean, std, coef)."""
    terms = (
        f"{coef} * ({name} - {mean}) / {std}"
        for name, (mean, std, coef) in feature_params.items()
    )
    return f"1D / (1D + exp(-({intercept} + {' + '.join(terms)})))"


@dataclass(frozen=True)
class Quantile:
    """A quantile computed by linear interpolation between two adjacent sorted values.

    Its zero-based position is q*(n-1). With `exclusive`, the position is q*(n+1)-1 and the result
    extrapolates beyond the range of small samples. Positions use integer arithmetic, so a
    quantile that falls on a sample value equals that value exactly.
    """

    percent: int
    exclusive: bool = False

    def _position_in_hundredths(self, size: str) -> str:
        if self.exclusive:
            return f"({self.percent}L * ({size} + 1) - 100)"
        return f"({self.percent}L * ({size} - 1))"

    def indexes(self, size: str) -> tuple[str, str]:
        """Return the zero-based indexes of the two values to interpolate between."""
        max_lower = f"{size} - {2 if self.exclusive else 1}"
        lower = f"greatest(least({self._position_in_hundredths(size)} div 100, {max_lower}), 0)"
        return lower, f"least({lower} + 1, {size} - 1)"

    def _interpolate(self, size: str, lower: str, upper: str) -> str:
        weight = f"({self._position_in_hundredths(size)} - 100 * {self.indexes(size)[0]}) / 100D"
        return f"({lower} + {weight} * ({upper} - {lower}))"

    def of_sorted(self, values: str) -> str:
        """Return the quantile of a sorted array, or null if the array is empty."""
        size = f"size({values})"
        return self._interpolate(
            size, *(f"get({values}, int({i}))" for i in self.indexes(size))
        )

    def of_cumulative(self, value: str, cumulative_count: str, size: str) -> str:
        """Aggregate distinct values and their inclusive cumulative counts into the quantile."""
        bounds = (
            f"min(if({cumulative_count} > {i}, {value}, NULL))"
            for i in self.indexes(size)
        )
        return self._interpolate(f"max({size})", *bounds)


MEDIAN = Quantile(50)


def weighted_histogram(
    value: str, edges: str, num_bins: int, weight: str = "1L"
) -> str:
    """Aggregate values into an array of length `num_bins` holding the total `weight` per bin.

    Adjacent `edges` define half-open bins [lower, upper); the last bin also includes its upper
    edge. Array elements beyond the last bin are 0.
    """

    def sum_bin(index: int) -> str:
        upper = f"get({edges}, {index + 1})"
        below_upper = (
            f"if(size({edges}) = {index + 2}, {value} <= {upper}, {value} < {upper})"
        )
        return (
            f"sum(if({value} >= get({edges}, {index}) AND {below_upper}, {weight}, 0L))"
        )

    return f"array({', '.join(map(sum_bin, range(num_bins)))})"


def population_stability_index(
    expected: str, expected_total: str, actual: str, actual_total: str
) -> str:
    """Compute the population stability index (PSI) between two arrays of bin counts."""
    e = f"greatest(e / {expected_total}, {PSI_SHARE_FLOOR})"
    a = f"greatest(a / {actual_total}, {PSI_SHARE_FLOOR})"
    terms = f"zip_with({expected}, {actual}, (e, a) -> ({a} - {e}) * ln({a} / {e}))"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def ks_p_value(statistic: str, n: str, m: str) -> str:
    """Compute the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic."""
    distance = f"({statistic} * sqrt(double({n}) * {m} / ({n} + {m})))"
    term = f"pow(-1, k - 1) * 2 * exp(-2 * k * k * {distance} * {distance})"
    clipped = f"if(p < {_KS_MIN_P_VALUE}, 0D, least(p, 1D))"
    series = (
        f"aggregate(sequence(1, {_KS_TERMS}), 0D, (p, k) -> p + {term}, p -> {clipped})"
    )
    return f"if({distance} < {_KS_SMALL_DISTANCE}, 1D, {series})"
