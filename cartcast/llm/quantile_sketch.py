"""Mergeable quantile sketches of non-negative values, stored as rows of (keys, bucket, n).

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so every quantile is
accurate to within `RELATIVE_ERROR`. Sketches merge by summing counts, so results are independent of
partitioning and row order, and sketches from separate crawls can be stored and combined.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.functions.sql import columns, number

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this are treated as zero, which bounds a sketch to a few thousand buckets.
_ZERO_THRESHOLD = 1e-4


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key, using map-side partial aggregation before the shuffle."""
    log_index = f"ln(greatest({value_column} / {number(_ZERO_THRESHOLD)}, 1D)) / {number(math.log(_BUCKET_GROWTH_FACTOR))}"
    return df.groupBy(*keys, *columns(bucket=f"int(ceil({log_index}))")).agg(
        *columns(n="count(*)")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(*columns(n="sum(n)"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Merge sketches by `keys` and return the value count `n` and each named quantile per key."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    bucket_value = f"{number(2 * _ZERO_THRESHOLD / (1 + _BUCKET_GROWTH_FACTOR))} * pow({number(_BUCKET_GROWTH_FACTOR)}, bucket)"
    cumulative = merge(sketches, keys).selectExpr(
        *keys,
        f"if(bucket = 0, 0D, {bucket_value}) AS value",
        f"sum(n) OVER ({partition_clause} ORDER BY bucket) AS up_to",
        f"sum(n) OVER ({partition_clause}) AS total",
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE up_to >= {number(probability)} * total)"
        for name, probability in probabilities.items()
    }
    return cumulative.groupBy(*keys).agg(*columns(n="max(total)", **quantile_exprs))
