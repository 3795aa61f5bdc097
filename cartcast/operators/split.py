"""An exact, deterministic, stratified train/test split that avoids a global sort."""

import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.ordered import running_totals
from cartcast.schemas import PAIR_KEY

TEST_SHARE = Fraction(1, 5)
SEED = 42

# Hashes are uniform, so their leading bits give balanced buckets for any id distribution. The
# histogram collected to the driver has at most 1024 rows per label.
_BUCKET_BITS = 10


def allocate_holdout_counts(
    label_counts: dict[int, int], test_share: Fraction
) -> dict[int, int]:
    """Allocate ceil(n * test_share) rows proportionally across labels, by largest remainder."""
    total = sum(label_counts.values())
    holdout_size = math.ceil(total * test_share)
    exact_quotas = {
        label: Fraction(holdout_size * count, total)
        for label, count in label_counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `split_side` column ('train' or 'test'), stratified by `purchased`.

    Each pair's ids are hashed with the seed, and the lowest hashes per label form the test set.
    A histogram of the hashes identifies the bucket containing each label's cutoff row, and only
    that bucket is ranked. `df` is read three times, so it should be materialized.
    """
    hashed = df.selectExpr(
        "*", f"xxhash64({seed:d}, {', '.join(PAIR_KEY)}) AS draw"
    ).selectExpr("*", f"shiftright(draw, {64 - _BUCKET_BITS}) AS bucket")
    histogram = sorted(hashed.groupBy("purchased", "bucket").count().collect())
    label_counts = Counter()
    for label, _, size in histogram:
        label_counts[label] += size

    remaining_quotas = allocate_holdout_counts(label_counts, test_share)
    in_cutoff_bucket = ["false"]
    is_cutoff_row = ["false"]
    for label, bucket, size in histogram:
        if 0 < remaining_quotas[label] <= size:
            in_cutoff_bucket.append(f"purchased = {label} AND bucket = {bucket}")
            is_cutoff_row.append(
                f"purchased = {label} AND place = {remaining_quotas[label]}"
            )
        remaining_quotas[label] -= size

    order_cols = ["draw", *PAIR_KEY]
    ranked = running_totals(
        hashed.filter(" OR ".join(in_cutoff_bucket)).select("purchased", *order_cols),
        ["purchased"],
        order_cols,
        {"place": "1"},
        group_rows=max((size for _, _, size in histogram), default=0),
    )
    is_test = F.lit(False)
    for cutoff_row in ranked.filter(" OR ".join(is_cutoff_row)).collect():
        upper_bound = F.struct(
            *(F.lit(cutoff_row[name]).alias(name) for name in order_cols)
        )
        is_test |= F.expr(f"purchased = {cutoff_row.purchased}") & (
            F.struct(*order_cols) <= upper_bound
        )
    split_side = F.when(is_test, "test").otherwise("train")
    return hashed.withColumn("split_side", split_side).drop("draw", "bucket")
