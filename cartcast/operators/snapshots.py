"""Validation and comparison of prediction snapshots. A single run may contain most of the rows,
so nothing here partitions by run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.rules import (
    PREDICTION_RULES,
    violates_rule,
    violated_rules,
    passes_rules,
)
from cartcast.functions.snapshot_names import RUN_AT, RUN_HASH, HAS_VALID_SNAPSHOT_NAME
from cartcast.functions.sql import columns, finite_or_null, evaluate_once
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import first_seen
from cartcast.operators.ordered import running_totals, with_previous
from cartcast.operators.skew import Salting, top_k
from cartcast.schemas import PAIR_KEY, PREDICTIONS
from cartcast.sources.scratch import materialize_with_metrics, materialize_as_parquet

SIZE_AGGS = {
    "row_count": "count(*)",
    "user_count": "count(DISTINCT nullif(user_id, ''))",
    "product_count": "count(DISTINCT nullif(product_id, ''))",
}


def accepted_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(passes_rules(PREDICTION_RULES))


def rejected_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows that fail a validation rule, with their `reasons`."""
    rejected = snapshots.filter(violates_rule(passes_rules(PREDICTION_RULES)))
    return rejected.selectExpr("*", f"{violated_rules(PREDICTION_RULES)} AS reasons")


def validation_counts(snapshots: DataFrame) -> DataFrame:
    """Count, per snapshot, the rows that fail each validation rule and the rows that pass all."""
    failures = {
        f"bad_{name}": f"count_if({violates_rule(rule)})"
        for name, rule in PREDICTION_RULES.items()
    }
    accepted = f"count_if({passes_rules(PREDICTION_RULES)})"
    return (
        snapshots.groupBy("snapshot_file")
        .agg(*columns(row_count="count(*)", **failures, accepted_rows=accepted))
        .selectExpr("*", "accepted_rows = row_count AS is_valid")
    )


def parse_run_names(snapshots: DataFrame) -> DataFrame:
    """Parse run metadata from each distinct file name, matching once per file rather than per row."""
    metadata = f"struct({HAS_VALID_SNAPSHOT_NAME} AS well_named, {RUN_HASH} AS run_hash, {RUN_AT} AS run_at)"
    file_names = snapshots.select("snapshot_file").distinct()
    return file_names.selectExpr("snapshot_file", f"inline(array({metadata}))")


def dated_runs(snapshots: DataFrame) -> DataFrame:
    """Return the validly named files whose timestamp can be parsed, with that timestamp as `run_at`."""
    return (
        parse_run_names(snapshots)
        .filter("run_at IS NOT NULL")
        .select("snapshot_file", "run_at")
    )


def latest_run(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest validly named file, collecting its name first to prune the scan."""
    latest_file = (
        parse_run_names(snapshots)
        .filter("well_named")
        .selectExpr("max(snapshot_file)")
        .first()[0]
    )
    return snapshots.filter(F.col("snapshot_file") == F.lit(latest_file))


def last_line_per_pair(snapshots: DataFrame) -> DataFrame:
    """Deduplicate user-product pairs within each file, keeping the last line."""
    return top_k(snapshots, [*PAIR_KEY, "snapshot_file"], "line_no DESC", 1).drop(
        "item_rank"
    )


def run_summaries(snapshots: DataFrame) -> DataFrame:
    """Compute the row count, distinct id counts and range of finite scores per snapshot."""
    score = finite_or_null("recommendation_score")
    return snapshots.groupBy("snapshot_file").agg(
        *columns(**SIZE_AGGS, min_score=f"min({score})", max_score=f"max({score})")
    )


def with_coverage_check(counts: DataFrame) -> DataFrame:
    """Check the `SIZE_AGGS` counts against a full grid of `expected_users` by `expected_products`."""
    return counts.selectExpr(
        f"* EXCEPT (expected_users, expected_products, {', '.join(SIZE_AGGS)})",
        "expected_users",
        "expected_products",
        "expected_users * expected_products AS expected_rows",
        "user_count AS actual_users",
        "product_count AS actual_products",
        "row_count AS actual_rows",
        "user_count = expected_users AS users_ok",
        "product_count = expected_products AS products_ok",
        "row_count = expected_users * expected_products AS rows_ok",
    ).selectExpr("*", "users_ok AND products_ok AND rows_ok AS passed")


def coverage(snapshots: DataFrame, events: DataFrame, catalog: Catalog) -> DataFrame:
    """Check whether each dated run covers every user known at that time and every valid product.

    Runs and users' first events are unioned into one timeline, where a running total gives the
    number of users known as of each run.
    """
    runs = (
        snapshots.groupBy("snapshot_file")
        .agg(*columns(**SIZE_AGGS))
        .selectExpr("*", evaluate_once(RUN_AT, "instant"), "0L AS new_users")
    )
    new_user_counts = (
        first_seen(events)
        .groupBy(*columns(instant="first_seen"))
        .agg(*columns(new_users="count(*)"))
    )
    timeline, metrics = materialize_with_metrics(
        runs.unionByName(new_user_counts, allowMissingColumns=True).filter(
            "instant IS NOT NULL"
        ),
        rows="count(*)",
    )
    # New-user rows have a null file name, so they sort before a run with the same timestamp.
    cumulative_users = running_totals(
        timeline,
        [],
        ["instant", "snapshot_file"],
        {"expected_users": "new_users"},
        group_rows=metrics["rows"],
    )
    return with_coverage_check(
        cumulative_users.filter("snapshot_file IS NOT NULL")
        .drop("instant", "new_users")
        .withColumn("expected_products", catalog.valid.selectExpr("count(*)").scalar())
    )


def diff_with_previous(snapshots: DataFrame) -> DataFrame:
    """Diff each validly named file against the previous one, comparing them as multisets of rows."""
    file_names, metrics = materialize_with_metrics(
        parse_run_names(snapshots).filter("well_named").select("snapshot_file"),
        rows="count(*)",
    )
    size_kwargs = {"group_rows": metrics["rows"]}
    numbered = running_totals(
        file_names, [], ["snapshot_file"], {"run_no": "1"}, **size_kwargs
    )
    runs = materialize_as_parquet(
        with_previous(
            numbered, [], ["snapshot_file"], ["snapshot_file"], **size_kwargs
        ),
        "runs",
    )
    predictions = (
        snapshots.join(runs, "snapshot_file")
        .select("run_no", "line_no", *PREDICTIONS)
        .fillna(False, ["is_cold_start"])
    )

    def compare_pairs(df: DataFrame) -> DataFrame:
        # Emit each row twice: as the current side of its run's diff and the previous side of the next.
        stacked = df.selectExpr(
            *PREDICTIONS,
            "stack(2, run_no, 1, run_no + 1, 0) AS (compared_run, is_current)",
        )
        occurrence_counts = (
            stacked.filter(f"compared_run BETWEEN 2 AND {metrics['rows']}")
            .groupBy("compared_run", *PREDICTIONS)
            .agg(*columns(now="sum(is_current)", before="sum(1 - is_current)"))
        )
        return occurrence_counts.groupBy("compared_run", *PAIR_KEY).agg(
            *columns(
                now="sum(now)", before="sum(before)", common="sum(least(now, before))"
            )
        )

    per_pair = Salting(snapshots, PAIR_KEY).per_key(
        predictions, snapshots.count(), compare_pairs
    )
    has_changed = """user_id IS NOT NULL AND product_id IS NOT NULL
                     AND least(now, before) > 0 AND greatest(now, before) > common"""
    per_run = per_pair.groupBy(*columns(run_no="compared_run")).agg(
        *columns(
            common_rows="sum(common)",
            only_current="sum(now - common)",
            only_previous="sum(before - common)",
            changed_pairs=f"count_if({has_changed})",
        )
    )
    return runs.join(per_run, "run_no").selectExpr(
        "snapshot_file",
        "previous.snapshot_file AS previous_file",
        *per_run.columns[1:],
        "only_current + only_previous = 0 AS identical",
    )
