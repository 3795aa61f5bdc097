"""Evaluate model scores against actual purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.functions.rules import HAS_IDS
from cartcast.functions.snapshot_names import RUN_AT, HAS_VALID_SNAPSHOT_NAME
from cartcast.functions.sql import (
    aliased,
    array,
    columns,
    number,
    safe_divide,
    struct,
    text,
)
from cartcast.model import APPROVED, ModelVersion
from cartcast.operators.events import IS_PURCHASE
from cartcast.operators.ordered import running_totals
from cartcast.operators.scoring import DEFAULT_LIST_LENGTH, with_score_per_version
from cartcast.operators.skew import (
    Salting,
    repartition_by_row_count,
    prefilter_by_keys,
    top_k,
)
from cartcast.operators.snapshots import accepted_rows, dated_runs, last_line_per_pair
from cartcast.schemas import FEATURES, PAIR_KEY
from cartcast.sources.scratch import materialize, materialize_with_metrics

# A purchase is predicted above this score; a model has degraded below this precision or recall.
DECISION_THRESHOLD = 0.5
MIN_PRECISION_AND_RECALL = 0.5

SWEEP_PERCENTS = range(5, 100, 5)


def predicts_purchase(
    score_col: str = "recommendation_score", threshold: float = DECISION_THRESHOLD
) -> str:
    return f"{score_col} > {number(threshold)}"


def confusion_count_aggs(threshold: float = DECISION_THRESHOLD) -> dict[str, str]:
    """Build confusion count aggregates, ignoring rows with a null `purchased` label."""
    predicted = predicts_purchase(threshold=threshold)
    return {
        "evaluated_rows": "count(purchased)",
        "positive_labels": "count_if(purchased = 1)",
        "predicted_positives": f"count_if(purchased IS NOT NULL AND {predicted})",
        "true_positives": f"count_if(purchased = 1 AND {predicted})",
    }


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    """Add precision and recall to `confusion_count_aggs` results, flagging if either is too low."""
    return counts.selectExpr(
        "*",
        f"{safe_divide('true_positives', 'predicted_positives')} AS precision_score",
        f"{safe_divide('true_positives', 'positive_labels')} AS recall_score",
    ).selectExpr(
        "*",
        f"least(precision_score, recall_score) < {number(MIN_PRECISION_AND_RECALL)}"
        " AS performance_drift_detected",
    )


def labelled_predictions(
    snapshots: DataFrame, pairs: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Inner join accepted snapshot rows to the `purchased` labels of observed pairs.

    Partitions are sized from the snapshots alone, since counting `pairs` would compute it twice.
    Pass `row_count`, or an upper bound on it, to avoid counting the snapshots.
    """
    predictions = accepted_rows(snapshots)
    labels = pairs.select(*PAIR_KEY, "purchased").hint("merge")
    salting = Salting(snapshots, PAIR_KEY)
    row_count = snapshots.count() if row_count is None else row_count
    return salting.join(
        predictions, labels, ["snapshot_file", "line_no"], row_count=row_count
    )


def snapshot_confusion_counts(
    snapshots: DataFrame, pairs: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Compute `confusion_count_aggs` for each snapshot with at least one labelled row."""
    labelled = labelled_predictions(snapshots, pairs, row_count)
    return labelled.groupBy("snapshot_file").agg(*columns(**confusion_count_aggs()))


def threshold_sweep(
    labelled: DataFrame,
    group_cols: Sequence[str],
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute precision and recall at each threshold in a single aggregation."""
    sweep = array(
        struct(threshold_pct=f"{percent:d}", **confusion_count_aggs(percent / 100))
        for percent in percents
    )
    counts = labelled.groupBy(*group_cols).agg(*columns(sweep=sweep))
    return with_precision_and_recall(counts.selectExpr(*group_cols, "inline(sweep)"))


def classification_metrics(
    labelled: DataFrame, group_cols: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and exact ROC-AUC per group.

    Rows are first counted per distinct score. ROC-AUC uses the Mann-Whitney U statistic: each
    positive counts the lower-scored negatives (a running total) plus half of the tied ones.
    """
    score_counts, metrics = materialize_with_metrics(
        labelled.groupBy(*group_cols, "recommendation_score").agg(
            *columns(
                bought=f"sum(purchased * {weight})",
                passed=f"sum((1 - purchased) * {weight})",
            )
        ),
        rows="count(*)",
    )
    cumulative_counts = running_totals(
        score_counts,
        group_cols,
        ["recommendation_score"],
        {"passed_so_far": "passed"},
        group_rows=metrics["rows"],
    )
    predicted = predicts_purchase()
    u_statistic = "sum(bought * (passed_so_far - passed / 2D))"
    counts = cumulative_counts.groupBy(*group_cols).agg(
        *columns(
            evaluated_rows="sum(bought + passed)",
            true_positives=f"sum(if({predicted}, bought, 0))",
            false_positives=f"sum(if({predicted}, passed, 0))",
            false_negatives=f"sum(if({predicted}, 0, bought))",
            true_negatives=f"sum(if({predicted}, 0, passed))",
            roc_auc=f"try_divide({u_statistic}, double(sum(bought)) * sum(passed))",
        )
    )
    return counts.selectExpr(
        "* EXCEPT (roc_auc)",
        *aliased(
            accuracy=safe_divide("true_positives + true_negatives", "evaluated_rows"),
            precision_score=safe_divide(
                "true_positives", "true_positives + false_positives"
            ),
            recall_score=safe_divide(
                "true_positives", "true_positives + false_negatives"
            ),
        ),
        "roc_auc",
    )


def compare_versions(
    training: DataFrame, model_versions: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Evaluate all `versions` on labelled rows and flag the approved one with the best ROC-AUC.

    Each model scores only the distinct feature vectors, weighted by frequency.
    """
    vectors = training.groupBy(*FEATURES, "purchased").count()
    metrics = classification_metrics(
        with_score_per_version(vectors, versions), ["model_version"], weight="count"
    )
    is_candidate = f"approval_status = {text(APPROVED)} AND roc_auc IS NOT NULL"
    rank = "row_number() OVER (PARTITION BY approval_status ORDER BY roc_auc DESC, model_version)"
    zero_fill_cols = ("evaluated_rows", "accuracy", "precision_score", "recall_score")
    return model_versions.join(metrics, "model_version", "left").selectExpr(
        "model_version",
        "approval_status",
        *(f"coalesce({name}, 0) AS {name}" for name in zero_fill_cols),
        "roc_auc",
        f"{is_candidate} AND {rank} = 1 AS is_best",
    )


def hit_rates(
    snapshots: DataFrame, events: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Compute top-`n` hit rates of the model and the popularity baseline for each run.

    Only purchases after the run count. That depends only on a pair's latest purchase, so
    purchases are aggregated to it and equi-joined on ids, avoiding a range join on time.
    """
    purchases = materialize(
        events.filter(f"{IS_PURCHASE} AND {HAS_IDS} AND event_time IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(*columns(pair_bought_at="max(event_time)"))
    )
    buyers = purchases.groupBy("user_id").agg(
        *columns(user_bought_at="max(pair_bought_at)")
    )
    user_run_key = ["user_id", "snapshot_file"]
    predictions = prefilter_by_keys(
        accepted_rows(snapshots).filter(HAS_VALID_SNAPSHOT_NAME), purchases, "user_id"
    )
    row_count = snapshots.count() + purchases.count()
    rows_with_ids = snapshots.filter(HAS_IDS)
    user_salting = Salting(rows_with_ids, ["user_id"])
    # Buyers are unique, so an inner join is safe. A semi join would be pushed below the repartition.
    predictions = user_salting.join(
        predictions,
        buyers.select("user_id").hint("merge"),
        ["line_no"],
        row_count=row_count,
    )

    def select_top_items(df: DataFrame) -> DataFrame:
        candidates = last_line_per_pair(df).selectExpr(
            "snapshot_file",
            *PAIR_KEY,
            "stack(2, true, recommendation_score, false, popularity_score) AS (by_model, merit)",
        )
        return top_k(
            candidates, [*user_run_key, "by_model"], "merit DESC, product_id", n
        )

    if user_salting:
        top_items = Salting(rows_with_ids, user_run_key).per_key(
            predictions, row_count, select_top_items
        )
    else:
        top_items = select_top_items(predictions)
    hits = (
        repartition_by_row_count(top_items, PAIR_KEY, row_count)
        .join(
            repartition_by_row_count(purchases, PAIR_KEY, row_count),
            list(PAIR_KEY),
            "left",
        )
        .groupBy("snapshot_file", "user_id")
        .agg(
            *columns(
                model_hit_at="max(if(by_model, pair_bought_at, NULL))",
                popularity_hit_at="max(if(by_model, NULL, pair_bought_at))",
            )
        )
        .join(buyers, "user_id")
        .selectExpr("*", f"{RUN_AT} AS run_at")
        .groupBy("snapshot_file")
        .agg(
            *columns(
                buyers="count_if(user_bought_at > run_at)",
                model_hits="count_if(model_hit_at > run_at)",
                popularity_hits="count_if(popularity_hit_at > run_at)",
            )
        )
    )
    return (
        dated_runs(snapshots)
        .join(hits, "snapshot_file", "left")
        .selectExpr(
            "snapshot_file",
            *(f"coalesce({name}, 0) AS {name}" for name in hits.columns[1:]),
            "try_divide(model_hits, buyers) AS model_hit_rate",
            "try_divide(popularity_hits, buyers) AS popularity_hit_rate",
        )
    )


def score_audit(snapshots: DataFrame, version: ModelVersion) -> DataFrame:
    """Rescore stored features with `version` and compare with the stored scores per snapshot."""
    is_mismatch = "gap > 1e-8 + 1e-5 * recommendation_score"
    decision_flipped = f"({predicts_purchase('recomputed')}) <> ({predicts_purchase()})"
    return (
        accepted_rows(snapshots)
        .selectExpr("*", f"{version.model.score} AS recomputed")
        .selectExpr("*", "abs(recomputed - recommendation_score) AS gap")
        .groupBy("snapshot_file")
        .agg(
            *columns(
                checked_rows="count(*)",
                mismatched_rows=f"count_if({is_mismatch})",
                mean_gap=f"coalesce(avg(if({is_mismatch}, gap, NULL)), 0D)",
                max_gap=f"max(if({is_mismatch}, gap, 0D))",
                decision_flips=f"count_if({decision_flipped})",
            )
        )
        .selectExpr("*", "mismatched_rows = 0 AS reproduced")
    )
