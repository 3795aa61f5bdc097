"""Streaming jobs that monitor prediction snapshots. State is a few counters per snapshot."""

from pyspark.sql import DataFrame

from cartcast.functions.rules import PREDICTION_RULES, violates_rule, passes_rules
from cartcast.functions.snapshot_names import HAS_VALID_SNAPSHOT_NAME
from cartcast.functions.sql import array, columns, number, evaluate_once, struct, text
from cartcast.functions.statistics import weighted_histogram
from cartcast.operators.catalog import Catalog
from cartcast.operators.drift import training_baseline, with_stability_index
from cartcast.operators.evaluation import (
    confusion_count_aggs,
    snapshot_confusion_counts,
    with_precision_and_recall,
)
from cartcast.operators.events import observed_pairs
from cartcast.operators.features import training_rows
from cartcast.operators.snapshots import accepted_rows
from cartcast.schemas import PAIR_KEY, Schema
from cartcast.sources.sinks import KeyedTable, build_lookup_table
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables
from cartcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_aggregates,
    run_stream,
    get_state_dir,
)

_ROW_COUNTS = {
    "row_count": "count(*)",
    "rejected_rows": f"count_if({violates_rule(passes_rules(PREDICTION_RULES))})",
}
_COUNT_COLUMNS = [*_ROW_COUNTS, *confusion_count_aggs()]

SNAPSHOT_QUALITY: Schema = {
    "snapshot_file": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "precision_score": "double",
    "recall_score": "double",
    "performance_drift_detected": "boolean",
}
SNAPSHOT_STABILITY: Schema = {
    "snapshot_file": "string",
    "feature": "string",
    "prediction_rows": "bigint",
    "outside_rows": "bigint",
    "psi": "double",
    "psi_drift_detected": "boolean",
}


def track_quality(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain validation counts, precision and recall for each snapshot with a valid name."""
    labeled_pairs = observed_pairs(tables.shop_events).select(*PAIR_KEY, "purchased")
    labels_lookup = build_lookup_table(labeled_pairs, PAIR_KEY, "labels")
    quality_table = KeyedTable(output / "quality", SNAPSHOT_QUALITY, ["snapshot_file"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_counts = batch_df.groupBy("snapshot_file").agg(*columns(**_ROW_COUNTS))
        confusion_counts = snapshot_confusion_counts(
            batch_df, labels_lookup.read(only=batch_df.select("user_id"))
        )
        totals = (
            quality_table.read()
            .unionByName(row_counts, allowMissingColumns=True)
            .unionByName(confusion_counts, allowMissingColumns=True)
            .groupBy("snapshot_file")
            .agg(
                *columns(
                    **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
                )
            )
            .selectExpr("*", evaluate_once(HAS_VALID_SNAPSHOT_NAME, "well_named"))
        )
        quality_table.upsert(
            with_precision_and_recall(totals.filter("well_named")), batch_id
        )

    snapshot_stream = tables.stream("prediction_snapshots", pace.files_per_batch)
    run_stream(snapshot_stream, process_batch, quality_table.folder, pace)
    return quality_table.read().drop(
        "positive_labels", "predicted_positives", "true_positives"
    )


def track_stability(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the population stability index (PSI) per snapshot and feature.

    The training bins are persisted on the first run, because the running counts are only valid
    for the bin edges they were computed with.
    """
    stability_table = KeyedTable(
        output / "stability", SNAPSHOT_STABILITY, ["snapshot_file", "feature"]
    )
    baseline_file = get_state_dir(stability_table.folder) / "baseline.json"
    if not baseline_file.exists():
        training_df = training_rows(
            observed_pairs(tables.shop_events), Catalog(tables.products)
        )
        with baseline_file.publishing() as staging:
            staging.write_json(
                [row.asDict() for row in training_baseline(training_df).collect()]
            )

    histograms = (
        accepted_rows(tables.stream("prediction_snapshots", pace.files_per_batch))
        .groupBy("snapshot_file")
        .agg(
            *columns(
                prediction_rows="count(*)",
                features=array(map(_build_histogram_expr, baseline_file.read_json())),
            )
        )
        .selectExpr("snapshot_file", "prediction_rows", "inline(features)")
    )
    return upsert_aggregates(with_stability_index(histograms), stability_table, pace)


def _build_histogram_expr(baseline: dict) -> str:
    """Build a SQL aggregate for one feature's histogram over its training bins."""
    feature = baseline["feature"]
    edges = [number(edge) for edge in baseline["edges"]]
    return struct(
        feature=text(feature),
        edges=array(edges),
        training_rows=f"{baseline['training_rows']}L",
        training_bins=array(f"{count}L" for count in baseline["training_bins"]),
        prediction_bins=weighted_histogram(
            feature, array(edges), max(len(edges) - 1, 1)
        ),
        outside_rows=f"count_if({feature} NOT BETWEEN {edges[0]} AND {edges[-1]})",
    )
