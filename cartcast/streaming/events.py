"""Streaming jobs that update features and recommendations from shop events."""

from pyspark.sql import DataFrame

from cartcast.functions.sql import columns
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import PAIR_AGGS, usable_events
from cartcast.operators.scoring import (
    SCORE_DECIMALS,
    top_n_products,
    explode_ranked_items,
)
from cartcast.schemas import PAIR_KEY, Schema
from cartcast.sources.scratch import cached
from cartcast.sources.sinks import KeyedTable
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables
from cartcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_aggregates,
    run_stream,
    get_state_dir,
)

PAIR_COUNTS: Schema = {
    "user_id": "string",
    "product_id": "string",
    "interactions": "bigint",
}
PAIR_FEATURES: Schema = {
    **PAIR_COUNTS,
    "purchased": "int",
    "last_event_time": "timestamp",
}
USER_LISTS: Schema = {
    "user_id": "string",
    "item_rank": "int",
    "product_id": "string",
    "recommendation_score": "double",
    "top_affinity_category": "string",
}


def track_pairs(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the interaction count, purchase label and last event time per user-product pair."""
    pair_features = (
        usable_events(tables.stream("shop_events", pace.files_per_batch))
        .groupBy(*PAIR_KEY)
        .agg(*columns(**PAIR_AGGS, last_event_time="max(event_time)"))
    )
    return upsert_aggregates(
        pair_features, KeyedTable(output / "pairs", PAIR_FEATURES, PAIR_KEY), pace
    )


def track_recommendations(
    tables: Tables, output: Location, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Recompute the top affinity category and top-N products for each user with new events."""
    model = tables.served_model().model
    catalog = Catalog(tables.products)
    recommendations_table = KeyedTable(
        output / "recommendations", USER_LISTS, ["user_id"]
    )
    history_table = KeyedTable(
        get_state_dir(recommendations_table.folder) / "history",
        PAIR_COUNTS,
        PAIR_KEY,
        "user_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = history_table.read(
            only=batch_df.select("user_id")
        ).selectExpr("*", "false AS is_new")
        pair_counts = (
            previous_counts.union(batch_df.selectExpr(*PAIR_KEY, "1L", "true"))
            .groupBy(*PAIR_KEY)
            .agg(*columns(interactions="sum(interactions)", has_changed="max(is_new)"))
        )
        # Write the history last, so a batch replayed before that write sees the same prior counts.
        with cached(pair_counts):
            top_products = top_n_products(
                pair_counts, catalog, model, tie_decimals=SCORE_DECIMALS
            )
            recommendations_table.upsert(explode_ranked_items(top_products), batch_id)
            history_table.upsert(pair_counts.filter("has_changed"), batch_id)

    events = usable_events(tables.stream("shop_events", pace.files_per_batch))
    run_stream(
        events.select(*PAIR_KEY), process_batch, recommendations_table.folder, pace
    )
    return recommendations_table.read()
