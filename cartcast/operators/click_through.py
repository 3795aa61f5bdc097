"""Click-through and purchase rates of served recommendations, by list position."""

from pyspark.sql import DataFrame

from cartcast.functions.rules import IS_VALID_USER_ID
from cartcast.functions.sql import columns
from cartcast.functions.times import DAY, utc_date
from cartcast.operators.catalog import Catalog
from cartcast.operators.ordered import running_totals
from cartcast.operators.scoring import DEFAULT_LIST_LENGTH
from cartcast.operators.serving import stored_recommendation_lists, with_fallback
from cartcast.operators.skew import Salting
from cartcast.sources.scratch import materialize


def click_through_metrics(
    api_requests: DataFrame,
    serving: DataFrame,
    catalog: Catalog,
    events: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
    attribution_seconds: int = DAY,
) -> DataFrame:
    """Aggregate impressions, clicks and purchases by UTC date, cold-start flag and list position.

    An event is attributed to the user's latest impression of that product strictly before it,
    within a window of `attribution_seconds`. Every request from a user returns the same list, so
    this is their latest request. Impressions are therefore counted rather than materialized, and
    events are matched to requests on a sorted timeline to avoid a range join.
    """
    requests = materialize(
        api_requests.filter(f"http_method = 'GET' AND {IS_VALID_USER_ID}")
        .groupBy("user_id", *columns(instant="received_at"))
        .agg(*columns(requests="count(DISTINCT request_id)"))
    )
    date_expr = f"{utc_date('instant')} AS request_date"
    request_counts = requests.selectExpr("user_id", date_expr, "requests")
    attributed = _attribute_events(requests, events, attribution_seconds).selectExpr(
        "* EXCEPT (instant)", date_expr
    )
    per_user = materialize(
        request_counts.unionByName(attributed, allowMissingColumns=True)
        .groupBy("user_id", "request_date", "product_id")
        .agg(
            *columns(
                **{
                    name: f"sum({name})"
                    for name in ("requests", "clicked", "purchased")
                }
            )
        )
    )

    recommendations = stored_recommendation_lists(serving, n, wanted=requests)
    joined = Salting(per_user, ["user_id"]).join(
        per_user, recommendations, ["request_date", "product_id"], "left"
    )
    # Request counts apply to every position; clicks and purchases only to their product's position.
    matches_item = "product_id IS NULL OR item.product_id = product_id"
    ranks = f"array_compact(transform(recommendations, (item, i) -> if({matches_item}, i + 1, NULL)))"
    return (
        with_fallback(joined, catalog, n)
        .selectExpr("*", f"explode({ranks}) AS item_rank")
        .groupBy("request_date", "cold_start_flag", "item_rank")
        .agg(
            *columns(
                impressions="sum(requests)",
                clicked="coalesce(sum(clicked), 0)",
                purchased="coalesce(sum(purchased), 0)",
            )
        )
        .selectExpr(
            "*",
            "clicked / impressions AS click_rate",
            "purchased / impressions AS purchase_rate",
        )
    )


def _attribute_events(
    requests: DataFrame, events: DataFrame, attribution_seconds: int
) -> DataFrame:
    """Return `clicked` and `purchased` flags per user, request time (`instant`) and product."""
    interactions = (
        events.filter("event_type IN ('click', 'purchase')")
        .dropna()
        .selectExpr("user_id", "event_time AS instant", "product_id", "event_type")
        .distinct()
    )
    combined = interactions.unionByName(
        requests.drop("requests"), allowMissingColumns=True
    )
    # An event sorts before a request with the same timestamp, so it is not attributed to it.
    timeline = running_totals(
        materialize(combined.selectExpr("*", "int(product_id IS NULL) AS is_showing")),
        ["user_id"],
        ["instant", "is_showing", "product_id", "event_type"],
        {"showing_no": "is_showing"},
    )
    join_keys = ["user_id", "showing_no"]
    event_types = {"clicked": "click", "purchased": "purchase"}
    first_event_aggs = {
        name: f"min(if(event_type = '{t}', instant, NULL))"
        for name, t in event_types.items()
    }
    window_end = f"unix_micros(instant) + {attribution_seconds * 10**6}L"
    return (
        timeline.filter("is_showing = 0")
        .groupBy(*join_keys, "product_id")
        .agg(*columns(**first_event_aggs))
        .join(
            timeline.filter("is_showing = 1").select(*join_keys, "instant"), join_keys
        )
        .selectExpr(
            "user_id",
            "instant",
            "product_id",
            *(
                f"int(unix_micros({name}) <= {window_end}) AS {name}"
                for name in event_types
            ),
        )
    )
