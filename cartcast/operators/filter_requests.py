"""Validate filtered recommendation requests, given as typed rows or raw JSON bodies."""

from pyspark.sql import DataFrame

from cartcast.functions import strict_json
from cartcast.functions.rules import (
    FILTER_REQUEST_RULES,
    first_violated_rule,
    passes_rules,
)
from cartcast.functions.sql import all_of, evaluate_once, trim_whitespace
from cartcast.schemas import FILTER_REQUESTS
from cartcast.session import get_parallelism

_FIELDS = {
    name: dtype for name, dtype in FILTER_REQUESTS.items() if name != "request_id"
}
_BODY_TYPES = {**_FIELDS, "result_limit": "bigint"}
_BODY_KEYS = {**{name: name for name in _FIELDS}, "result_limit": "limit"}

# The fields each rule validates. Rules not listed here validate the field of the same name.
_FIELDS_OF_RULE = {
    "limit": ("result_limit",),
    "category_lists": ("categories", "exclude_categories"),
    "price_range": ("min_price", "max_price"),
}


def validate(requests: DataFrame) -> DataFrame:
    """Add an `accepted` flag and a `reason` column naming the first violated rule."""
    return requests.selectExpr(
        "*", f"{first_violated_rule(FILTER_REQUEST_RULES)} AS reason"
    ).selectExpr("*", "reason IS NULL AS accepted")


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, normalised as in `parse_bodies`."""
    normalised = (f"{_normalised_field_expr(name)} AS {name}" for name in _FIELDS)
    return requests.filter(passes_rules(FILTER_REQUEST_RULES)).selectExpr(
        "request_id", *normalised
    )


def _normalised_field_expr(name: str) -> str:
    if name == "category":
        return trim_whitespace(name)
    return f"coalesce({name}, array())" if _FIELDS[name].startswith("array") else name


def _raw_field_expr(name: str) -> str:
    return f"body.`{_BODY_KEYS[name]}`"


def _read(name: str) -> str:
    if _BODY_TYPES[name] == "boolean":
        return strict_json.is_truthy(_raw_field_expr(name))
    return strict_json.typed(_raw_field_expr(name), _BODY_TYPES[name])


def parse_bodies(api_requests: DataFrame) -> DataFrame:
    """Parse each distinct POST request into a typed filter request or a rejection `reason`.

    A value of the wrong JSON type violates its field's rule. The two boolean flags accept any type.
    """
    rules = {"body": "body IS NOT NULL"}
    for rule, condition in FILTER_REQUEST_RULES.items():
        type_checks = (
            f"{name} IS NOT NULL OR {strict_json.is_absent(_raw_field_expr(name))}"
            for name in _FIELDS_OF_RULE.get(rule, (rule,))
        )
        rules[rule] = all_of([condition, *type_checks])
    body = strict_json.parse_object("request_body", _BODY_KEYS.values())
    post_requests = api_requests.filter("http_method = 'POST'").select(
        "request_id", "request_body"
    )
    return (
        post_requests.distinct()
        .repartition(get_parallelism(post_requests.sparkSession), "request_id")
        .selectExpr("request_id", evaluate_once(body, "body"))
        .selectExpr("*", *(f"{_read(name)} AS {name}" for name in _FIELDS))
        .selectExpr("*", f"{first_violated_rule(rules)} AS reason")
        .selectExpr(
            "request_id",
            "reason",
            *(
                f"if(reason IS NULL, {_normalised_field_expr(name)}, NULL) AS {name}"
                for name in _FIELDS
            ),
        )
    )
