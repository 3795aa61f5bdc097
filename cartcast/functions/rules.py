"""Validation rules for events, products, predictions and requests.

A rule set maps each rule name to a condition that valid rows satisfy. A condition that
evaluates to null counts as a violation, so missing values never pass by accident.
"""

from collections.abc import Mapping

from cartcast.functions.sql import all_of, matches, names_where, text, trim_whitespace

Rules = Mapping[str, str]

# ID formats and categories that the recommendation service accepts in a request.
USER_ID_PATTERN = "u_[0-9]{4,}"
PRODUCT_ID_PATTERN = "p_[0-9]{3}"
ALLOWED_CATEGORIES = ("beleza", "casa", "eletronicos", "esporte", "livros", "moda")

HAS_IDS = "user_id <> '' AND product_id <> ''"
IS_VALID_USER_ID = matches("user_id", USER_ID_PATTERN)

PRODUCT_RULES: Rules = {
    "price": "price > 0 AND price < double('inf')",
    "avg_rating": "avg_rating >= 0 AND avg_rating <= 5",
    "popularity_score": "popularity_score >= 0 AND popularity_score <= 1",
}

PREDICTION_RULES: Rules = {
    "ids": HAS_IDS,
    "score": "recommendation_score >= 0 AND recommendation_score <= 1",
    "interactions": "interactions >= 0",
    "price": PRODUCT_RULES["price"],
    "rating": PRODUCT_RULES["avg_rating"],
    "popularity": PRODUCT_RULES["popularity_score"],
    "affinity": "user_affinity_match IN (0, 1)",
}


def _true_or_null(condition: str) -> str:
    return f"({condition}) IS NOT FALSE"


def _all_items_match(items: str, condition: str) -> str:
    return _true_or_null(f"forall({items}, item -> ({condition}) IS TRUE)")


def _is_allowed_category(value: str) -> str:
    return f"{value} IN ({', '.join(map(text, ALLOWED_CATEGORIES))})"


FILTER_REQUEST_RULES: Rules = {
    "user_id": IS_VALID_USER_ID,
    "limit": _true_or_null("result_limit > 0"),
    "exclude_product_ids": _all_items_match(
        "exclude_product_ids", matches("item", PRODUCT_ID_PATTERN)
    ),
    "category_lists": all_of(
        _all_items_match(column, _is_allowed_category("item"))
        for column in ("categories", "exclude_categories")
    ),
    "category": _true_or_null(_is_allowed_category(trim_whitespace("category"))),
    "price_range": _true_or_null(
        "NOT isnan(min_price) AND NOT isnan(max_price) AND min_price <= max_price"
    ),
    "min_avg_rating": _true_or_null("min_avg_rating BETWEEN 0 AND 5"),
    "min_popularity_score": _true_or_null("min_popularity_score BETWEEN 0 AND 1"),
    "min_recommendation_score": _true_or_null(
        "min_recommendation_score BETWEEN 0 AND 1"
    ),
}


def passes_rules(rules: Rules) -> str:
    """Check whether a row satisfies every rule, in a form that allows predicate pushdown."""
    return all_of(rules.values())


def violates_rule(condition: str) -> str:
    return f"({condition}) IS NOT TRUE"


def violated_rules(rules: Rules) -> str:
    """Return the names of all rules that a row violates, in order."""
    return names_where(
        {name: violates_rule(condition) for name, condition in rules.items()}
    )


def first_violated_rule(rules: Rules) -> str:
    """Return the name of the first rule that a row violates, or null if it is valid."""
    branches = (
        f"WHEN {violates_rule(condition)} THEN {text(name)}"
        for name, condition in rules.items()
    )
    return f"CASE {' '.join(branches)} END"
