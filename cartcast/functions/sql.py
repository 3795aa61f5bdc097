"""Helpers for building SQL literals and expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)


def aliased(**expressions: str) -> list[str]:
    """Build `selectExpr` arguments, using each keyword as the alias."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Build columns for `agg` or `select`, using each keyword as the alias."""
    return [F.expr(expression) for expression in aliased(**expressions)]


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Return a full-precision SQL double literal for a finite value."""
    return f"({float(value)!r}D)"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    return f"struct({', '.join(aliased(**fields))})"


def all_of(conditions: Iterable[str]) -> str:
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def names_where(conditions: dict[str, str]) -> str:
    """Return an array of the names whose condition is true, in the given order."""
    name_exprs = (
        f"if({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"array_compact({array(name_exprs)})"


def evaluate_once(expression: str, name: str) -> str:
    """Project an expensive expression so that downstream filters do not re-evaluate it."""
    return f"explode(array({expression})) AS {name}"


def matches(value: str, pattern: str) -> str:
    """Check for a full regex match. Unlike `$`, this does not ignore a trailing newline."""
    return f"{value} RLIKE " + text(rf"\A(?:{pattern})\z")


def trim_whitespace(value: str) -> str:
    """Trim all Unicode whitespace; SQL's built-in `trim` removes only spaces."""
    return f"btrim({value}, {text(_WHITESPACE)})"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
