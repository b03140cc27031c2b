"""Helpers for building SQL expressions from data-driven identifiers and values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a name so that ``DESC``, ``2040AREA`` or ``a.b`` parses as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for an ``array<string>`` of the given values, which may be empty."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def double_literal(value: float) -> str:
    """Format a SQL double literal. Without the ``d`` suffix Spark would parse it as a decimal."""
    return f"({float(value)!r}d)"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains special characters."""
    return expr(quoted(name))


def with_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Predicate pushdown inlines a projected expression into each filter, which would parse the
    same JSON repeatedly. Catalyst cannot push down a filter on a generator's output.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {quoted(name)}")


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Return SQL for a comma-separated list of the names whose condition is true, in input order."""
    name_exprs = (
        f"if({condition}, {text_literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def digest(value: str) -> str:
    """Return SQL for a SHA-256 truncated to 128 bits, a compact key for long strings or binaries."""
    return f"left(sha2({value}, 256), 32)"
