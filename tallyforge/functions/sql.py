"""Helpers for expressions that are too wide to assemble one Column call at a time."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit, zip_with


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain dots, dashes or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return expr(
        " AND ".join(["true", *(f"{quoted(name)} IS NOT NULL" for name in columns)])
    )


def double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def array_literal(values: Iterable[str | float], element_type: str) -> Column:
    """Build an array literal of `element_type`, passing the values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def weighted_sum(values: Column | str, weights: Iterable[float]) -> Column:
    """Return the weighted sum of an array. Changing the weights requires no new generated code."""
    products = zip_with(values, array_literal(weights, "double"), lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
