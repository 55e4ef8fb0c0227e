"""Helpers for building Spark SQL expressions from Python values."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Format a Python value as a SQL literal without losing precision. None becomes a null double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        # Escape ${name} because Spark applies variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Integral):
        return f"({int(value)})"
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def listed(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def array(expressions: Iterable[str]) -> str:
    return f"array({listed(expressions)})"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` so it is evaluated once; Spark would inline a column used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns given as ``{name: expression}`` in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
