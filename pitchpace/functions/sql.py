"""Small aids for writing expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, transform


def sql_columns(**expressions: str) -> list[Column]:
    """One column per keyword, for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once however often ``use`` refers to it."""
    return transform(array(value), use)[0]
