"""Discover the predefined queries and the reference SQL that defines their expected results.

Each file in ``sql/`` holds one DuckDB statement, which can reference the input tables and other SQL
files by name. ``plain_sql`` prepends the referenced files as common table expressions (CTEs).
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from pitchpace.queries import (
    dashboard,
    ingestion,
    layers,
    learning,
    reports,
    runs,
    speeds,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (ingestion, speeds, runs, layers, reports, dashboard, streams, learning)
_SOURCE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_plain_sql(name: str) -> bool:
    return name in _load_sql_statements()


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables for the named query."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text("utf-8")
        for sql_file in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    dependencies = [
        source
        for source in _SOURCE_NAME.findall(_load_sql_statements()[name])
        if has_plain_sql(source)
    ]
    return list(
        dict.fromkeys(
            [cte for source in dependencies for cte in _resolve_dependencies(source)]
            + [name]
        )
    )
