"""Catalog of named queries and their reference SQL.

Each subpackage defines its queries in ``queries.py`` and the equivalent DuckDB SQL in ``sql/``.
The SQL prioritizes readability over performance, and the tests compare Spark results against it.
A ``${name}`` placeholder expands to another SQL file as a subquery.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "sources",
    "quality",
    "model",
    "reports",
    "insights",
    "plans",
    "streaming",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and a data directory."""
    modules = [
        importlib.import_module(f"tillstar.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL, with placeholders expanded, for each named query that has a SQL file."""
    sql_paths = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

    def expand_sql(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_sql(match[1])})",
            sql_paths[name].read_text(encoding="utf-8"),
        )

    return {name: expand_sql(name) for name in get_named_queries() if name in sql_paths}
