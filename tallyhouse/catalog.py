"""Discover named queries and load their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "intake", "reports", "audit", "streaming", "models")

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module. Each takes (spark, data_dir)."""
    modules = (
        import_module(f"tallyhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load DuckDB statements from the ``sql`` folders, keyed by file name, expanding ``${name}`` to a subquery.

    These reference implementations favor clarity over scalability and share no code with the Spark
    jobs. The tests compare each job's output with that of its statement.
    """
    sql_dirs = (
        resources.files(f"tallyhouse.{package}") / "sql" for package in QUERY_PACKAGES
    )
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in sorted(templates)}


def load_query_sql() -> dict[str, str]:
    """Load the SQL for each named query that has it. The SQL expects views named after the input tables."""
    queries = discover_queries()
    return {
        name: statement
        for name, statement in load_sql_statements().items()
        if name in queries
    }
