"""Reference DuckDB SQL for the parts of the queries that SQL can express. Tests validate the queries against it."""

from __future__ import annotations

from importlib import resources


def load_sql_statement(name: str) -> str:
    """Load a statement from the ``sql`` directory. It expects views named after the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
