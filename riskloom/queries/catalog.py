"""Lookup of queries and their equivalent SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    evaluation,
    explanation,
    exploration,
    intake,
    reporting,
    streams,
    training,
    upkeep,
)

QUERY_MODULES = (
    intake,
    exploration,
    training,
    evaluation,
    explanation,
    reporting,
    upkeep,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has no SQL equivalent.

    Statements are stored in the ``sql`` directory and read from views named after the tables.
    A ``{{other}}`` placeholder expands to the named statement as a subquery.
    """
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{equivalent_sql(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )
