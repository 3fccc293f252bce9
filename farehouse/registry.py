"""Discover the named queries and load their reference SQL.

A query is a public function of `(spark, data_dir)` in the `queries` module of a package. Most have
reference SQL in `sql/<name>.sql` in the same package. That SQL is written for DuckDB, over views
named after the tables in the data directory, and gives the tests a Spark-independent expected result.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "quality", "analytics", "streaming", "models")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the queries of the given packages (all by default), keyed by name."""
    modules = (
        import_module(f"farehouse.{package}.queries")
        for package in packages or PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql(name: str) -> str | None:
    """Load `<name>.sql` if it exists, recursively expanding each `{{other}}` from `other.sql`."""
    for package in PACKAGES:
        sql_file = resources.files(f"farehouse.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: "\n" + load_sql(match[1]), template
            )
    return None
