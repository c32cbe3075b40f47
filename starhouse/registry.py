"""Registry of the library's named queries and their reference SQL definitions."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "quality",
    "warehouse",
    "plans",
    "reports",
    "abuse",
    "similarity",
    "graph",
    "sketches",
    "streaming",
    "learning",
)


def discover_queries(packages: Iterable[str] = PACKAGES) -> dict[str, Query]:
    """Return the public functions in each package's ``queries`` module, keyed by name.

    Each query takes a SparkSession and a data directory.
    """
    queries = {}
    for package in packages:
        module = import_module(f"starhouse.{package}.queries")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                queries[name] = member
    return {name: query for name, query in queries.items() if not name.startswith("_")}


def load_sql_definitions(packages: Iterable[str] = PACKAGES) -> dict[str, str]:
    """Load the reference DuckDB SQL from each package's ``sql`` directory, keyed by query name.

    The statements favour clarity over speed, and the tests validate the Spark jobs against them.
    Not every query has one.
    """
    sql_dirs = (resources.files(f"starhouse.{package}") / "sql" for package in packages)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }
