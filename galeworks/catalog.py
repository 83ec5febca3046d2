"""Catalog of built-in queries: the public functions in each package's ``queries`` module.

Each query takes a SparkSession, a data directory (see :mod:`galeworks.sources.datasets`) and any
query-specific options.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "ingest",
    "observations",
    "alerts",
    "changes",
    "monitoring",
    "streaming",
    "plans",
    "models",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, excluding imports, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = (
        importlib.import_module(f"galeworks.{package}.queries") for package in PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
