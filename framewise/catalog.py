"""Registry of built-in queries. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("sources", "operators", "plans", "insights", "models", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"framewise.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
