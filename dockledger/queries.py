"""The ready-made queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "model",
    "plans",
    "quality",
    "reports",
    "incremental",
    "analytics",
    "learning",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query by name. Each takes a session and the folder that holds its input."""
    modules = (
        importlib.import_module(f"dockledger.{name}.queries") for name in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
