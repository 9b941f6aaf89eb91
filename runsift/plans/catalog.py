"""Discovery of named queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runsift import plans


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if package.ispkg:
            module = importlib.import_module(f"{package.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries
