"""Catalog of all queries over the stored tables, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from trayline import plans

Query = Callable[..., DataFrame]


def reports() -> dict[str, Query]:
    """Return the public functions of each domain's ``queries`` module, keyed by name."""
    return _discover_functions("queries")


def steps() -> dict[str, Query]:
    """Return the public functions of each domain's ``steps`` module, keyed by name."""
    return _discover_functions("steps")


def _discover_functions(module_name: str) -> dict[str, Query]:
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith(f".{module_name}"):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module.name and not name.startswith("_"):
                    queries[name] = function
    return queries
