"""Discover query functions by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

import shelfwise.queries


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``."""
    queries = {}
    for module in pkgutil.iter_modules(
        shelfwise.queries.__path__, "shelfwise.queries."
    ):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
