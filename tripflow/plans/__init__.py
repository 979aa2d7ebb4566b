"""Predefined plans that run each job against a directory of tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a
new scratch directory. Each group of plans has a matching ``*_sql`` module with independent
DuckDB reference queries, and the tests compare the results of the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def _get_positional_param_names(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.kind is not p.KEYWORD_ONLY]


def discover_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _get_positional_param_names(function) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
