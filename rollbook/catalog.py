"""Discovery of the library's built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "drops", "quality", "analytics", "models")


def queries() -> dict[str, Query]:
    """Discover public functions whose first parameters are ``spark`` and ``data_dir`` (the input table directory)."""
    registry = {}
    for package in _QUERY_PACKAGES:
        package_paths = importlib.import_module(f"rollbook.{package}").__path__
        for module_info in pkgutil.iter_modules(package_paths, f"rollbook.{package}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    registry[name] = function
    return registry
