"""Catalog of predefined queries by name, used by the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spotheat import plans

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage of ``spotheat.plans``, keyed by name."""
    package_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    )
    return {
        name: query
        for package_name in package_names
        for name, query in inspect.getmembers(
            importlib.import_module(package_name), inspect.isfunction
        )
        if query.__module__ == package_name and not name.startswith("_")
    }
