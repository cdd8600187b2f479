"""Discover jobs and their equivalent SQL queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from demandtide import plans, streaming

_JOB_PACKAGES = (plans, streaming)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...)`` functions in ``plans`` and ``streaming``, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...)`` functions in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each job with an exact result."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _JOB_PACKAGES
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    }
