"""Predefined jobs on the reporting service's tables.

Each job takes a Spark session and the directory containing the tables, and returns a DataFrame.
Jobs that publish output write to a new folder under ``spark.checkpoint.dir``; call the underlying
job in `tallyloom.plans` directly to choose the output path. If a result can be expressed in plain
SQL, a ``.sql`` file of the same name contains the equivalent DuckDB query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs defined in the subpackages, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    ]
    return {
        name: job for module in modules for name, job in get_public_jobs(module).items()
    }


def get_public_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` that take a ``spark`` parameter."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL that produces the same rows as ``query``, or None if there is none."""
    path = resources.files(query.__module__) / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
