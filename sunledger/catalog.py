"""Discovery of the entry points that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from sunledger import jobs, plans, streaming


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, jobs and streams: public functions taking `(spark, data_dir, ...)`."""
    registry = {}
    for package in (plans, jobs, streaming):
        for info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(info.name), inspect.isfunction
            ):
                is_exported = function.__module__ == info.name and not name.startswith(
                    "_"
                )
                leading_params = [*inspect.signature(function).parameters][:2]
                if is_exported and leading_params == ["spark", "data_dir"]:
                    registry[name] = function
    return registry
