"""Discovery of the available jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from sightline import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``(spark, data_dir)`` functions in ``plans``, ``streaming`` and ``models``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                is_public = func.__module__ == module.name and not name.startswith("_")
                if is_public and leading_params == ["spark", "data_dir"]:
                    jobs[name] = func
    return jobs
