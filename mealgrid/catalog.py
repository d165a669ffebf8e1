"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from mealgrid import loads, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, loads, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
