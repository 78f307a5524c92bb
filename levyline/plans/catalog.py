"""Job registry for running a job by name from the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "loads",
    "intake",
    "quality",
    "star",
    "reports",
    "history",
    "streams",
    "models",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``jobs`` module, keyed by name."""
    registry = {}
    for area in AREAS:
        module = import_module(f"levyline.plans.{area}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry
