"""Discovery of the package's query and job entry points."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from payrisk import jobs, models, plans, streaming


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with the signature ``(spark, <input>, settings, ...)``, keyed by name."""
    registry = {}
    for package in (jobs, streaming, models, plans):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == info.name
                    and _is_entry_point(member)
                ):
                    registry[name] = member
    return registry


def _is_entry_point(function: Callable[..., object]) -> bool:
    match list(inspect.signature(function).parameters):
        case ["spark", _, "settings", *_]:
            return not function.__name__.startswith("_")
        case _:
            return False
