"""Discover the library's jobs, audits, reports and models by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("jobs", "streaming", "audits", "reports", "learning", "recipes")
INPUT_PARAMETERS = (["spark", "source"], ["spark", "data_dir"])


def discover_runnable_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take `spark` and then `source` or `data_dir`, by name and in package order."""
    registry = {}
    for package in (importlib.import_module(f"mostrador.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_member = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if (
                    is_public_member
                    and list(inspect.signature(function).parameters)[:2]
                    in INPUT_PARAMETERS
                ):
                    registry[name] = function
    return registry
