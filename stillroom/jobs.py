"""Discover the jobs that the CLI can run."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stillroom import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions that take ``(spark, data_dir)`` and return a DataFrame, by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"
