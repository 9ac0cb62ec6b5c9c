"""Job discovery for lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public `(spark, data_dir, ...) -> DataFrame` functions by name."""
    names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
