"""Built-in jobs that run on the input tables.

A job is a public function defined in a module of this package. It takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that write tables also take ``output_dir``, which defaults to a new directory under the cluster's
shared checkpoint directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__) if not info.ispkg
    )
    modules = [
        importlib.import_module(f"{__name__}.{name}")
        for name in module_names
        if not name.startswith("_")
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
