"""Discover the library's jobs and index them by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from dockhour.plans import (
    coverage,
    deliveries,
    exploration,
    gold,
    holidays,
    ingest,
    monitoring,
    quality,
    refresh,
    samples,
    training,
    views,
)
from dockhour.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    holidays,
    gold,
    views,
    refresh,
    deliveries,
    quality,
    coverage,
    exploration,
    samples,
    training,
    monitoring,
    streams,
)


def all_jobs(modules: Iterable[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
