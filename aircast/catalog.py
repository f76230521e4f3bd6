"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job. It must take a SparkSession followed by simple arguments and return a DataFrame."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in ("aircast.plans", "aircast.streaming"):
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
