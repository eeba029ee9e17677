"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]
J = TypeVar("J", bound=Job)

_job_registry: dict[str, Job] = {}


def job(function: J) -> J:
    """Register a function that takes ``(spark, data_dir)`` as a job and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package in ("reelmart.plans", "reelmart.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda entry: entry[1].__module__))
