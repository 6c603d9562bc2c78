"""Registry of jobs that can be run by name against a directory of tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("advertide.streaming", "advertide.plans", "advertide.learning")

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir)`` function as a job. Jobs that write also take ``out_dir``."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda item: item[1].__module__))
