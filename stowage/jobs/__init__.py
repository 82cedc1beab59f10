"""End-to-end jobs over a small warehouse of trips, words, questions, stories and more.

Each job takes a SparkSession and ``data_dir``, a directory with one ``<table>.parquet`` per source
table, and returns a DataFrame. Jobs write only to scratch tables and directories, so they can be
rerun and run concurrently. Functions that take explicit table names and paths are for production.

Each ``*_SQL`` constant is a DuckDB reference query for the job above it. It specifies the expected
result, and the tests compare the job's output against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by ``module.function``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and _is_job(member):
                jobs[f"{module_info.name}.{name}"] = member
    return jobs


def _is_job(function: Callable) -> bool:
    has_job_params = list(inspect.signature(function).parameters) == [
        "spark",
        "data_dir",
    ]
    return has_job_params and get_type_hints(function)["return"] is DataFrame
