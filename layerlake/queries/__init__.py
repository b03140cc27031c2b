"""Predefined jobs over the agency's tables. Each takes a SparkSession and the input directory.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the written
data. To persist a lake across runs, call the functions in ``layerlake.plans`` with your own root.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_JOB_MODULES = (
    """loading publishing history geometry overlays boundaries features assets streams
    learning""".split()
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in (import_module(f"{__name__}.{name}") for name in _JOB_MODULES)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
