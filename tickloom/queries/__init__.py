"""Ready-to-run jobs over a data directory. Each job takes (spark, data_dir) and returns a DataFrame.

The data directory is never modified. Jobs that write data use a new `Workspace` in the cluster's shared
directory and return the data read back from it. To work with persistent tables, call the functions
in `tickloom.plans` and `tickloom.streaming` with your own root and table name.

Each module has a companion `<module>_sql` with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingestion",
    "steps",
    "upkeep",
    "archive",
    "updates",
    "audits",
    "analysis",
    "learning",
    "streams",
)


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs keyed by name, in `AREAS` order."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
