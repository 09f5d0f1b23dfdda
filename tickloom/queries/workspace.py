"""An isolated workspace for each run of a job that writes output."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickloom.scratch import new_scratch_path
from tickloom.sinks.store import PriceStore


class Workspace:
    """A new subdirectory of the scratch directory, and a catalog schema with the same name."""

    def __init__(self, spark: SparkSession) -> None:
        self.root = new_scratch_path(spark, "tickloom")
        self.schema = self.root.rpartition("/")[2]
        self.store = PriceStore(spark, self.root)

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"
