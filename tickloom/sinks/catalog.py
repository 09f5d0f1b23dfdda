"""Read and update partition locations for catalog tables with a single integer partition column.

SQL can only read or set one partition location per statement. The session catalog updates any number in one call,
which lets a multi-partition load become visible to readers atomically.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession


def _copy_with_field(record, name: str, value):
    """Return a copy of a Scala case class instance with one field replaced."""
    fields = record.productElementNames().mkString(",").split(",")
    return record.copy(
        *[
            value if field == name else record.productElement(i)
            for i, field in enumerate(fields)
        ]
    )


class CatalogPartitions:
    """The catalog partitions of table `name`, keyed by the value of `partition_column`."""

    def __init__(self, spark: SparkSession, name: str, partition_column: str) -> None:
        session_state = spark._jsparkSession.sessionState()
        jvm = spark._jvm
        self._catalog = session_state.catalog()
        self._table = session_state.sqlParser().parseTableIdentifier(name)
        self._path = jvm.org.apache.hadoop.fs.Path
        self._option = jvm.scala.Option
        self._convert = jvm.PythonUtils
        self._column = partition_column

    def _get(self, partition_value: int):
        return self._catalog.getPartition(
            self._table, self._convert.toScalaMap({self._column: str(partition_value)})
        )

    def numbers(self) -> set[int]:
        names = self._catalog.listPartitionNames(
            self._table, self._option.empty()
        ).mkString(" ")
        return {int(name.partition("=")[2]) for name in names.split()}

    def folders(self, partition_values: Iterable[int]) -> dict[int, str]:
        return {
            value: self._path(self._get(value).location()).toString()
            for value in partition_values
        }

    def switch(self, locations: Mapping[int, str]) -> None:
        """Set the locations of existing partitions in a single catalog update."""
        updated_partitions = []
        for value, path in locations.items():
            partition = self._get(value)
            location = self._option.apply(self._path(path).toUri())
            storage = _copy_with_field(partition.storage(), "locationUri", location)
            updated_partitions.append(_copy_with_field(partition, "storage", storage))
        self._catalog.alterPartitions(
            self._table, self._convert.toSeq(updated_partitions)
        )
