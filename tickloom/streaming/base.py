"""Base class for streaming tables, handling checkpointing, restarts and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import temporary_settings
from tickloom.sinks.tables import PartitionedTable, Partitioning, partition_by_symbol

# State is never evicted, so use RocksDB to keep it off the heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingTable(ABC):
    """The table `name` under `root`, maintained from one or more streams.

    No watermarks are used, because rows can arrive weeks late and must still be processed. Spark checkpoints to
    `<root>/progress/<name>` and replays the unfinished micro-batch on restart, so every `apply` must be idempotent.
    Results are independent of arrival order and batch size.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.root = root

    def _table(
        self, schema: str, partitioning: Partitioning, suffix: str = ""
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.name + suffix, self.root, schema, partitioning
        )

    def _by_symbol(self, shards: int | None, suffix: str = "") -> Partitioning:
        return partition_by_symbol(self.spark, self.name + suffix, self.root, shards)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def compact(self) -> None:
        """Drop superseded data and merge old batches without changing query results. The stream must be stopped."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval` (e.g. "1 minute"). If omitted, process available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress/{self.name}")
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        defaults = {
            name: value
            for name, value in _STATE_STORE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        with temporary_settings(self.spark, defaults):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()
