"""Streaming tables built from the provider's chart responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.flatten import flatten_documents
from tickloom.operators.responses import (
    NEWEST,
    is_valid,
    parse_and_validate_responses,
    deduplicate_usable_responses,
)
from tickloom.schemas import BAR_SCHEMA, TABLE_SCHEMAS, WAREHOUSE_BAR_SCHEMA
from tickloom.sinks.batches import BatchTable
from tickloom.sinks.tables import VersionedTable, cached
from tickloom.streaming.base import StreamingTable

_QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['chart_responses']}, verdict string"


def _validate_responses(responses: DataFrame, batch_id: int) -> DataFrame:
    """Parse and validate responses, keeping the raw body only for invalid ones."""
    body_if_invalid = F.when(~is_valid(), F.col("body"))
    return parse_and_validate_responses(responses).withColumns(
        {"body": body_if_invalid, "batch_id": F.lit(batch_id)}
    )


class BarLog(StreamingTable):
    """The bars of every valid response, each appended exactly once. Invalid responses go to `quarantine`."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        super().__init__(spark, name, root)
        schema = f"response_id bigint, quote_index int, position int, symbol string, fetched_at timestamp, {BAR_SCHEMA}"
        self.bars = BatchTable(spark, name, root, schema)
        self.quarantine = BatchTable(
            spark, f"{name}_quarantine", root, _QUARANTINE_SCHEMA
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses.dropDuplicates(["response_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_validate_responses(batch, batch_id)) as validated:
            lineage_columns = ["response_id", "symbol", "fetched_at"]
            self.bars.put(
                flatten_documents(validated.filter(is_valid()), lineage_columns),
                batch_id,
            )
            self.quarantine.put(validated.filter(~is_valid()), batch_id)

    def read(self) -> DataFrame:
        return self.bars.read()

    def compact(self) -> None:
        self.bars.fold()
        self.quarantine.fold()


class LiveWarehouse(StreamingTable):
    """Each symbol's bars from its latest valid response. Invalid responses go to `quarantine`.

    Each batch writes bars only for the symbols it updates. A second table tracks which batch holds each
    symbol's current bars, and is used to reject stale responses even when the latest one had no bars.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, shards: int | None = None
    ) -> None:
        super().__init__(spark, name, root)
        self.bars = BatchTable(
            spark,
            name,
            root,
            f"{WAREHOUSE_BAR_SCHEMA}, response_id bigint, batch_id bigint",
        )
        latest_response_schema = (
            "symbol string, fetched_at timestamp, response_id bigint, batch_id bigint"
        )
        self.winners = VersionedTable(
            self._table(
                latest_response_schema, self._by_symbol(shards, "_winners"), "_winners"
            ),
            ["symbol"],
            NEWEST,
        )
        self.quarantine = BatchTable(
            spark, f"{name}_quarantine", root, _QUARANTINE_SCHEMA
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_usable_responses(
                _validate_responses(batch, batch_id), is_valid()
            )
        ) as deduplicated:
            self.quarantine.put(deduplicated.filter(~F.col("usable")), batch_id)
            # Compare only against earlier batches so that a replayed batch writes the same bars.
            previous_versions = self.winners.stored.read().filter(
                F.col("batch_id") < batch_id
            )
            latest_stored = previous_versions.groupBy("symbol").agg(
                F.max(F.struct(*NEWEST)).alias("stored")
            )
            is_newer = F.col("stored").isNull() | (F.struct(*NEWEST) > F.col("stored"))
            newer_responses = (
                deduplicated.filter("usable")
                .join(latest_stored, "symbol", "left")
                .filter(is_newer)
            )
            self.bars.put(
                flatten_documents(newer_responses, ["symbol", "response_id"]), batch_id
            )
            self.winners.put(newer_responses)

    def _current(self, bars: DataFrame, how: str = "left_semi") -> DataFrame:
        return bars.join(self.winners.read(), ["symbol", "batch_id"], how).select(
            *self.bars.columns
        )

    def read(self) -> DataFrame:
        return self._current(self.bars.read()).drop("batch_id")

    def compact(self) -> None:
        self.bars.rewrite(lambda bars: self._current(bars, "left_anti"), self._current)
        self.winners.compact()
        self.bars.fold()
        self.quarantine.fold()
