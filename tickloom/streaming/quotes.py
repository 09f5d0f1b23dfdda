"""Streaming tables built from the feed of bar updates.

Selecting the latest or earliest record per key is idempotent, so tables that do so act as their own state:
each batch is aggregated and merged into the affected partitions. Only counts need Spark's state store, to
deduplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import (
    MICROS_PER_SECOND,
    time_bucket,
    utc_date,
    week_start,
)
from tickloom.functions.prices import (
    finite_or_null,
    is_valid_price,
    resample_aggregates,
)
from tickloom.operators.feed import VERSION_ORDER, get_latest_versions
from tickloom.operators.grouping import min_row_per_key
from tickloom.schemas import PRICE_FIELDS
from tickloom.scratch import materialize
from tickloom.sinks.tables import VersionedTable, partition_by_days, cached
from tickloom.streaming.base import StreamingTable

_QUOTE_VALUES_SCHEMA = (
    "close double, high double, low double, open double, volume bigint"
)
_VERSION_FIELDS = ("timestamp", *VERSION_ORDER, "close", "volume")
_DAYS_PER_PARTITION = 28


def _build_latest_quotes(updates: DataFrame) -> DataFrame:
    """Return the latest quote per symbol. `recent` holds its last two bars, the only state later merges need."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    )
    last_two_bars = (
        get_latest_versions(updates.select("symbol", *_VERSION_FIELDS))
        .withColumn("age", row_number)
        .filter(F.col("age") <= 2)
    )
    recent_by_symbol = last_two_bars.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*_VERSION_FIELDS)), asc=False).alias(
            "recent"
        )
    )
    latest_quotes = recent_by_symbol.select(
        "symbol",
        *[
            F.col("recent")[0][field].alias(field)
            for field in ("timestamp", "update_id", "close", "volume")
        ],
        F.get("recent", 1)["close"].alias("previous_close"),
        "recent",
    )
    has_valid_closes = is_valid_price("close") & is_valid_price("previous_close")
    return latest_quotes.withColumn(
        "change", F.when(has_valid_closes, F.col("close") / F.col("previous_close") - 1)
    )


class QuoteBoard(StreamingTable):
    """Each symbol's latest bar and its relative change from the previous close."""

    def __init__(
        self, spark: SparkSession, name: str, root: str, shards: int | None = None
    ) -> None:
        super().__init__(spark, name, root)
        self.board = self._table(
            "symbol string, timestamp bigint, update_id bigint, close double, volume bigint, previous_close double,"
            " change double, recent array<struct<timestamp: bigint, quoted_at: timestamp, update_id: bigint,"
            " close: double, volume: bigint>>",
            self._by_symbol(shards),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.board.merge(
            _build_latest_quotes(batch),
            lambda df: _build_latest_quotes(df.select("symbol", F.inline("recent"))),
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("recent")


class WeeklyBars(StreamingTable):
    """Weekly bars, recomputed from the latest version of each daily bar so superseded versions have no effect.

    Each batch writes only its own daily bar versions and the affected weeks.
    """

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        super().__init__(spark, name, root)
        partitioning = partition_by_days(
            F.col("week_start"), _DAYS_PER_PARTITION, ("symbol",)
        )
        daily_schema = f"symbol string, week_start date, timestamp bigint, quoted_at timestamp, update_id bigint, {_QUOTE_VALUES_SCHEMA}"
        weekly_schema = f"symbol string, week_start date, {_QUOTE_VALUES_SCHEMA}, bars bigint, batch_id bigint"
        self.days = VersionedTable(
            self._table(daily_schema, partitioning, "_days"),
            ["symbol", "timestamp"],
            VERSION_ORDER,
        )
        self.weeks = VersionedTable(
            self._table(weekly_schema, partitioning),
            ["symbol", "week_start"],
            ["batch_id"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        daily_bars = get_latest_versions(batch.drop("received_at")).withColumn(
            "week_start", week_start(utc_date("timestamp"))
        )
        with cached(daily_bars):
            self.days.put(daily_bars)
            stored_versions = self.days.stored.read_partitions(
                self.days.stored.partitions_of(daily_bars)
            )
            affected_weeks = daily_bars.select(
                F.struct("symbol", "week_start").alias("week")
            )
            affected_versions = stored_versions.join(
                affected_weeks,
                F.struct("symbol", "week_start") == F.col("week"),
                "left_semi",
            )
            latest_bars = self.days.newest(affected_versions).withColumns(
                {field: finite_or_null(field) for field in PRICE_FIELDS}
            )
            weekly_bars = latest_bars.groupBy("symbol", "week_start").agg(
                *resample_aggregates("timestamp")
            )
            self.weeks.put(weekly_bars.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        return self.weeks.read().drop("batch_id")

    def compact(self) -> None:
        self.days.compact()
        self.weeks.compact()


def _get_earliest_alerts(breakouts: DataFrame) -> DataFrame:
    return min_row_per_key(breakouts, ["symbol", "date", "side"], VERSION_ORDER)


class BreakoutAlerts(StreamingTable):
    """The first update per symbol, date and side whose close is outside the range of closes in `warehouse`."""

    def __init__(
        self, spark: SparkSession, name: str, root: str, warehouse: DataFrame
    ) -> None:
        super().__init__(spark, name, root)
        self.warehouse = warehouse
        self.alerts = self._table(
            "symbol string, date date, side string, update_id bigint, quoted_at timestamp, close double,"
            " threshold double",
            partition_by_days(F.col("date"), _DAYS_PER_PARTITION, ("symbol",)),
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        closes_by_symbol = self.warehouse.filter(is_valid_price("close")).groupBy(
            "symbol"
        )
        # Materialize once to avoid rescanning the warehouse on every batch.
        close_ranges = materialize(
            closes_by_symbol.agg(
                F.min("close").alias("lowest"), F.max("close").alias("highest")
            )
        )
        valid_updates = (
            updates.filter(is_valid_price("close"))
            .dropna(subset=["timestamp", "quoted_at"])
            .join(close_ranges, "symbol")
        )
        is_above_range = F.col("close") > F.col("highest")
        return valid_updates.filter(
            is_above_range | (F.col("close") < F.col("lowest"))
        ).select(
            "symbol",
            utc_date("timestamp").alias("date"),
            F.when(is_above_range, "high").otherwise("low").alias("side"),
            "update_id",
            "quoted_at",
            "close",
            F.when(is_above_range, F.col("highest"))
            .otherwise(F.col("lowest"))
            .alias("threshold"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.merge(_get_earliest_alerts(batch), _get_earliest_alerts)

    def read(self) -> DataFrame:
        return self.alerts.read()


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


class FeedSpells(StreamingTable):
    """Quote sessions per symbol, split on inactivity gaps longer than `gap_seconds`.

    The table stores one partial aggregate per symbol and time bucket. Buckets are `gap_seconds` wide, so none
    can contain a session boundary. A late update changes only its own bucket, even if it bridges two sessions;
    buckets are merged into sessions on read.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, gap_seconds: int = 4 * 3_600
    ) -> None:
        super().__init__(spark, name, root)
        self.gap_seconds = gap_seconds
        self.pieces = self._table(
            "symbol string, slot bigint, first_at timestamp, last_at timestamp, updates bigint, last_batch bigint",
            partition_by_days(
                utc_date(F.col("slot") * gap_seconds), _DAYS_PER_PARTITION, ("symbol",)
            ),
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        return (
            updates.select("update_id", "symbol", "quoted_at")
            .dropna()
            .dropDuplicates(["update_id"])
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def merge_buckets(buckets: DataFrame) -> DataFrame:
            # Avoid double counting on replay: a stored bucket with this batch ID already includes its updates.
            stored_count = F.sum(
                F.when(F.col("last_batch").isNotNull(), F.col("updates"))
            )
            update_count = F.when(
                F.max("last_batch") >= batch_id, stored_count
            ).otherwise(F.sum("updates"))
            merged = buckets.groupBy("symbol", "slot").agg(
                *_time_range_aggregates(), update_count.alias("updates")
            )
            return merged.withColumn("last_batch", F.lit(batch_id))

        incoming_buckets = batch.groupBy(
            "symbol", time_bucket("quoted_at", self.gap_seconds).alias("slot")
        ).agg(
            F.min("quoted_at").alias("first_at"),
            F.max("quoted_at").alias("last_at"),
            F.count("*").alias("updates"),
        )
        self.pieces.merge(
            incoming_buckets.withColumn("last_batch", F.lit(None).cast("bigint")),
            merge_buckets,
        )

    def read(self) -> DataFrame:
        symbol_window = Window.partitionBy("symbol").orderBy("slot")
        gap_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(symbol_window)
        )
        flagged_buckets = self.pieces.read().withColumn(
            "after_pause", gap_micros > self.gap_seconds * MICROS_PER_SECOND
        )
        sessions = flagged_buckets.withColumn(
            "spell", F.count_if("after_pause").over(symbol_window)
        ).groupBy("symbol", "spell")
        return sessions.agg(
            *_time_range_aggregates(), F.sum("updates").alias("updates")
        ).drop("spell")
