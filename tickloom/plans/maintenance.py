"""Maintain stored tables incrementally and publish derived tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import feed, quality, snapshots
from tickloom.operators.grouping import min_row_per_key
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_FIELDS,
    WAREHOUSE_BAR_SCHEMA,
    WAREHOUSE_COLUMNS,
)
from tickloom.scratch import materialize
from tickloom.sinks.merges import MergedTable
from tickloom.sinks.reports import write_report
from tickloom.sinks.tables import PartitionedTable, SnapshotTable, partition_by_month

_HISTORY_SCHEMA = f"{BAR_SCHEMA}, symbol string, snapshot_id bigint, fetched_at timestamp, snapshots_seen bigint"


def get_or_create_monthly_warehouse(
    spark: SparkSession, name: str, root: str
) -> PartitionedTable:
    """Get or create a table of bars, partitioned by month for efficient single-day updates."""
    return PartitionedTable(
        spark,
        name,
        root,
        WAREHOUSE_BAR_SCHEMA,
        partition_by_month(F.col("date"), ("symbol", "date")),
    )


def get_or_create_monthly_archive(
    spark: SparkSession, name: str, root: str
) -> PartitionedTable:
    """Get or create the archive for a monthly warehouse. `move` identifies the operation that archived each bar."""
    schema = f"{WAREHOUSE_BAR_SCHEMA}, move string"
    return PartitionedTable(
        spark, name, root, schema, partition_by_month(F.col("date"), ("symbol", "date"))
    )


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Atomically overwrite the table `name` with `df`, and return its contents."""
    table = SnapshotTable(
        df.sparkSession,
        name,
        root,
        ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
    )
    table.replace(df)
    return table.read()


def merge_updates(
    updates: DataFrame, warehouse: PartitionedTable, root: str
) -> DataFrame:
    """Upsert the latest version of each daily bar, and return a report of updates with no bar key."""
    report = write_report(updates.filter(~feed.has_bar_key()), root, "ignored_updates")
    warehouse.upsert(feed.get_latest_daily_bars(updates), ["symbol", "date"])
    return report


def archive_expired_bars(
    warehouse: PartitionedTable,
    archive: PartitionedTable,
    run_date: date,
    retention_months: int = 12,
) -> DataFrame:
    """Archive bars dated more than `retention_months` before `run_date`, and return both tables' counts per symbol.

    Rows are written to the archive before they are deleted from the warehouse. Rerunning after an interruption at
    any point neither loses nor duplicates rows, even if the warehouse was written to in between.
    """
    is_expired = F.col("date") < F.add_months(F.lit(run_date), -retention_months)
    is_retained = ~F.coalesce(is_expired, F.lit(False))
    warehouse.move_out(
        archive,
        lambda df: df.filter(is_expired),
        lambda df: (df.filter(is_retained), df.filter(is_expired)),
    )
    is_kept = F.col("is_kept")
    warehouse_bars = warehouse.read().withColumn("is_kept", F.lit(True))
    all_bars = warehouse_bars.unionByName(
        archive.read().select(*WAREHOUSE_COLUMNS, F.lit(False).alias("is_kept"))
    )
    return all_bars.groupBy("symbol").agg(
        F.count_if(is_kept).alias("kept"),
        F.count_if(~is_kept).alias("archived"),
        F.min(F.when(is_kept, F.col("date"))).alias("first_kept"),
        F.max(F.when(~is_kept, F.col("date"))).alias("last_archived"),
    )


def merge_renamed(
    aliases: DataFrame, warehouse: PartitionedTable, archive: PartitionedTable
) -> None:
    """Remap rows from former symbols to their current symbol, using `aliases` from `resolve_aliases`.

    If several symbols conflict on a date, keep the rows of the one with the fewest renames, breaking ties by lowest
    symbol. The other rows are archived under their original symbol before the warehouse is updated.
    The update is atomic, and rerunning after an interruption neither loses nor duplicates rows.
    """
    renames = materialize(
        aliases.filter(F.col("hops") > 0).select(
            F.col("requested_symbol").alias("symbol"), "current_symbol", "hops"
        )
    )

    def resolve_conflicts(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
        mapped = bars.join(renames, "symbol", "left")
        mapped = mapped.withColumn(
            "current_symbol", F.coalesce("current_symbol", "symbol")
        ).fillna(0, ["hops"])
        keys = ["current_symbol", "date"]
        candidates = (
            mapped.select(*keys, "hops", "symbol")
            .dropna()
            .join(renames, "current_symbol", "left_semi")
        )
        nearest = min_row_per_key(candidates, keys, ["hops", "symbol"]).select(
            *keys, F.col("symbol").alias("nearest")
        )
        joined = mapped.join(materialize(nearest), keys, "left")
        is_superseded = F.coalesce(F.col("symbol") != F.col("nearest"), F.lit(False))
        return joined.filter(~is_superseded).withColumn(
            "symbol", F.col("current_symbol")
        ), joined.filter(is_superseded)

    warehouse.move_out(
        archive, lambda df: df.join(renames, "symbol", "left_semi"), resolve_conflicts
    )


class HistoryTable:
    """A persistent daily history table that supports out-of-order snapshots and concurrent writers.

    Each merge writes only the days in its own snapshots, and merges are combined on read. Adding a snapshot is
    idempotent. Merges are compacted into one when their count reaches `max_merges`, or earlier by calling `compact`.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, max_merges: int = 64
    ) -> None:
        self.table = MergedTable(
            spark,
            name,
            root,
            _HISTORY_SCHEMA,
            "snapshot_id",
            snapshots.merge_days,
            max_merges,
        )

    def add(self, new_snapshots: DataFrame) -> None:
        valid = snapshots.filter_valid_snapshots(new_snapshots)
        self.table.add(
            valid,
            lambda unprocessed: snapshots.merge_days(
                snapshots.extract_daily_bars(unprocessed)
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol", "date", *BAR_FIELDS, "snapshot_id", "snapshots_seen"
        )

    def compact(self) -> None:
        self.table.compact()


def accumulate_history(new_snapshots: DataFrame, name: str, root: str) -> DataFrame:
    """Merge snapshots into the named `HistoryTable`, and return its contents."""
    history = HistoryTable(new_snapshots.sparkSession, name, root)
    history.add(new_snapshots)
    return history.read()


def publish_clean_bars(
    bars: DataFrame, name: str, root: str
) -> tuple[DataFrame, DataFrame]:
    """Publish one valid bar per symbol and day as the table `name`. Return the table and the quarantined bars."""
    quarantine = write_report(quality.unsound_bars(bars), root, "unsound_bars")
    return publish_table(quality.clean_bars(bars), name, root), quarantine
