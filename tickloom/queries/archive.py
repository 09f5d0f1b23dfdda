"""Jobs that process the archive of parsed price documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import snapshots
from tickloom.plans import landing, maintenance
from tickloom.queries.workspace import Workspace
from tickloom.sinks.exports import export_snapshots, read_export
from tickloom.sources.tables import read_table, read_tables


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid snapshots into one row per bar, with its quote index and array position.

    No cleaning is applied and short arrays are padded with nulls, so anomalous bars can be traced to their source.
    """
    return snapshots.flatten_snapshots(read_table(spark, data_dir, "price_snapshots"))


def serialize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all snapshots as JSON Lines, then read back and parse the export.

    The round trip preserves nulls, empty arrays and non-ASCII text, so the export can replace the archive.
    """
    export_dir = f"{Workspace(spark).root}/snapshots"
    export_snapshots(read_table(spark, data_dir, "price_snapshots"), export_dir)
    parsed = F.col("parsed")
    return read_export(spark, export_dir).select(
        "snapshot_id",
        parsed["meta"]["symbol"].alias("symbol"),
        parsed["meta"]["name"].alias("name"),
        F.array_size(parsed["timestamp"]).alias("timestamp_count"),
        F.array_size(parsed["indicators"]["quote"]).alias("quote_count"),
        "document",
    )


def pack_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's warehouse rows into parallel arrays and store them as its raw document.

    Use this to rebuild a lost raw store or to serve chart data. Duplicates and nulls are preserved in position,
    so flattening the arrays reproduces the original rows exactly.
    """
    return landing.restore_documents(
        read_table(spark, data_dir, "warehouse_bars"), Workspace(spark).store
    )


def ragged_array_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose parallel arrays are missing or differ in length.

    Flattening would drop these quotes or pad them with nulls; `padded_cells` is the number of nulls required.
    """
    return snapshots.find_ragged_quotes(read_table(spark, data_dir, "price_snapshots"))


def accumulate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily history table that retains dates older than the provider's trailing one-year window.

    Each date comes from the most recently fetched valid snapshot that contains it. `snapshots_seen` counts the
    valid snapshots containing that date.
    """
    workspace = Workspace(spark)
    return maintenance.accumulate_history(
        read_table(spark, data_dir, "price_snapshots"),
        workspace.table("history"),
        workspace.root,
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that each snapshot added, dropped or revised.

    The first quote of each valid snapshot is compared by timestamp with that of the symbol's previous snapshot.
    This reduces daily full-year snapshots to a compact change log.
    """
    return snapshots.diff_snapshots(read_table(spark, data_dir, "price_snapshots"))


def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots in which the provider restated a symbol's full history, e.g. after a stock split.

    `factor` is the median ratio of old to new close over at least 20 shared bars, and is reported when it
    differs from 1 by more than 5 percent. Bars stored before a restatement are not comparable with later ones.
    """
    return snapshots.detect_restatements(
        snapshots.filter_valid_snapshots(read_table(spark, data_dir, "price_snapshots"))
    )


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous series per symbol, adjusting older bars for all subsequent restatements.

    Bars that aged out of the trailing one-year window retain their last reported scale. Their prices are
    divided by `adjustment` and their volume is multiplied by it.
    """
    return snapshots.build_split_adjusted_history(
        read_table(spark, data_dir, "price_snapshots")
    )


def redundant_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that duplicate the symbol's previous snapshot.

    These do not need to be formatted, loaded or stored. Only the arrays are compared, and each duplicate
    references the first snapshot in its sequence of consecutive identical snapshots.
    """
    return snapshots.find_redundant_snapshots(
        read_table(spark, data_dir, "price_snapshots")
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's warehouse rows with its latest snapshot to show what a refresh would change.

    Bars are matched one-to-one on all six fields, so an extra duplicate row counts as a difference.
    """
    return snapshots.reconcile(
        *read_tables(spark, data_dir, "price_snapshots", "warehouse_bars")
    )
