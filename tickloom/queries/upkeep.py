"""Store and warehouse maintenance: restarts, concurrent loads, resharding and storage reclamation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import month_start, to_utc_date, week_start
from tickloom.operators import inventory, snapshots
from tickloom.plans import landing, loading, rebuilding
from tickloom.plans.fetching import FetchRun
from tickloom.queries.ingestion import BASE_URL
from tickloom.queries.workspace import Workspace
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.provider import Provider, RecordedTransport
from tickloom.sources.tables import read_table, read_tables

STOPPED_AT = datetime(2025, 3, 27, tzinfo=timezone.utc)


def resume_fetching(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Resume an interrupted fetch run and return the action and final response for each watchlist symbol.

    Recorded responses simulate the provider, and the first attempt sees only those before `stopped_at`. Its usable
    responses are "kept" and not requested again. The rest are retried and end as "fetched", "failed" or "unanswered".
    """
    watchlists_df, recorded_df = read_tables(
        spark, data_dir, "watchlists", "chart_responses"
    )
    root = Workspace(spark).root
    for available_df in (
        recorded_df.filter(F.col("fetched_at") < stopped_at),
        recorded_df,
    ):
        provider = Provider(BASE_URL, transport=RecordedTransport(available_df))
        report_df = FetchRun(spark, root, f"{stopped_at:%Y-%m-%d}").fetch(
            watchlists_df, provider
        )
    return report_df.select(
        F.col("requested_symbol").alias("symbol"),
        "action",
        "status",
        "body",
        "fetched_at",
    )


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots concurrently, with one writer per month, and return the updated warehouse.

    Each symbol gets the bars of its latest valid snapshot regardless of commit order, so a backfill can run
    alongside the daily job. `snapshot_id` records each bar's lineage and is null for rows that no load replaced.
    """
    snapshots_df, bars_df = read_tables(
        spark, data_dir, "price_snapshots", "warehouse_bars"
    )
    workspace = Workspace(spark)
    warehouse = Warehouse(
        spark, workspace.table("bars"), workspace.root, columns=loading.TRACED_BAR
    )
    warehouse.append(bars_df.withColumn("snapshot_id", F.lit(None)))
    monthly_batches = snapshots.split_by_period(
        snapshots_df, month_start(to_utc_date("fetched_at"))
    )
    loading.load_side_by_side(monthly_batches, warehouse.name, workspace.root)
    return warehouse.read()


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshots in weekly batches, delete superseded files and report the remaining storage per symbol.

    `kept_documents` and `kept_lines` cover all remaining files, referenced or not, so a document count other than
    one indicates a storage leak. `freed_lines` counts the data lines from the symbol's earlier `writes`.
    """
    store = Workspace(spark).store
    weekly_batches = snapshots.split_by_period(
        read_table(spark, data_dir, "price_snapshots"),
        week_start(to_utc_date("fetched_at")),
    )
    write_history = rebuilding.replay_snapshots(weekly_batches, store)
    store.reclaim()
    return rebuilding.build_storage_report(write_history, store)


def csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and invalid data lines per symbol with CSV output, and whether a load would reject the symbol.

    This is a dry run of the load's validation scan. `first_bad_line` is the lowest invalid line number across the
    symbol's files.
    """
    store = Workspace(spark).store
    landing.import_outputs(read_table(spark, data_dir, "bucket_objects"), store)
    _, audit_df = loading.audited_bars(store)
    return audit_df


def unloadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV line in the store that blocks its symbol from loading, with its line number and first error.

    Files are split across tasks and lines are numbered across splits, so errors can be located in files of any
    size. The stored report also includes each file's path.
    """
    store = Workspace(spark).store
    landing.import_outputs(read_table(spark, data_dir, "bucket_objects"), store)
    return loading.report_bad_lines(store).drop("file")


def locate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and size of each watchlist symbol's CSV files in the store.

    Only the directories of watchlist symbols are listed, and no files are opened.
    """
    watchlists_df, objects_df = read_tables(
        spark, data_dir, "watchlists", "bucket_objects"
    )
    workspace = Workspace(spark)
    landing.import_outputs(objects_df, workspace.store)
    return inventory.compute_output_sizes(
        landing.locate_files(spark, workspace.root, watchlists_df)
    )


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    workspace = Workspace(spark)
    warehouse = Warehouse(spark, workspace.table("bars"), workspace.root)
    warehouse.append(read_table(spark, data_dir, "warehouse_bars"))
    return warehouse


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshots and return the per-symbol row counts maintained at load time.

    The lookup reads one row per symbol instead of scanning the bars. Rows with a null symbol are counted together.
    """
    warehouse = _build_warehouse(spark, data_dir)
    loading.load_newer_snapshots(
        read_table(spark, data_dir, "price_snapshots"), warehouse
    )
    return warehouse.row_counts()


def split_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the warehouse's shard count and return its rows, which are unchanged.

    Loading a symbol rewrites its entire shard, so a growing table needs more shards.
    """
    warehouse = _build_warehouse(spark, data_dir)
    warehouse.split_shards()
    return warehouse.read()
