"""Individual steps of the daily job, runnable in isolation to inspect or rerun a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import documents, object_keys
from tickloom.functions.dates import local_date, utc_date
from tickloom.operators import flatten, inventory, responses, snapshots
from tickloom.plans import landing, loading
from tickloom.queries.ingestion import BASE_URL
from tickloom.queries.workspace import Workspace
from tickloom.schemas import BAR_FIELDS, WAREHOUSE_BAR_SCHEMA
from tickloom.scratch import checkpoint
from tickloom.sinks.database import DatabaseTable, embedded_database
from tickloom.sinks.tables import SnapshotTable
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.provider import Provider
from tickloom.sources.tables import read_table, read_tables


def health_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the provider was up for each health probe."""
    return responses.classify_probes(
        read_table(spark, data_dir, "health_probes")
    ).distinct()


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each watchlist symbol."""
    return Provider(BASE_URL).chart_requests(read_table(spark, data_dir, "watchlists"))


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first result as single-line JSON from each response that has a symbol."""
    responses_df = responses.with_response_symbol(
        read_table(spark, data_dir, "chart_responses")
    ).dropna(subset=["symbol"])
    return responses_df.select(
        "response_id", documents.response_text(F.col("body")).alias("document")
    ).distinct()


def extract_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symbol the provider returned in each response, or null if there is none."""
    responses_df = responses.with_response_symbol(
        read_table(spark, data_dir, "chart_responses")
    )
    return responses_df.select("response_id", "requested_symbol", "symbol").distinct()


def serialize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived snapshot as single-line JSON."""
    return snapshots.serialize_snapshots(read_table(spark, data_dir, "price_snapshots"))


def raw_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a raw store from each symbol's latest archived snapshot and read the documents back."""
    store = Workspace(spark).store
    landing.store_snapshots(read_table(spark, data_dir, "price_snapshots"), store)
    return store.read_texts()


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bucket's well-formed JSON documents and return each one's validation result and bar count."""
    store = Workspace(spark).store
    landing.import_documents(read_table(spark, data_dir, "bucket_objects"), store)
    return store.read_documents().select("symbol", "verdict", "bar_count")


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.explode_quotes(
        snapshots.filter_valid_snapshots(
            read_table(spark, data_dir, "price_snapshots")
        ),
        ["snapshot_id"],
    )


def explode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid snapshots into one row per quote, each with the full timestamp array."""
    return _read_quotes(spark, data_dir)


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each exploded quote struct into its five array columns."""
    return flatten.expand_quotes(_read_quotes(spark, data_dir))


def zip_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each quote's six arrays by position into one array of bars."""
    return flatten.zip_arrays(expand_struct(spark, data_dir))


def explode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each quote into one row per array position."""
    return flatten.explode_arrays(expand_struct(spark, data_dir))


def project_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six bar fields in the column order used for writing and loading."""
    return explode_bars(spark, data_dir).select(*BAR_FIELDS)


def epoch_to_date(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Convert each warehouse row's epoch seconds to a date in UTC and in `time_zone`."""
    bars_df = read_table(spark, data_dir, "warehouse_bars")
    return bars_df.select(
        "symbol",
        "timestamp",
        utc_date("timestamp").alias("utc_date"),
        local_date("timestamp", time_zone).alias("zone_date"),
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's latest archived snapshot as CSV and read the bars back."""
    latest_df = snapshots.newest_snapshots(
        read_table(spark, data_dir, "price_snapshots")
    )
    store = Workspace(spark).store
    store.put_bars(
        checkpoint(
            latest_df.withColumn(
                "bar_count",
                documents.bar_count(F.col("timestamp"), F.col("indicators.quote")),
            )
        )
    )
    return store.read_bars()


def storage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bucket paths for each watchlist symbol's raw document and CSV output."""
    return inventory.build_storage_paths(read_table(spark, data_dir, "watchlists"))


def symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the symbol from each object key in the bucket, or null if there is none."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return objects_df.select(
        "object_key", object_keys.owner(F.col("object_key")).alias("symbol")
    )


def filter_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the bucket's objects to CSV output files."""
    return inventory.filter_csv_outputs(
        read_table(spark, data_dir, "bucket_objects")
    ).select("symbol", "object_key", "modified_at")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bars from the bucket's CSV files, excluding symbols with any invalid line."""
    store = Workspace(spark).store
    landing.import_outputs(read_table(spark, data_dir, "bucket_objects"), store)
    bars_df, _ = loading.audited_bars(store)
    return bars_df


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse schema and table if missing, append the bars, then reopen and read the table."""
    workspace = Workspace(spark)
    Warehouse(spark, workspace.table("bars"), workspace.root).append(
        read_table(spark, data_dir, "warehouse_bars")
    )
    return Warehouse(spark, workspace.table("bars"), workspace.root).read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically overwrite the warehouse from the bucket's CSV files and return its rows."""
    objects_df, bars_df = read_tables(
        spark, data_dir, "bucket_objects", "warehouse_bars"
    )
    workspace = Workspace(spark)
    warehouse = SnapshotTable(
        spark, workspace.table("bars"), workspace.root, WAREHOUSE_BAR_SCHEMA
    )
    warehouse.replace(bars_df)
    landing.import_outputs(objects_df, workspace.store)
    loading.load_whole(workspace.store, warehouse)
    return warehouse.read()


def jdbc_load(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "warehouse.bars",
) -> DataFrame:
    """Bulk-load the warehouse rows into a database (embedded by default) and read them back."""
    bars_df = read_table(spark, data_dir, "warehouse_bars")
    target_table = DatabaseTable(
        spark, url or embedded_database(spark, Workspace(spark).schema), table
    )
    target_table.replace(bars_df)
    return target_table.read()
