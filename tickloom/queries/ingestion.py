"""Jobs that ingest provider responses into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import json_text
from tickloom.operators import responses, schema_drift
from tickloom.operators.graphs import resolve_aliases
from tickloom.plans import formatting, landing, loading, refresh
from tickloom.plans.fetching import FetchRun
from tickloom.queries.workspace import Workspace
from tickloom.schemas import BAR_SCHEMA, WAREHOUSE_BAR_SCHEMA
from tickloom.sinks.database import DatabaseTable, embedded_database
from tickloom.sinks.tables import SnapshotTable
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.provider import Provider, RecordedTransport
from tickloom.sources.tables import read_table, read_tables

BASE_URL = "https://quotes.invalid/chart/"
BENCHMARK = "^ZQX"


def multi_symbol_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh for all symbols and return the updated warehouse.

    Only responses from runs that passed the provider health check are used. Each symbol's latest valid document
    is stored, formatted as CSV and loaded, overwriting that symbol's rows. All other rows are unchanged, so an
    invalid response only delays that symbol by one day.
    """
    probes_df, responses_df, bars_df = read_tables(
        spark, data_dir, "health_probes", "chart_responses", "warehouse_bars"
    )
    workspace = Workspace(spark)
    Warehouse(spark, workspace.table("bars"), workspace.root).append(bars_df)
    return refresh.refresh_symbols(
        probes_df, responses_df, workspace.root, workspace.table("bars")
    ).warehouse


def refresh_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and report each watchlist symbol's loaded row count or failure reason.

    A failed symbol does not block the others, so failures surface through this report. The `refresh` command
    fails if any outcome is not "loaded".
    """
    watchlists_df, probes_df, responses_df = read_tables(
        spark, data_dir, "watchlists", "health_probes", "chart_responses"
    )
    workspace = Workspace(spark)
    return refresh.refresh_symbols(
        probes_df, responses_df, workspace.root, workspace.table("bars"), watchlists_df
    ).outcomes


def single_symbol_refresh(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK
) -> DataFrame:
    """Run the daily refresh for one symbol and return the seven-column table overwritten with its bars.

    The schema is intended for single-instrument dashboards, so it has no symbol column. The table is unchanged
    unless there is a valid response from a run that passed the provider health check.
    """
    probes_df, responses_df, bars_df = read_tables(
        spark, data_dir, "health_probes", "chart_responses", "warehouse_bars"
    )
    workspace = Workspace(spark)
    SnapshotTable(spark, workspace.table("bars"), workspace.root, BAR_SCHEMA).replace(
        bars_df
    )
    return refresh.refresh_one_symbol(
        symbol, probes_df, responses_df, workspace.root, workspace.table("bars")
    ).warehouse


def provider_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per run whether the provider was available within five minutes, a precondition for fetching.

    The timeout starts at the run's first probe. `ready_at` is the time of the first successful probe.
    `probes_used` counts the probes up to that point, or all probes within the timeout if none succeeded.
    """
    return responses.report_provider_availability(
        *read_tables(spark, data_dir, "fetch_runs", "health_probes")
    )


def fetch_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store one response or error per watchlist symbol, replaying recorded provider responses.

    Symbols are deduplicated across watchlists and requested exactly as entered. A symbol with no response gets
    the error "no answer" and does not block the others.
    """
    watchlists_df, responses_df = read_tables(
        spark, data_dir, "watchlists", "chart_responses"
    )
    provider = Provider(BASE_URL, transport=RecordedTransport(responses_df))
    return (
        FetchRun(spark, Workspace(spark).root)
        .fetch(watchlists_df, provider)
        .drop("action")
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response and quarantine invalid responses with their body.

    The verdict is the first match among no_body, not_json, no_result, no_symbol, bad_timestamps, no_quotes and
    bad_quote, otherwise valid. Without this check, flattening would silently drop documents with a missing array.
    """
    return landing.validate_responses(
        read_table(spark, data_dir, "chart_responses"), Workspace(spark).root
    )


def land_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's latest document to the raw store in full and read it back.

    Retaining the raw text, including unused fields, allows downstream steps to be rerun without refetching.
    Any document with a symbol can be stored; responses without one are reported.
    """
    store = Workspace(spark).store
    landing.land_responses(read_table(spark, data_dir, "chart_responses"), store)
    parsed = F.from_json("document", "meta variant, timestamp variant")
    name = json_text.string_or_null(
        F.try_variant_get(parsed["meta"], "$.name", "variant")
    )
    timestamp_count = F.array_size(
        F.try_variant_get(parsed["timestamp"], "$", "array<variant>")
    )
    return (
        store.read_texts()
        .join(store.versions(), "symbol")
        .select(
            "symbol",
            "response_id",
            name.alias("name"),
            timestamp_count.alias("timestamp_count"),
            "document",
        )
    )


def format_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bucket's raw documents to per-symbol CSV files and read the bars back.

    The symbol is taken from the document's directory name. Invalid documents are reported and produce no rows.
    """
    store = Workspace(spark).store
    landing.import_documents(read_table(spark, data_dir, "bucket_objects"), store)
    formatting.format_store(store)
    return store.read_bars()


def resume_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume formatting and report whether each symbol in the bucket was skipped, formatted or rejected.

    A symbol is skipped if its success marker is at least as recent as its document, so an interrupted run does
    not have to start over. `bar_count` is populated for formatted symbols.
    """
    store = Workspace(spark).store
    landing.import_bucket(read_table(spark, data_dir, "bucket_objects"), store)
    return formatting.format_store(store, skip_finished=True).drop("verdict")


def adopt_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an existing bucket into the daily job's store and report what is stored for each symbol.

    Documents, CSV outputs and success markers are imported without validation, so the daily job can resume
    another job's work. Output that was incomplete or older than its document is still treated as incomplete.
    """
    return landing.adopt_bucket(
        read_table(spark, data_dir, "bucket_objects"), Workspace(spark).store
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each symbol's rows from its CSV files in the bucket and return the updated warehouse.

    Loads are atomic per symbol: a malformed line in any of its files leaves its existing rows unchanged. If its
    files have no data lines, its rows are deleted. Symbols without files are unchanged.
    """
    objects_df, bars_df = read_tables(
        spark, data_dir, "bucket_objects", "warehouse_bars"
    )
    workspace = Workspace(spark)
    landing.import_outputs(objects_df, workspace.store)
    warehouse = Warehouse(spark, workspace.table("bars"), workspace.root)
    warehouse.append(bars_df)
    loading.load_symbols(workspace.store, warehouse)
    return warehouse.read()


def load_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "warehouse.bars",
) -> DataFrame:
    """Overwrite a database table from the bucket's CSV files and return its contents.

    If `url` is omitted, a new embedded database is created and seeded with the warehouse rows.
    """
    objects_df, bars_df = read_tables(
        spark, data_dir, "bucket_objects", "warehouse_bars"
    )
    workspace = Workspace(spark)
    landing.import_outputs(objects_df, workspace.store)
    target = DatabaseTable(
        spark, url or embedded_database(spark, workspace.schema), table
    )
    if url is None:
        target.append(bars_df)
    loading.load_whole(workspace.store, target)
    return target.read()


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the warehouse from each symbol's latest valid snapshot and return the result.

    Revised values overwrite existing ones, and dates and symbols absent from the latest snapshots are removed.
    Missed runs need no backfill because every snapshot contains the full trailing year.
    """
    snapshots_df, bars_df = read_tables(
        spark, data_dir, "price_snapshots", "warehouse_bars"
    )
    workspace = Workspace(spark)
    warehouse = SnapshotTable(
        spark, workspace.table("bars"), workspace.root, WAREHOUSE_BAR_SCHEMA
    )
    warehouse.replace(bars_df)
    loading.load_snapshots(snapshots_df, warehouse, workspace.root)
    return warehouse.read()


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols in each run that were delivered, failed or received no response.

    A symbol is delivered if any of its responses in the run is valid, including a retry after a failure. A run
    succeeds if every symbol on its watchlist is delivered.
    """
    return responses.report_runs(
        *read_tables(spark, data_dir, "fetch_runs", "watchlists", "chart_responses")
    )


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and type observed in provider documents, with when it was first and last seen.

    Paths look like `indicators.quote[].close[]`. A new path or type is an early sign that the provider has
    changed its schema.
    """
    return schema_drift.schema_drift(read_table(spark, data_dir, "chart_responses"))


def resolve_symbol_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested symbol to its current symbol by following the provider's renames.

    Documents are stored under the symbol they contain, so a renamed symbol's storage key differs from its
    watchlist entry. Cyclic renames have no current symbol.
    """
    return resolve_aliases(read_table(spark, data_dir, "chart_responses"))
