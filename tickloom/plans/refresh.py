"""The daily job: check provider health, store its documents, format them as CSV and load the warehouse."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.grouping import max_row_per_key
from tickloom.operators.inventory import require_outputs
from tickloom.operators.responses import (
    NEWEST,
    PROVIDER_TIMEOUT_SECONDS,
    classify_probes,
    get_ready_runs,
    is_valid,
    parse_and_validate_responses,
    deduplicate_usable_responses,
)
from tickloom.plans import landing, loading
from tickloom.plans.fetching import FetchRun
from tickloom.plans.formatting import format_documents
from tickloom.schemas import BAR_SCHEMA
from tickloom.scratch import checkpoint, materialize
from tickloom.sinks.database import DatabaseTable
from tickloom.sinks.reports import write_report
from tickloom.sinks.store import PriceStore
from tickloom.sinks.tables import SnapshotTable
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.provider import Provider

PROBE_INTERVAL_SECONDS = 30
SYMBOLS_PER_WAVE = 5_000
LOADED = "loaded"


class ProviderDownError(RuntimeError):
    """Raised when the provider does not become available before the timeout."""


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed warehouse and the stored reports of loaded and rejected data.

    `outcomes` has one row per watched symbol. Its `outcome` is the first match among "unanswered",
    "gate_closed" (no response came from a run that passed the health check), "invalid" (no such response is valid),
    "bad_output" (its CSV is missing or corrupt) and "loaded". Loaded rows include the `stored_symbol` returned by
    the provider, and that symbol's `warehouse_rows`.
    """

    warehouse: DataFrame
    invalid_responses: DataFrame
    missing_outputs: DataFrame
    outcomes: DataFrame

    @property
    def not_loaded(self) -> DataFrame:
        """Return (symbol, outcome) for every watched symbol that was not loaded into the warehouse."""
        return self.outcomes.filter(F.col("outcome") != LOADED).select(
            "symbol", "outcome"
        )


def _split_responses_by_validity(
    probes: DataFrame, responses: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """For ready runs, return the latest valid response per request and symbol, and a report of invalid responses."""
    # Materialize the run IDs first so Spark knows their size before deciding whether to shuffle the response bodies.
    eligible = responses.join(
        materialize(get_ready_runs(probes)), "run_id", "left_semi"
    )
    validated = parse_and_validate_responses(eligible).drop("timestamp", "indicators")
    deduplicated = checkpoint(
        deduplicate_usable_responses(validated, is_valid(), "requested_symbol")
    )
    invalid = deduplicated.filter(~F.col("usable")).select(
        *responses.columns, "verdict"
    )
    return deduplicated.filter("usable"), write_report(
        invalid, root, "invalid_responses"
    )


def _store_and_format(
    responses: DataFrame, store: PriceStore
) -> tuple[DataFrame, DataFrame]:
    """Store the response documents, format the stored copies as CSV and read the output back with `verified_bars`."""
    formatted = format_documents(store, landing.store_responses(responses, store))
    versions = responses.select(
        "symbol", "bar_count", "fetched_at", F.col("response_id").alias("source_id")
    )
    expected = versions.join(formatted.select("symbol", "write"), "symbol", "left")
    return loading.verified_bars(store, materialize(expected))


def _begin_load(
    warehouse: Warehouse | DatabaseTable,
) -> Callable[[DataFrame, DataFrame], None]:
    """Return the function that loads versions and their bars for a run starting now."""
    if isinstance(warehouse, DatabaseTable):
        return warehouse.replace_keys
    return partial(warehouse.load_unless_outdated, since=warehouse.catch_up())


def _build_symbol_outcomes(
    watched: DataFrame,
    responses: DataFrame,
    valid: DataFrame,
    invalid: DataFrame,
    row_counts: DataFrame,
) -> DataFrame:
    """Determine each watched symbol's outcome. `row_counts` holds the `warehouse_rows` of each loaded symbol."""
    requested_symbol = F.col("requested_symbol").alias("symbol")
    response_struct = F.struct(*NEWEST, F.col("symbol").alias("stored_symbol"))
    stage_records = (
        watched.select("symbol", F.lit(True).alias("watched"))
        .unionByName(
            responses.select(requested_symbol, F.lit("gate_closed").alias("reached")),
            allowMissingColumns=True,
        )
        .unionByName(
            invalid.select(requested_symbol, F.lit("invalid").alias("rejected")),
            allowMissingColumns=True,
        )
        .unionByName(
            valid.select(requested_symbol, response_struct.alias("answer")),
            allowMissingColumns=True,
        )
    )
    statuses = (
        stage_records.dropna(subset=["symbol"])
        .groupBy("symbol")
        .agg(
            F.max("watched").alias("watched"),
            F.coalesce(F.max("rejected"), F.max("reached"), F.lit("unanswered")).alias(
                "failure"
            ),
            F.max("answer")["stored_symbol"].alias("stored_symbol"),
        )
    )
    is_loaded = F.col("warehouse_rows").isNotNull()
    outcome = (
        F.when(is_loaded, LOADED)
        .when(F.col("stored_symbol").isNotNull(), "bad_output")
        .otherwise(F.col("failure"))
    )
    joined = statuses.filter("watched").join(
        row_counts.withColumnRenamed("symbol", "stored_symbol"), "stored_symbol", "left"
    )
    stored_symbol = F.when(is_loaded, F.col("stored_symbol")).alias("stored_symbol")
    return joined.select(
        "symbol", outcome.alias("outcome"), stored_symbol, "warehouse_rows"
    )


def refresh_symbols(
    probes: DataFrame,
    responses: DataFrame,
    root: str,
    table: str | DatabaseTable,
    watched: DataFrame | None = None,
) -> RefreshResult:
    """Refresh every symbol with a valid response, both in the store under `root` and in `table`.

    `table` is a catalog table name or a database table. Responses are used only if their run passed the provider
    health check. A symbol keeps its existing rows if all its responses are invalid or its load fails. Outcomes
    are reported for the symbols in `watched`, which defaults to all requested symbols.

    A catalog table tracks when each symbol's response was fetched, so a later backfill of older snapshots won't
    overwrite these bars. Likewise, this run won't overwrite newer bars that another run has loaded since it started.
    """
    store = PriceStore(responses.sparkSession, root)
    warehouse = Warehouse(store.spark, table, root) if isinstance(table, str) else table
    load = _begin_load(warehouse)
    valid, invalid = _split_responses_by_validity(probes, responses, root)
    bars, audit = _store_and_format(
        checkpoint(max_row_per_key(valid, ["symbol"], NEWEST)), store
    )
    accepted = audit.filter(~F.col("rejected"))
    load(accepted, bars)

    loaded_symbols = accepted.select("symbol")
    warehouse_counts = warehouse.row_counts(loaded_symbols).withColumnRenamed(
        "rows", "warehouse_rows"
    )
    row_counts = loaded_symbols.join(warehouse_counts, "symbol", "left").fillna(
        0, ["warehouse_rows"]
    )
    watched = (
        responses.select(F.col("requested_symbol").alias("symbol"))
        if watched is None
        else watched
    )
    outcomes = write_report(
        _build_symbol_outcomes(watched, responses, valid, invalid, row_counts),
        root,
        "outcomes",
    )
    return RefreshResult(
        warehouse.read(),
        invalid,
        audit.filter("rejected").select("symbol", "bar_count"),
        outcomes,
    )


def refresh_one_symbol(
    symbol: str,
    probes: DataFrame,
    responses: DataFrame,
    root: str,
    table: str | DatabaseTable,
) -> RefreshResult:
    """Overwrite `table`, which has no symbol column, with the bars from the latest valid response for `symbol`.

    The table is left unchanged if there is no valid response. Raises if the CSV output is missing or can't be loaded.
    """
    store = PriceStore(responses.sparkSession, root)
    warehouse = (
        SnapshotTable(store.spark, table, root, BAR_SCHEMA)
        if isinstance(table, str)
        else table
    )
    responses = responses.filter(F.col("requested_symbol") == symbol)
    valid, invalid = _split_responses_by_validity(probes, responses, root)
    latest_response = checkpoint(
        valid.orderBy(*[F.desc(column) for column in NEWEST]).limit(1)
    )
    missing = latest_response.select("symbol", "bar_count")
    if not latest_response.isEmpty():
        bars, audit = _store_and_format(latest_response, store)
        missing = audit.filter("rejected").select("symbol", "bar_count")
        require_outputs(missing)
        warehouse.replace(bars)
    watched = store.spark.range(1).select(F.lit(symbol).alias("symbol"))
    row_counts = latest_response.select(
        "symbol", F.col("bar_count").alias("warehouse_rows")
    )
    return RefreshResult(
        warehouse.read(),
        invalid,
        missing,
        _build_symbol_outcomes(watched, responses, valid, invalid, row_counts),
    )


def fetch_when_available(
    symbols: DataFrame,
    provider: Provider,
    root: str,
    patience_seconds: int = PROVIDER_TIMEOUT_SECONDS,
    probe_interval_seconds: float = PROBE_INTERVAL_SECONDS,
    run_name: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Poll until the provider is available, then fetch `symbols`. Return the probe and responses for a refresh.

    Pass the `run_name` of an interrupted run to request only the symbols without a usable stored response.
    """
    run = FetchRun(symbols.sparkSession, root, run_name)
    run_id = F.lit(time.time_ns() // 1_000).cast("bigint")
    health_check = symbols.sparkSession.range(1).select(
        F.lit("").alias("requested_symbol"), F.lit(provider.base_url).alias("url")
    )
    deadline = time.monotonic() + patience_seconds
    while True:
        health_response = checkpoint(provider.send(health_check))
        probe = health_response.select(
            run_id.alias("probe_id"),
            run_id.alias("run_id"),
            F.col("fetched_at").alias("probed_at"),
            "status",
            "body",
        )
        if classify_probes(probe).first()["up"]:
            break
        if time.monotonic() + probe_interval_seconds > deadline:
            raise ProviderDownError(
                f"{provider.base_url} was not available within {patience_seconds} seconds"
            )
        time.sleep(probe_interval_seconds)
    responses = run.fetch(symbols, provider, SYMBOLS_PER_WAVE).drop("url", "action")
    response_id = F.xxhash64(run_id, "requested_symbol")
    return probe, responses.select(
        response_id.alias("response_id"), run_id.alias("run_id"), *responses.columns
    )
