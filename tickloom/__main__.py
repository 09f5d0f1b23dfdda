"""Command-line interface: `python -m tickloom list | run | refresh | load | maintain`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom import queries
from tickloom.plans import landing, loading, refresh
from tickloom.schemas import BAR_COLUMNS, WAREHOUSE_COLUMNS
from tickloom.scratch import generate_unique_name
from tickloom.session import build_session
from tickloom.sinks.database import DatabaseTable
from tickloom.sinks.store import PriceStore
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.provider import HttpTransport, Provider


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in queries.available().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = queries.available()[options.job](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _open_database_table(
    spark: SparkSession, options: argparse.Namespace
) -> DatabaseTable:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    columns = BAR_COLUMNS if options.whole_table else WAREHOUSE_COLUMNS
    return DatabaseTable(spark, options.jdbc_url, options.table, properties, columns)


def _read_symbols(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    symbols_df = spark.createDataFrame(
        [(symbol,) for symbol in options.symbols], "symbol string"
    )
    return (
        symbols_df.union(spark.read.parquet(options.symbol_table).select("symbol"))
        if options.symbol_table
        else symbols_df
    )


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    symbols_df = _read_symbols(spark, options)
    transport = HttpTransport(tasks=options.tasks, attempts=options.attempts)
    provider = Provider(
        options.base_url,
        dict(options.header),
        options.interval,
        options.range,
        transport,
    )
    table = _open_database_table(spark, options) if options.jdbc_url else options.table
    run_name = options.run or generate_unique_name()
    print(f"If this run stops, go on with --run {run_name}", flush=True)
    probes_df, responses_df = refresh.fetch_when_available(
        symbols_df, provider, options.root, run_name=run_name
    )
    if options.whole_table:
        result = refresh.refresh_one_symbol(
            options.symbols[0], probes_df, responses_df, options.root, table
        )
    else:
        result = refresh.refresh_symbols(
            probes_df, responses_df, options.root, table, symbols_df
        )
    loaded_count = result.outcomes.count() - result.not_loaded.count()
    print(
        f"{loaded_count} symbols loaded into {options.table}; {result.invalid_responses.count()} invalid responses"
    )
    exit_unless_all_loaded(result)


def exit_unless_all_loaded(result: refresh.RefreshResult) -> None:
    """Print each symbol that failed to load to stderr, and exit with a non-zero status if there are any."""
    failure_count = 0
    for failure_count, row in enumerate(
        result.not_loaded.orderBy("symbol").toLocalIterator(), 1
    ):
        print(f"not loaded: {row.symbol!r} ({row.outcome})", file=sys.stderr)
    if failure_count:
        sys.exit(f"{failure_count} symbols did not load")


def _load(options: argparse.Namespace) -> None:
    spark = build_session()
    store = PriceStore(spark, options.root)
    symbols_df = (
        _read_symbols(spark, options)
        if options.symbols or options.symbol_table
        else None
    )
    symbols_to_load_df = (
        landing.import_outputs_at(options.bucket, store, symbols_df)
        if options.bucket
        else symbols_df
    )
    table = (
        _open_database_table(spark, options)
        if options.jdbc_url
        else Warehouse(spark, options.table, options.root)
    )
    audit_df = loading.load_symbols(store, table, symbols_to_load_df)
    rejected_df = audit_df.filter("rejected").select("symbol")
    print(
        f"{audit_df.filter('NOT rejected').count()} symbols loaded into {options.table}"
    )
    if failure_count := rejected_df.count():
        for line in (
            loading.report_bad_lines(store, rejected_df)
            .orderBy("file", "line_number")
            .toLocalIterator()
        ):
            print(
                f"not loaded: {line.symbol!r} ({line.file}:{line.line_number}: {line.fault})",
                file=sys.stderr,
            )
    if symbols_df is not None:
        missing_df = (
            symbols_df.dropna().distinct().join(audit_df, "symbol", "left_anti")
        )
        for failure_count, row in enumerate(
            missing_df.orderBy("symbol").toLocalIterator(), failure_count + 1
        ):
            print(f"not loaded: {row.symbol!r} (no output)", file=sys.stderr)
    if failure_count:
        sys.exit(f"{failure_count} symbols did not load")


def _maintain(options: argparse.Namespace) -> None:
    store = PriceStore(build_session(), options.root)
    store.compact(options.live_share)
    unused_folders = store.superseded()
    if options.table:
        warehouse = Warehouse(store.spark, options.table, options.root)
        warehouse.grow(options.rows_per_shard)
        unused_folders += warehouse.superseded()
    for folder in unused_folders:
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Daily price bars on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log reports and model quality"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of input tables"
    )
    run_parser.add_argument("job", choices=queries.available(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("symbols", nargs="*")
    common_parser.add_argument(
        "--symbol-table", help="a Parquet table with a column of further symbols"
    )
    common_parser.add_argument(
        "--root",
        required=True,
        help="the folder or bucket for files, reports and tables",
    )
    common_parser.add_argument("--table", default="warehouse.bars")
    common_parser.add_argument(
        "--jdbc-url", help="load the table in this database instead of Spark's catalog"
    )
    common_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with user, password and the like",
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[common_parser],
        help="fetch symbols and refresh the warehouse",
    )
    refresh_parser.add_argument(
        "--base-url", required=True, help="the address to which a symbol is appended"
    )
    refresh_parser.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    refresh_parser.add_argument("--interval", default=Provider.interval)
    refresh_parser.add_argument("--range", default=Provider.range)
    refresh_parser.add_argument(
        "--tasks",
        type=int,
        default=HttpTransport.tasks,
        help="how many tasks send requests",
    )
    refresh_parser.add_argument("--attempts", type=int, default=HttpTransport.attempts)
    refresh_parser.add_argument(
        "--whole-table",
        action="store_true",
        help="replace a seven-column table by one symbol's bars",
    )
    refresh_parser.add_argument(
        "--run",
        help="a name for this run; given again, only what it still lacks is requested",
    )
    refresh_parser.set_defaults(command=_refresh)

    load_parser = subparsers.add_parser(
        "load",
        parents=[common_parser],
        help="load the CSV files of all symbols, or of those named",
    )
    load_parser.add_argument(
        "--bucket",
        help="take the files from this bucket or store, and not those under the root",
    )
    load_parser.set_defaults(command=_load, whole_table=False)

    maintain_parser = subparsers.add_parser(
        "maintain", help="compact the store, grow the warehouse and list unused folders"
    )
    maintain_parser.add_argument("--root", required=True)
    maintain_parser.add_argument(
        "--live-share",
        type=float,
        default=0.5,
        help="compact writes with less than this in use",
    )
    maintain_parser.add_argument(
        "--table", help="the warehouse, if it is a catalog table with symbols"
    )
    maintain_parser.add_argument(
        "--rows-per-shard",
        type=int,
        default=20_000_000,
        help="split shards larger than this",
    )
    maintain_parser.set_defaults(command=_maintain)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "whole_table", False) and (
        len(options.symbols) != 1 or options.symbol_table
    ):
        parser.error("--whole-table takes exactly one symbol")
    if options.verbose:
        logging.basicConfig()
        logging.getLogger("tickloom").setLevel(logging.INFO)
    options.command(options)


if __name__ == "__main__":
    main()
