"""Tests that the file store avoids unnecessary reads, listings and retained files. Corrupt files are synthetic."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_df,
    inject_before_next_call,
    physical_plan,
    collect_sorted_rows,
)
from tests.test_refresh import EDGE_CASE_SYMBOLS, answer, files, make_symbols_df, run
from tickloom.functions.csv_text import HEADER
from tickloom.operators import inventory
from tickloom.plans import formatting, landing, refresh
from tickloom.session import temporary_settings
from tickloom.sinks.journal import CSV
from tickloom.sinks.store import PriceStore
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources import bucket as listing
from tickloom.sources import csv_files
from tickloom.sources import files as file_system
from tickloom.sources.tables import read_table

CSV_LINE = "1,2.5,,,,7,2024-01-02"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "30000",
    "spark.sql.files.openCostInBytes": "100",
}


def land_symbols(store, close, symbols):
    landing.land_responses(
        run(store.spark, *[answer(symbol, [close]) for symbol in symbols])[1], store
    )


def read_closes(store):
    return dict(
        store.read_documents()
        .select("symbol", F.col("indicators.quote")[0]["close"][0])
        .collect()
    )


def bucket(folder, contents):
    for key, content in contents.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content.encode())
    return str(folder)


def test_files_without_trailing_newline_are_read_only_once(
    spark, tmp_path, root, monkeypatch
):
    lines = [HEADER, *[CSV_LINE] * 4_000]
    contents = {
        "LF": "\n".join(lines),
        "CRLF": "\r\n".join(lines),
        "CUT": "\n".join([*lines, "1,2."]),
        "BARE": HEADER,
    }
    source = bucket(
        tmp_path / "bucket",
        {f"{s}/formatted_prices/a.csv": text for s, text in contents.items()},
    )
    store = PriceStore(spark, root)
    landing.import_outputs_at(source, store)

    monkeypatch.delattr(csv_files, "_as_plain_lines")
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        scan = csv_files.CsvScan(store.file_set(CSV, store.live(CSV)))
    assert collect_sorted_rows(scan.audit(), "symbol", "lines") == [
        ("BARE", 0),
        ("CRLF", 4_000),
        ("CUT", 4_001),
        ("LF", 4_000),
    ]
    assert collect_sorted_rows(scan.bad_lines().drop("file")) == [
        ("CUT", 4_002, "field_count")
    ]


def test_read_opens_one_file_per_symbol_after_multiple_writes(spark, root):
    store = PriceStore(spark, root)
    symbols = [f"S{i}" for i in range(60)]
    store.journal.max_parts = 2
    for day in range(4):
        land_symbols(store, float(day), symbols[day:])

    assert (
        len(files(store.read_documents())) == 60
        and len(files(store.read_texts(make_symbols_df(spark, *symbols[:40])))) == 40
    )
    assert read_closes(store) == {symbol: min(i, 3) for i, symbol in enumerate(symbols)}
    assert len(store.journal.parts()) <= 2 and "Exchange" not in physical_plan(
        store.read_documents()
    )


def test_compaction_supersedes_writes_retained_by_delisted_symbols(
    spark, root, monkeypatch
):
    store = PriceStore(spark, root)
    active_symbols = [f"S{i}" for i in range(14)]
    land_symbols(store, 1.0, [*EDGE_CASE_SYMBOLS, "LATE", *active_symbols])
    formatting.format_store(store)
    initial_write_dirs = {str(path) for path in Path(root).glob("*/write=*")}
    land_symbols(store, 2.0, active_symbols)
    formatting.format_store(store, skip_finished=True)
    expected_bars = collect_sorted_rows(store.read_bars())
    assert store.superseded() == []

    # A document written while compaction is copying its older version must still take precedence.
    inject_before_next_call(
        monkeypatch,
        store,
        "_new_write",
        lambda: land_symbols(PriceStore(spark, root), 3.0, ["LATE"]),
    )
    store.compact()
    assert {
        folder for folder in store.superseded() if "write=" in folder
    } == initial_write_dirs
    assert read_closes(store) == {
        **dict.fromkeys(EDGE_CASE_SYMBOLS, 1.0),
        **dict.fromkeys(active_symbols, 2.0),
        "LATE": 3.0,
    }
    assert (
        collect_sorted_rows(store.read_bars()) == expected_bars
        and len(store.journal.parts()) == 1
    )
    assert collect_sorted_rows(store.versions().filter("NOT finished"), "symbol") == [
        ("LATE",)
    ]


def test_reclaim_recovers_from_crash_and_deletes_only_current_run_files(
    spark, root, monkeypatch
):
    store = PriceStore(spark, root)
    land_symbols(store, 1.0, "ABC")
    previous_run_dirs = {str(path) for path in Path(root).glob("*/*=*")}
    monkeypatch.setattr(file_system, "_own_folders", set())
    land_symbols(store, 2.0, "AB")
    land_symbols(store, 3.0, "A")

    inject_before_next_call(monkeypatch, store.journal, "add", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.reclaim()
    assert read_closes(store) == {"A": 3.0, "B": 2.0, "C": 1.0}
    assert set(store.reclaim()) == previous_run_dirs
    remaining_paths = sorted(Path(root).rglob("*"))
    assert (
        set(store.reclaim()) == previous_run_dirs
        and sorted(Path(root).rglob("*")) == remaining_paths
    )
    assert read_closes(store) == {"A": 3.0, "B": 2.0, "C": 1.0}
    assert collect_sorted_rows(store.all_files(), "symbol", "in_use") == [
        (s, in_use) for s in "ABC" for in_use in (False, True)
    ]


def test_manifest_opens_no_files_and_lists_only_requested_symbol_folders(
    spark, tmp_path, root, monkeypatch
):
    symbol_files = {
        "A/prices.json": "é",
        "A/formatted_prices/deep/a.csv": "h\n",
        "A/formatted_prices/_SUCCESS": "",
    }
    unrelated_files = dict.fromkeys(
        ["A/B/prices.json", "AB/formatted_prices/a.csv", "../prices.json", "FILE"], ""
    )
    source = bucket(tmp_path / "bucket", symbol_files | unrelated_files)
    log_path = tmp_path / "looked_at"
    original_look_at = listing._look_at
    landing.import_bucket(
        landing.locate_files(spark, source), PriceStore(spark, root), source
    )

    def record_listed_path(arrow_file_system, path):
        with open(log_path, "a") as log_file:
            log_file.write(f"{path}\n")
        return original_look_at(arrow_file_system, path)

    def check_manifest_and_get_listed_paths(location, *symbols):
        log_path.write_text("")
        manifest_df = inventory.manifest(
            landing.locate_files(spark, location, make_symbols_df(spark, *symbols))
        )
        assert collect_sorted_rows(manifest_df, "kind", "size_bytes") == [
            ("csv", 2),
            ("marker", 0),
            ("raw", 2),
        ]
        assert "Python" not in physical_plan(manifest_df)
        return sorted(
            re.sub("write=[^/]*/", "", path.removeprefix(location))
            for path in log_path.read_text().split()
        )

    monkeypatch.setattr(listing, "_look_at", record_listed_path)
    assert check_manifest_and_get_listed_paths(source, "A", "A") == [
        "/A/formatted_prices/",
        "/A/formatted_prices/deep/",
        "/A/prices.json",
    ]
    assert check_manifest_and_get_listed_paths(root, "A", "NEVER") == [
        "/formatted/folder=A/",
        "/raw/folder=A/",
    ]
    assert "/../prices.json" not in check_manifest_and_get_listed_paths(
        source, "A", "FILE", "..", "A/.", "", None, "nul\0", "L" * 300
    )


def test_single_symbol_refresh_does_not_read_other_shards(spark, table_name, root):
    table = Warehouse(spark, table_name, root, shards=4)
    table.append(
        make_df(spark, "warehouse_bars", [{"symbol": f"S{i}"} for i in range(40)])
    )
    (shard,) = table.partitions_of(make_symbols_df(spark, "S1"))
    other_shard_files = [
        path
        for path in Path(root).rglob("*.parquet")
        if re.search(f"/shard=(?!{shard})", str(path))
    ]
    for path in other_shard_files:
        path.write_text("unreadable")

    result = refresh.refresh_symbols(
        *run(spark, answer("S1", [1.0, 2.0])), root, table_name
    )
    assert len(other_shard_files) >= 6 and collect_sorted_rows(result.outcomes) == [
        ("S1", "loaded", "S1", 2)
    ]
