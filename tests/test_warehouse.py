"""Tests for concurrent warehouse writes and resharding."""

import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import at, make_df, inject_before_next_call, collect_sorted_rows
from tests.test_tables import bars, content, keys
from tickloom import scratch
from tickloom.plans.maintenance import get_or_create_monthly_warehouse
from tickloom.schemas import WAREHOUSE_BAR_SCHEMA
from tickloom.sinks.catalog import CatalogPartitions
from tickloom.sinks.tables import SnapshotTable
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources import files

SYMBOLS = [f"S{i}" for i in range(40)]
OTHER_APPLICATION_SCRIPT = """
import sys
from tests.test_tables import bars, keys
from tickloom.session import build_session
from tickloom.sinks.warehouse import Warehouse

name, root = sys.argv[1:]
spark = build_session("other", "local[1]", {"spark.sql.shuffle.partitions": "1", "spark.sql.warehouse.dir": root})
Warehouse(spark, name, root).replace_keys(keys(spark, "B"), bars(spark, ("B", 3.0)))
"""


def load(table, symbol, close):
    table.replace_keys(keys(table.spark, symbol), bars(table.spark, (symbol, close)))


def versions(spark, **fetch_second_by_symbol):
    rows = [
        (symbol, at(second), 0) for symbol, second in fetch_second_by_symbol.items()
    ]
    return make_df(spark, "symbol string, fetched_at timestamp, source_id bigint", rows)


def test_concurrent_loads_to_same_shard_from_two_applications_both_commit(
    spark, table_name, root, monkeypatch
):
    table = Warehouse(spark, table_name, root, shards=1)
    table.append(bars(spark, ("A", 1.0), ("B", 1.0), ("C", 1.0)))
    command = [sys.executable, "-c", OTHER_APPLICATION_SCRIPT, table_name, root]
    repo_root = Path(__file__).parents[1]

    inject_before_next_call(
        monkeypatch,
        table,
        "_land",
        lambda: subprocess.run(command, cwd=repo_root, timeout=300, check=True),
    )
    load(table, "A", 2.0)
    assert collect_sorted_rows(spark.table(table_name), "symbol", "close") == [
        ("A", 2.0),
        ("B", 3.0),
        ("C", 1.0),
    ]
    assert len(list(Path(root).glob("*/bars/load_*"))) == 3


def test_stale_version_is_skipped_even_if_newer_version_has_no_bars(
    spark, table_name, root, monkeypatch
):
    table, concurrent_writer = (
        Warehouse(spark, table_name, root, shards=1) for _ in range(2)
    )

    def load_newer_versions_and_split_shards():
        concurrent_writer.load_unless_outdated(
            versions(spark, A=9, B=9, C=1), bars(spark, ("A", 9.0), ("C", 1.0))
        )
        concurrent_writer.split_shards()

    inject_before_next_call(
        monkeypatch, table, "_land", load_newer_versions_and_split_shards
    )
    table.load_unless_outdated(
        versions(spark, A=5, B=5, C=5),
        bars(spark, *[(symbol, 5.0) for symbol in "ABC"]),
    )
    assert content(table) == [("A", 9.0), ("C", 5.0)] and table.shards == 2


def test_reads_are_consistent_during_resharding(spark, table_name, root, monkeypatch):
    table = Warehouse(spark, table_name, root, shards=2)
    table.append(bars(spark, (None, 0.0), *[(symbol, 1.0) for symbol in SYMBOLS * 2]))
    expected_rows = content(table)
    pre_split_df = spark.table(table_name)
    read_results = []

    def record_reads():
        read_results.extend(
            collect_sorted_rows(df.select("symbol", "close"))
            for df in (pre_split_df, spark.table(table_name))
        )

    inject_before_next_call(monkeypatch, table, "_land", record_reads)
    inject_before_next_call(monkeypatch, CatalogPartitions, "switch", record_reads)
    assert table.grow(rows_per_shard=41) == 2 and table.grow(rows_per_shard=40) == 4
    record_reads()
    assert read_results == [expected_rows] * 6 and table.partitions() == {0, 1, 2, 3}

    spark.sql(f"DROP TABLE {table_name}")
    table = Warehouse(spark, table_name, root)
    load(table, "S7", 2.0)
    assert table.shards == 4 and [row for row in content(table) if row[0] == "S7"] == [
        ("S7", 2.0)
    ]
    assert collect_sorted_rows(table.row_counts()) == collect_sorted_rows(
        table.read().groupBy("symbol").count()
    )


@pytest.mark.parametrize("whole", [False, True], ids=["per symbol", "whole table"])
def test_interrupted_load_is_superseded_after_timeout_unless_committed(
    spark, table_name, root, monkeypatch, whole
):
    table = (
        SnapshotTable(spark, table_name, root, WAREHOUSE_BAR_SCHEMA)
        if whole
        else Warehouse(spark, table_name, root)
    )
    for close, target, attr_name in [
        (1.0, table._commits, "commit"),
        (2.0, files, "touch"),
    ]:
        inject_before_next_call(monkeypatch, target, attr_name, lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            (
                table.replace(bars(spark, ("A", close)))
                if whole
                else load(table, "A", close)
            )
    uncommitted_load_dir, _ = sorted(Path(root).glob("*/bars/load_*_*"))

    assert content(table) == [("A", 2.0)] and table.superseded() == []
    monkeypatch.setattr(scratch, "_STOPPED_AFTER", timedelta(0))
    assert table.superseded() == [f"file:{uncommitted_load_dir}"]
