"""MergedTable counts each input exactly once across failures, concurrent writers and compaction."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    inject_before_next_call,
    physical_plan,
    collect_sorted_rows,
)
from tickloom.sinks.merges import MergedTable


def totals(rows):
    return rows.groupBy("symbol").agg(F.sum("volume").alias("volume"))


def open_table(spark, name, root, **options):
    return MergedTable(
        spark, name, root, "symbol string, volume bigint", "trade_id", totals, **options
    )


def add(table, *trade_ids):
    """Add trades with volume 10**trade_id, so each digit of the total shows how many times a trade was counted."""
    trades = [(trade_id, "A", 10**trade_id) for trade_id in trade_ids]
    table.add(
        make_df(table.spark, "trade_id bigint, symbol string, volume bigint", trades),
        totals,
    )


def test_counts_inputs_once_with_concurrent_writers_and_failed_write(
    spark, table_name, root, monkeypatch
):
    table, other_writer = (open_table(spark, table_name, root) for _ in range(2))
    assert collect_sorted_rows(table.read()) == []
    inject_before_next_call(
        monkeypatch, table, "_land", lambda: add(other_writer, 1, 2)
    )
    add(table, 0, 1)
    assert collect_sorted_rows(other_writer.read()) == [("A", 111)]

    inject_before_next_call(monkeypatch, table, "_land", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        add(table, 3)
    inject_before_next_call(
        monkeypatch, table, "_land", lambda: add(other_writer, 2, 3)
    )
    table.compact()
    assert collect_sorted_rows(spark.table(table_name), "volume") == [
        (1_111,)
    ] and "Exchange" not in physical_plan(table.read())


def test_detects_concurrent_write_when_merge_count_is_unchanged(
    spark, table_name, root, monkeypatch
):
    table = open_table(spark, table_name, root)
    other_writer = open_table(spark, table_name, root, max_merges=2)
    add(table, 0)
    add(table, 1)
    inject_before_next_call(monkeypatch, table, "_land", lambda: add(other_writer, 2))
    add(table, 2, 3)
    assert collect_sorted_rows(table.read()) == [("A", 1_111)]


def test_partition_count_is_bounded_and_unused_files_are_superseded(
    spark, table_name, root
):
    table = open_table(spark, table_name, root, max_merges=3)
    for max_trade_id in range(6):
        add(table, *range(max_trade_id + 1))
    assert table.partitions() == {0, 1, 2}

    spark.sql(f"DROP TABLE {table_name}")
    table = open_table(spark, table_name, root)
    assert collect_sorted_rows(table.read()) == [("A", 111_111)]
    superseded_dirs = {
        Path(dir_uri.removeprefix("file:")) for dir_uri in table.superseded()
    }
    remaining_file_names = {
        path.name
        for path in Path(root).rglob("*.parquet")
        if path.parent not in superseded_dirs
    }
    active_files = [
        *table.read().inputFiles(),
        *table._ledger(table.catch_up()).inputFiles(),
    ]
    assert remaining_file_names == {Path(file).name for file in active_files}
