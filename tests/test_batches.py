"""Compaction of streaming micro-batches into fewer partitions is transparent to readers and survives restarts."""

import json
from pathlib import Path

import pytest

from tests.support import (
    at,
    document,
    make_chart_response,
    make_df,
    inject_before_next_call,
    collect_sorted_rows,
)
from tickloom.sinks.batches import BatchTable
from tickloom.sinks.catalog import CatalogPartitions
from tickloom.streaming.responses import LiveWarehouse


def open_batch_table(spark, name, root, fan_in=2):
    return BatchTable(spark, name, root, "id bigint", fan_in)


def put(table, *batch_ids):
    for batch_id in batch_ids:
        table.put(table.spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    return table


def ids(df):
    return [row[0] for row in collect_sorted_rows(df.select("id"))]


def test_compacted_partitions_follow_latest_batch_id_and_survive_catalog_rebuild(
    spark, table_name, root
):
    table = open_batch_table(spark, table_name, root)
    table.fold()
    put(table, 1, 2, 3).fold()
    assert table.partitions() == {0, 2, 3}
    put(table, 4, 5, 7).fold()
    assert table.partitions() == {0, 4, 7} and table.catch_up()["loads"].keys() == {
        "0",
        "4",
        "7",
    }

    paths_before = set(Path(root).rglob("*"))
    table.fold()
    active_dirs = {
        f"file:{path.parent}" for path in Path(root).rglob("*.parquet")
    } - set(table.superseded())
    assert set(Path(root).rglob("*")) == paths_before and ids(
        spark.read.parquet(*active_dirs)
    ) == [1, 2, 3, 4, 5, 7]

    spark.sql(f"DROP TABLE {table_name}")
    table = put(open_batch_table(spark, table_name, root, fan_in=5), 7)
    assert (table.partitions(), table.fan_in, ids(table.read())) == (
        {0, 4, 7},
        2,
        [1, 2, 3, 4, 5, 7],
    )
    latest_commit = max(Path(root).rglob("_commits/*.json"))
    assert json.loads(latest_commit.read_text())["loads"].keys() == {"7"}
    with pytest.raises(ValueError, match="folded already"):
        put(table, 0)


def test_readers_see_each_row_once_after_interrupted_compaction_and_concurrent_write(
    spark, table_name, root, monkeypatch
):
    table = put(open_batch_table(spark, table_name, root), 0, 1, 2)

    def interrupt():
        raise InterruptedError("stopped between the commit and the catalog")

    def write_batch_and_inject_failure():
        put(open_batch_table(spark, table_name, root), 3)
        inject_before_next_call(monkeypatch, CatalogPartitions, "switch", interrupt)

    inject_before_next_call(monkeypatch, table, "_land", write_batch_and_inject_failure)
    with pytest.raises(InterruptedError):
        table.fold()
    observed_ids = [ids(spark.table(table_name))]

    def read_before_partition_drop():
        spark.catalog.refreshTable(table_name)
        observed_ids.append(ids(spark.table(table_name)))

    inject_before_next_call(
        monkeypatch, spark.catalog, "refreshTable", read_before_partition_drop
    )
    table = open_batch_table(spark, table_name, root)
    assert [*observed_ids, ids(table.read())] == [
        [0, 1, 2, 3]
    ] * 3 and table.partitions() == {0, 2, 3}


def test_live_warehouse_replaces_previously_compacted_bars(spark, table_name, root):
    table = LiveWarehouse(spark, table_name, root, shards=1)
    table.bars.fan_in = 2
    for batch_id, symbol in enumerate("ABCB"):
        response = {
            "response_id": batch_id,
            "fetched_at": at(batch_id),
            "body": make_chart_response(document(symbol, [float(batch_id)])),
        }
        table.apply(make_df(spark, "chart_responses", [response]), batch_id)
        if batch_id >= 2:
            table.compact()
    expected = [("A", 0.0), ("B", 3.0), ("C", 2.0)]
    assert (
        collect_sorted_rows(table.read(), "symbol", "close")
        == collect_sorted_rows(table.bars.read(), "symbol", "close")
        == expected
    )
    assert table.bars.partitions() == {0, 2, 3}
