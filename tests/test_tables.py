"""Tests that catalog and database tables preserve their rows across failures, reruns and new sessions."""

import math
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, inject_before_next_call, collect_sorted_rows
from tickloom.schemas import WAREHOUSE_BAR_SCHEMA
from tickloom.sinks.catalog import CatalogPartitions
from tickloom.sinks.tables import SnapshotTable
from tickloom.sinks.warehouse import Warehouse


def bars(spark, *symbol_closes):
    return make_df(
        spark,
        "warehouse_bars",
        [
            (1, close, None, 0.1, 1e-5, 2**62, date(1969, 12, 31), symbol)
            for symbol, close in symbol_closes
        ],
    )


def with_injected_failure(df):
    """Return the same rows, but raise an error when a row for symbol B is evaluated."""
    return df.repartition(4).withColumn(
        "close",
        F.when(F.col("symbol") == "B", F.raise_error("lost")).otherwise(F.col("close")),
    )


def keys(spark, *symbols):
    return make_df(spark, "symbol string", [(symbol,) for symbol in symbols])


def content(table):
    return collect_sorted_rows(table.read(), "symbol", "close")


def test_remove_can_empty_a_partition(spark, table_name, root):
    table = Warehouse(spark, table_name, root)
    table.append(bars(spark, ("A", 1.0), ("B", 2.0), ("B", None), ("C", 3.0)))

    table.remove(F.col("close") < 3)
    assert content(table) == [("B", None), ("C", 3.0)]


@pytest.mark.parametrize(
    ("owner", "step", "close"), [(CatalogPartitions, "switch", 2.0)]
)
def test_load_is_atomic_when_interrupted_during_commit(
    spark, table_name, root, monkeypatch, owner, step, close
):
    symbols = [f"S{i}" for i in range(20)]
    table = Warehouse(spark, table_name, root, shards=4)
    old_df = bars(spark, *[(symbol, 1.0) for symbol in [*symbols, "OTHER"]])
    new_df = bars(spark, *[(symbol, 2.0) for symbol in symbols * 2])
    table.append(old_df)

    inject_before_next_call(monkeypatch, owner, step, lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.replace_keys(keys(spark, *symbols), new_df)
    assert collect_sorted_rows(
        spark.table(table_name), "symbol", "close"
    ) == collect_sorted_rows(old_df, "symbol", "close")
    table = Warehouse(spark, table_name, root)
    assert set(content(table)) == {
        ("OTHER", 1.0),
        *[(symbol, close) for symbol in symbols],
    }

    table.replace_keys(keys(spark, *symbols), new_df)
    assert content(table) == [
        ("OTHER", 1.0),
        *collect_sorted_rows(new_df, "symbol", "close"),
    ]


def test_other_shards_are_not_rewritten(spark, table_name, root):
    table = Warehouse(spark, table_name, root)
    table.append(bars(spark, *[(f"S{i}", 1.0) for i in range(40)]))
    files_before = set(table.read().inputFiles())

    table.replace_keys(keys(spark, "S1"), bars(spark, ("S1", 2.0)))
    replaced_shards = {
        Path(file).parent.name for file in files_before - set(table.read().inputFiles())
    }
    assert (
        len(replaced_shards) == 1
        and {Path(folder).name for folder in table.superseded()} == replaced_shards
    )


def test_new_catalog_recovers_replaced_emptied_and_appended_partitions(
    spark, table_name, root
):
    table = Warehouse(spark, table_name, root, shards=16)
    table.append(bars(spark, ("A", 1.0), ("B", 2.0), ("C", 3.0)))
    table.replace_keys(keys(spark, "A", "B"), bars(spark, ("A", 4.0)))
    table.append(bars(spark, ("A", 5.0), ("D", 6.0)))

    spark.sql(f"DROP TABLE {table_name}")
    assert content(Warehouse(spark, table_name, root)) == [
        ("A", 4.0),
        ("A", 5.0),
        ("C", 3.0),
        ("D", 6.0),
    ]


def test_new_catalog_recovers_stored_rows(spark, table_name, root):
    Warehouse(spark, table_name, root).append(bars(spark, ("A", 1.0)))
    snapshot_table = SnapshotTable(
        spark, f"{table_name}_whole", root, WAREHOUSE_BAR_SCHEMA
    )
    snapshot_table.replace(bars(spark, ("B", 2.0)))
    snapshot_table.replace(bars(spark, ("C", 3.0)))

    with pytest.raises(ValueError, match="has 8 shards"):
        Warehouse(spark, table_name, root, shards=4)
    for name in (table_name, snapshot_table.name):
        spark.sql(f"DROP TABLE {name}")
    with pytest.raises(ValueError, match="has 8 shards"):
        Warehouse(spark, table_name, root, shards=4)
    assert content(Warehouse(spark, table_name, root)) == [("A", 1.0)]
    assert content(
        SnapshotTable(spark, snapshot_table.name, root, WAREHOUSE_BAR_SCHEMA)
    ) == [("C", 3.0)]


def test_active_load_is_never_listed_as_superseded(spark, table_name, root):
    table = SnapshotTable(spark, table_name, root, WAREHOUSE_BAR_SCHEMA)
    table.replace(bars(spark, ("A", 1.0)))
    table.replace(bars(spark, ("B", 2.0)))
    # Simulate a load that was written but never committed.
    bars(spark, ("C", 3.0)).write.parquet(f"{table.location}/load_9")

    assert [
        collect_sorted_rows(spark.read.parquet(load_dir), "symbol")
        for load_dir in table.superseded()
    ] == [[("A",)]]


def test_replace_keys_preserves_other_rows_in_externally_created_table(
    spark, table_name, root
):
    spark.sql(f"CREATE SCHEMA {table_name.partition('.')[0]}")
    spark.sql(
        f"CREATE TABLE {table_name} ({WAREHOUSE_BAR_SCHEMA}, shard_of_4 int) USING parquet PARTITIONED BY (shard_of_4)"
    )
    table = Warehouse(spark, table_name, root)
    table.append(bars(spark, *[(symbol, 1.0) for symbol in "ABCDEF"]))

    table.replace_keys(keys(spark, "A"), bars(spark, ("A", 2.0)))
    assert content(table) == [("A", 2.0), *[(symbol, 1.0) for symbol in "BCDEF"]]
