"""Incremental updates write rows in proportion to the size of the change, not the size of the table."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    SECONDS_PER_DAY,
    JAN_2_OPEN_TIMESTAMP,
    API_UP_BODY,
    at,
    document,
    make_chart_response,
    make_df,
    collect_sorted_rows,
)
from tickloom.plans.maintenance import HistoryTable
from tickloom.streaming.health import GatedResponses
from tickloom.streaming.quotes import WeeklyBars
from tickloom.streaming.responses import LiveWarehouse

SYMBOLS = [f"S{index}" for index in range(50)]


def count_rows_written(root, write_fn):
    existing_files = set(Path(root).rglob("*.parquet"))
    write_fn()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(Path(root).rglob("*.parquet")) - existing_files
    )


def test_weekly_bars_writes_incrementally(spark, table_name, root):
    def make_updates(version, symbols, num_days):
        rows = [
            {
                "symbol": symbol,
                "timestamp": JAN_2_OPEN_TIMESTAMP + day * SECONDS_PER_DAY,
            }
            for symbol in symbols
            for day in range(num_days)
        ]
        return make_df(
            spark,
            "bar_updates",
            [row | {"update_id": version, "volume": version} for row in rows],
        )

    table = WeeklyBars(spark, table_name, root)
    table.apply(make_updates(1, SYMBOLS, 20), 0)
    assert (
        count_rows_written(root, lambda: table.apply(make_updates(10, ["S0"], 1), 1))
        == 2
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            table.read().filter("symbol = 'S0'"), "week_start", "volume"
        )
    ] == [15, 7, 7]


def test_live_warehouse_writes_incrementally(spark, table_name, root):
    def make_responses(offset_seconds, symbols):
        bodies = [
            make_chart_response(document(symbol, [float(offset_seconds)] * 20))
            for symbol in symbols
        ]
        rows = [
            {"response_id": 100 * offset_seconds + n, "body": body}
            for n, body in enumerate(bodies)
        ]
        return make_df(
            spark,
            "chart_responses",
            [row | {"fetched_at": at(offset_seconds)} for row in rows],
        )

    table = LiveWarehouse(spark, table_name, root)
    table.apply(make_responses(1, SYMBOLS), 0)
    assert (
        count_rows_written(root, lambda: table.apply(make_responses(2, ["S0"]), 1))
        == 21
    )
    assert collect_sorted_rows(table.read().groupBy("close").count()) == [
        (1.0, 980),
        (2.0, 20),
    ]
    table.compact()
    assert table.bars.read().count() == 1_000


def test_gated_responses_writes_incrementally(spark, table_name, root):
    def make_batch(responses=(), probes=()):
        return table.prepare(
            make_df(spark, "chart_responses", responses),
            make_df(spark, "health_probes", probes),
        )

    table = GatedResponses(spark, table_name, root)
    table.apply(
        make_batch(
            responses=[
                {"response_id": n, "run_id": n // 5, "fetched_at": at(60)}
                for n in range(500)
            ]
        ),
        0,
    )
    assert (
        count_rows_written(
            root,
            lambda: table.apply(
                make_batch(probes=[(1, 7, at(0), 200, API_UP_BODY)]), 1
            ),
        )
        == 6
    )
    assert collect_sorted_rows(table.read().filter("gated"), "response_id") == [
        (n,) for n in range(35, 40)
    ]


def test_history_table_writes_incrementally(spark, table_name, root):
    def make_snapshots(offset_seconds, symbols):
        rows = [
            {"snapshot_id": 100 * offset_seconds + n, **document(symbol, [1.0] * 20)}
            for n, symbol in enumerate(symbols)
        ]
        return make_df(
            spark,
            "price_snapshots",
            [row | {"fetched_at": at(offset_seconds)} for row in rows],
        )

    history = HistoryTable(spark, table_name, root)
    history.add(make_snapshots(1, SYMBOLS))
    assert (
        count_rows_written(root, lambda: history.add(make_snapshots(2, ["S0"]))) == 21
    )
    assert collect_sorted_rows(history.read().groupBy("snapshots_seen").count()) == [
        (1, 980),
        (2, 20),
    ]
