"""Tests that streaming tables stay correct with out-of-order input and replayed micro-batches."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tickloom.queries import ingestion_sql, streams_sql
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.health import GatedResponses, ProviderHealth
from tickloom.streaming.quotes import BreakoutAlerts, FeedSpells, QuoteBoard, WeeklyBars
from tickloom.streaming.responses import BarLog, LiveWarehouse

CASES = [
    (LiveWarehouse, ["chart_responses"], streams_sql.STREAM_SNAPSHOT_REFRESH),
    (BarLog, ["chart_responses"], streams_sql.STREAM_FLATTEN_RESPONSES),
    (QuoteBoard, ["bar_updates"], streams_sql.STREAM_LATEST_QUOTES),
    (WeeklyBars, ["bar_updates"], streams_sql.STREAM_WEEKLY_BARS),
    (BreakoutAlerts, ["bar_updates"], streams_sql.STREAM_BREAKOUT_ALERTS),
    (FeedSpells, ["bar_updates"], streams_sql.STREAM_FEED_SESSIONS),
    (ProviderHealth, ["health_probes"], streams_sql.STREAM_PROVIDER_HEALTH),
    (
        GatedResponses,
        ["chart_responses", "health_probes"],
        streams_sql.STREAM_GATED_RESPONSES,
    ),
]


def write_input_batch(source_dir, input_dir, tables, batch_index):
    """Write one of three overlapping batches of each table's rows, in shuffled order."""
    for name in tables:
        arrow_table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[batch_index::3] + shuffled_indices[:10]),
            input_dir / f"{name}.parquet" / f"part-{batch_index}.parquet",
        )


@pytest.mark.parametrize(
    ("kind", "tables", "sql"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_handles_out_of_order_input_with_crash_and_restart(
    spark, odd_dir, table_name, root, tmp_path, kind, tables, sql
):
    input_dir = tmp_path / "inbox"
    static_dfs = (
        [read_table(spark, odd_dir, "warehouse_bars")] if kind is BreakoutAlerts else []
    )

    def read_streams():
        return [
            stream_table(spark, str(input_dir), name, files_per_batch=1)
            for name in tables
        ]

    class Crashing(kind):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped after writing, before saving progress")

    write_input_batch(odd_dir, input_dir, tables, 0)
    write_input_batch(odd_dir, input_dir, tables, 1)
    with pytest.raises(StreamingQueryException, match="before saving progress"):
        Crashing(spark, table_name, root, *static_dfs).catch_up(*read_streams())

    # Simulate a new application, which starts with an empty catalog and must recover from the files alone.
    schema_name = table_name.partition(".")[0]
    for catalog_table in spark.catalog.listTables(schema_name):
        spark.sql(f"DROP TABLE {schema_name}.{catalog_table.name}")
    write_input_batch(odd_dir, input_dir, tables, 2)
    table = kind(spark, table_name, root, *static_dfs)
    assert_same_rows(table.catch_up(*read_streams()), run_sql(odd_dir, sql))
    table.compact()
    assert_same_rows(table.read(), run_sql(odd_dir, sql))

    if hasattr(table, "quarantine"):
        expected_invalid = run_sql(
            odd_dir,
            f"SELECT response_id, verdict FROM ({ingestion_sql.VALIDATE_DOCUMENTS}) WHERE verdict <> 'valid'",
        )
        assert collect_sorted_rows(
            table.quarantine.read().distinct(), "response_id", "verdict"
        ) == collect_sorted_rows(expected_invalid)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "bar_updates")
