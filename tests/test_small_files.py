"""Test small-file handling. A store holds two small files per symbol, so per-file overhead dominates job runtime.

The documents and the malformed CSV line are synthetic test data.
"""

import json
import math
from pathlib import Path
from threading import Barrier

from tests.support import at, document, make_df, collect_sorted_rows
from tests.test_refresh import EDGE_CASE_SYMBOLS
from tests.test_store import CSV_LINE, SMALL_SPLITS_CONF, read_closes, land_symbols
from tickloom.functions.csv_text import HEADER
from tickloom.plans import formatting, landing, rebuilding
from tickloom.session import temporary_settings
from tickloom.sinks import store as store_module
from tickloom.sinks.store import PriceStore
from tickloom.sources import files


def read_stored_files(root):
    paths = Path(root).glob("*/write=*/folder=*/part-*")
    return sorted(
        (path.parts[-4], path.parts[-2], path.suffix, path.read_bytes())
        for path in paths
    )


def test_direct_write_to_mounted_store_matches_hadoop_writer(
    spark, tmp_path, monkeypatch
):
    prices = {symbol: [1.5] for symbol in EDGE_CASE_SYMBOLS} | {
        "NONE": [],
        "LONG": [n / 7 for n in range(50)],
    }
    prices["ODD"] = [None, math.nan, -math.inf, 1e-7, 1e22, -0.0]
    documents = [document(symbol, values) for symbol, values in prices.items()] + [
        document("FAR", [1.0], 10**12)
    ]
    rows = [
        {"snapshot_id": i, "fetched_at": at(0), **doc}
        for i, doc in enumerate(documents)
    ]
    snapshots_df = make_df(spark, "price_snapshots", rows)
    (tmp_path / "remote").mkdir()
    with temporary_settings(
        spark, {"fs.viewfs.mounttable.prices.link./remote": f"file://{tmp_path}/remote"}
    ):
        rebuilding.replay_snapshots(
            [snapshots_df], PriceStore(spark, "viewfs://prices/remote")
        )

    monkeypatch.delattr(store_module, "_into_folders")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        rebuilding.replay_snapshots(
            [snapshots_df], PriceStore(spark, str(tmp_path / "mounted"))
        )
    assert len(read_stored_files(tmp_path / "mounted")) == 2 * len(documents)
    assert read_stored_files(tmp_path / "mounted") == read_stored_files(
        tmp_path / "remote"
    )


def test_superseded_directories_are_deleted_concurrently(spark, root, monkeypatch):
    store = PriceStore(spark, root)
    original_remove_own = files.remove_own
    barrier = Barrier(2, timeout=20)
    for close in (1.0, 2.0, 3.0):
        land_symbols(store, close, "A")

    def remove_after_barrier(session, directory):
        if "write=" in directory:
            barrier.wait()
        return original_remove_own(session, directory)

    monkeypatch.setattr(files, "remove_own", remove_after_barrier)
    assert store.reclaim() == []
    assert read_closes(store) == {"A": 3.0} and len(read_stored_files(root)) == 1


def test_csv_reader_uses_small_buffer_without_truncating_lines(spark, root):
    store = PriceStore(spark, root)
    content = "\n".join(
        [
            HEADER,
            CSV_LINE,
            f"{CSV_LINE}{' ' * 100_000},",
            CSV_LINE.replace("2.5", "2.5" + "0" * 100_000),
            "",
        ]
    )
    store.put_csv_files(
        make_df(
            spark,
            "symbol string, object_key string, content string",
            [("A", "a.csv", content)],
        )
    )

    lines_df = store.read_lines()
    options = (
        lines_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .options()
    )
    assert (
        options.contains("inputBufferSize")
        and int(options.apply("inputBufferSize")) <= 65_536
    )
    assert collect_sorted_rows(lines_df, "close", "damaged") == [
        (2.5, False),
        (2.5, False),
        (2.5, True),
    ]


def test_multiline_document_is_read_in_single_partition(spark, root):
    store = PriceStore(spark, root)
    text = "\r\n " + json.dumps(document("A", [1.5] * 2_000), indent=4) + "\n\n"
    landing.import_documents(
        make_df(spark, "bucket_objects", [("A/prices.json", at(0), text)]), store
    )

    with temporary_settings(spark, SMALL_SPLITS_CONF):
        assert store.read_documents().rdd.getNumPartitions() == 1
        report_df = formatting.format_store(store)
    assert collect_sorted_rows(report_df) == [("A", "formatted", 2_000, "valid")]
    assert (
        collect_sorted_rows(store.read_bars(), "symbol", "close")
        == [("A", 1.5)] * 2_000
    )
