"""Test the daily refresh job and its stages across multiple runs against the same store and warehouse."""

import json
import math
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SECONDS_PER_DAY,
    API_DOWN_BODY,
    JAN_2_OPEN_TIMESTAMP,
    API_UP_BODY,
    at,
    document,
    make_chart_response,
    make_df,
    collect_sorted_rows,
)
from tickloom.functions.csv_text import HEADER
from tickloom.operators import inventory
from tickloom.plans import formatting, landing, refresh
from tickloom.schemas import BAR_COLUMNS
from tickloom.sinks.store import PriceStore
from tickloom.sources.bucket import scan_bucket

EDGE_CASE_SYMBOLS = [
    "0700",
    "^IDX",
    "AA-B",
    "AAABBB=X",
    "A/B",
    "..",
    "_é 🜁%2F",
    "*~2A{",
    "nul\0",
    "L" * 300,
]
EDGE_CASE_SYMBOLS += ["__HIVE_DEFAULT_PARTITION__"]


def run(spark, *bodies, health=API_UP_BODY):
    """Build the health probe and response DataFrames for a run from (requested symbol, body) pairs in fetch order."""
    responses = [
        (i, 1, symbol, 200, body, None, at(i))
        for i, (symbol, body) in enumerate(bodies)
    ]
    return make_df(spark, "health_probes", [(1, 1, at(0), 200, health)]), make_df(
        spark, "chart_responses", responses
    )


def answer(symbol, closes, start_timestamp=JAN_2_OPEN_TIMESTAMP):
    return symbol, make_chart_response(document(symbol, closes, start_timestamp))


def files(df):
    """Return a mapping of path to text for the DataFrame's non-Parquet input files."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
    return {path: path.read_text() for path in paths if path.suffix != ".parquet"}


def make_symbols_df(spark, *symbols):
    return make_df(spark, "symbol string", [(symbol,) for symbol in symbols])


def test_refresh_multiple_symbols(spark, table_name, root):
    def run_refresh(*bodies, **options):
        return refresh.refresh_symbols(
            *run(spark, *bodies, **options), root, table_name
        )

    first_result = run_refresh(
        *[answer(symbol, [1.0]) for symbol in EDGE_CASE_SYMBOLS],
        answer("A", [1.0, 2.0]),
        answer("B", [3.0]),
        answer("C", [4.0]),
    )
    edge_case_rows = [(symbol, 1.0) for symbol in EDGE_CASE_SYMBOLS]
    assert collect_sorted_rows(first_result.warehouse, "symbol", "close") == sorted(
        [*edge_case_rows, ("A", 1.0), ("A", 2.0), ("B", 3.0), ("C", 4.0)]
    )
    store = PriceStore(spark, root)
    written_files = files(store.read_bars())
    assert len(written_files) == len(EDGE_CASE_SYMBOLS) + 3 and all(
        path.suffix == ".csv" and text.startswith(f"{HEADER}\n")
        for path, text in written_files.items()
    )
    (csv_content,) = files(store.read_bars(make_symbols_df(spark, "B"))).values()
    assert (
        csv_content
        == f"{HEADER}\n{JAN_2_OPEN_TIMESTAMP},3.0,3.0,3.0,3.0,100,2024-01-02\n"
    )
    assert first_result.not_loaded.isEmpty()

    # A is revised and loses a day, B's only response is truncated, and C's response is valid but empty.
    second_result = run_refresh(
        answer("A", [9.0]),
        answer("A", [2.5, 3.0], JAN_2_OPEN_TIMESTAMP + SECONDS_PER_DAY),
        ("B", answer("B", [9.0])[1][:-5]),
        answer("C", []),
    )
    expected = sorted([*edge_case_rows, ("A", 2.5), ("A", 3.0), ("B", 3.0)])
    assert collect_sorted_rows(second_result.warehouse, "symbol", "close") == expected
    assert collect_sorted_rows(
        second_result.invalid_responses, "requested_symbol", "verdict"
    ) == [("B", "not_json")]
    assert second_result.missing_outputs.count() == 0
    assert collect_sorted_rows(second_result.outcomes) == [
        ("A", "loaded", "A", 2),
        ("B", "invalid", None, None),
        ("C", "loaded", "C", 0),
    ]
    assert list(files(store.read_bars(make_symbols_df(spark, "C"))).values()) == [
        f"{HEADER}\n"
    ]
    (raw_json,) = files(store.read_texts(make_symbols_df(spark, "A"))).values()
    assert json.loads(raw_json) == document(
        "A", [2.5, 3.0], JAN_2_OPEN_TIMESTAMP + SECONDS_PER_DAY
    )

    api_down_result = run_refresh(answer("A", [7.0]), health=API_DOWN_BODY)
    assert collect_sorted_rows(api_down_result.warehouse, "symbol", "close") == expected
    assert collect_sorted_rows(api_down_result.not_loaded) == [("A", "gate_closed")]

    objects_df = landing.locate_files(spark, root)
    watchlists_df = make_df(
        spark,
        "watchlists",
        [(1, symbol) for symbol in [*EDGE_CASE_SYMBOLS, "A", "B", "C"]],
    )
    assert inventory.missing_outputs(watchlists_df, objects_df).isEmpty()
    kind_counts_df = inventory.manifest(objects_df).groupBy("kind").count()
    assert collect_sorted_rows(kind_counts_df) == [
        (kind, watchlists_df.count()) for kind in ("csv", "marker", "raw")
    ]


def test_reading_many_symbols_across_writes_ignores_superseded_files(spark, root):
    store = PriceStore(spark, root)
    symbols = [f"S{i}" for i in range(40)]
    for close, batch in ((1.0, symbols[:3]), (2.0, symbols), (3.0, symbols[:2])):
        landing.land_responses(
            run(spark, *[answer(symbol, [close]) for symbol in batch])[1], store
        )

    closes_df = store.read_documents().select(
        "symbol", F.col("indicators.quote")[0]["close"][0]
    )
    assert collect_sorted_rows(closes_df) == sorted(
        (symbol, 3.0 if symbol in symbols[:2] else 2.0) for symbol in symbols
    )
    assert store.superseded() == [str(min(Path(root, "raw").iterdir()))]


def test_refresh_loads_infinite_values_and_millisecond_timestamps(
    spark, table_name, root
):
    body = make_chart_response(
        {
            **document("A", [1.5, 2.5], JAN_2_OPEN_TIMESTAMP * 1_000),
            "note": 'Infinity" -3',
        }
    ).replace("2.5", "-1e999")
    for i, job in enumerate(
        (refresh.refresh_symbols, lambda *args: refresh.refresh_one_symbol("A", *args))
    ):
        job(*run(spark, answer("A", [9.0])), root, f"{table_name}_{i}")
        result = job(*run(spark, ("A", body)), root, f"{table_name}_{i}")
        assert collect_sorted_rows(
            result.warehouse.select("close", F.year("date"))
        ) == [(-math.inf, 55974), (1.5, 55974)]
        assert collect_sorted_rows(result.outcomes) == [("A", "loaded", "A", 2)]
    assert (
        json.loads(PriceStore(spark, root).read_texts().first().document)
        == json.loads(body)["chart"]["result"][0]
    )


def test_refresh_detects_missing_and_corrupt_output(
    spark, table_name, root, monkeypatch
):
    refresh.refresh_symbols(
        *run(spark, answer("A", [1.0]), answer("B", [2.0])), root, table_name
    )
    original_put_bars = PriceStore.put_bars

    def drop_a_and_corrupt_b(store, *document_dfs):
        write_result = original_put_bars(
            store, *[df.filter(F.col("symbol") != "A") for df in document_dfs]
        )
        for path in max(Path(root, "formatted").iterdir()).glob("folder=B/*.csv"):
            path.write_text(path.read_text().replace("6.0", "six"))
        return write_result

    monkeypatch.setattr(PriceStore, "put_bars", drop_a_and_corrupt_b)
    run_inputs = run(
        spark,
        answer("A", [5.0]),
        answer("B", [6.0]),
        answer("C", [7.0]),
        answer("EMPTY", []),
    )
    result = refresh.refresh_symbols(
        *run_inputs, root, table_name, make_symbols_df(spark, "A", "B", "C", "NEVER")
    )
    assert collect_sorted_rows(result.missing_outputs) == [("A", 1), ("B", 1)]
    assert collect_sorted_rows(result.not_loaded) == [
        ("A", "bad_output"),
        ("B", "bad_output"),
        ("NEVER", "unanswered"),
    ]
    assert collect_sorted_rows(result.warehouse, "symbol", "close") == [
        ("A", 1.0),
        ("B", 2.0),
        ("C", 7.0),
    ]
    with pytest.raises(inventory.MissingOutputError, match="'A'"):
        refresh.refresh_one_symbol(
            "A", *run(spark, answer("A", [1.0])), root, f"{table_name}_one"
        )


def test_refresh_one_symbol(spark, table_name, root):
    def refresh_and_collect_closes(*bodies):
        warehouse_df = refresh.refresh_one_symbol(
            "A", *run(spark, *bodies), root, table_name
        ).warehouse
        assert spark.table(table_name).columns == list(BAR_COLUMNS)
        return collect_sorted_rows(warehouse_df, "close")

    renamed_response = ("A", answer("A.NEW", [2.0, 3.0])[1])
    assert refresh_and_collect_closes(
        answer("A", [1.0]), renamed_response, ("A", "{}"), answer("B", [4.0])
    ) == [(2.0,), (3.0,)]
    assert [path.name for path in Path(root, "raw").glob("*/folder=*")] == [
        "folder=A.NEW"
    ]
    assert refresh_and_collect_closes(("A", None)) == [(2.0,), (3.0,)]
    assert refresh_and_collect_closes(answer("A", [])) == []


def test_landing_returns_rejected_responses(spark, root):
    store = PriceStore(spark, root)
    landing.land_responses(run(spark, answer("A", [1.0]), answer("B", [2.0]))[1], store)
    rejected_df = landing.land_responses(
        run(
            spark,
            ("a", make_chart_response({"meta": {"symbol": "A"}})),
            ("B", make_chart_response({"meta": {}})),
        )[1],
        store,
    )

    assert collect_sorted_rows(rejected_df, "requested_symbol") == [("B",)]
    assert collect_sorted_rows(store.read_documents(), "symbol", "verdict") == [
        ("A", "bad_timestamps"),
        ("B", "valid"),
    ]


def make_interrupted_bucket(spark):
    def make_raw_object(symbol):
        return (
            f"{symbol}/prices.json",
            at(10),
            json.dumps(document(symbol, [1.0, 2.0])),
        )

    existing_outputs = [
        (
            f"{symbol}/formatted_prices/part-9.csv",
            at(20),
            f"{HEADER}\n1,9,9,9,9,9,2024-01-01\n",
        )
        for symbol in ("DONE", "HALF", "OLD", "BAD")
    ]
    markers = [
        ("DONE/formatted_prices/_SUCCESS", at(10), ""),
        ("OLD/formatted_prices/_SUCCESS", at(9), ""),
    ]
    malformed_objects = [
        ("BAD/prices.json", at(10), '{"meta":{"symbol":"BAD"}}'),
        ("CUT/prices.json", at(10), '{"meta":'),
    ]
    return make_df(
        spark,
        "bucket_objects",
        [
            *map(make_raw_object, ["DONE", "HALF", "OLD", "NEW"]),
            *existing_outputs,
            *markers,
            *malformed_objects,
        ],
    )


def test_resume_formats_only_unfinished_symbols(spark, root, monkeypatch):
    store = PriceStore(spark, root)
    landing.import_bucket(make_interrupted_bucket(spark), store)
    unchanged_files = files(store.read_bars(make_symbols_df(spark, "DONE", "BAD")))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PriceStore, "put_bars", lambda self, *document_dfs: 1 / 0)
        formatting.format_store(store, skip_finished=True)

    assert collect_sorted_rows(formatting.format_store(store, skip_finished=True)) == [
        ("BAD", "rejected", None, "bad_timestamps"),
        ("CUT", "rejected", None, "not_json"),
        ("DONE", "skipped", None, None),
        ("HALF", "formatted", 2, "valid"),
        ("NEW", "formatted", 2, "valid"),
        ("OLD", "formatted", 2, "valid"),
    ]
    formatted_rows = [
        (symbol, close) for symbol in ("HALF", "NEW", "OLD") for close in (1.0, 2.0)
    ]
    assert collect_sorted_rows(store.read_bars(), "symbol", "close") == [
        ("BAD", 9.0),
        ("DONE", 9.0),
        *formatted_rows,
    ]
    files_after_resume = files(store.read_bars())
    assert unchanged_files.items() <= files_after_resume.items()

    assert (
        formatting.format_store(store, skip_finished=True)
        .filter(F.col("action") == "formatted")
        .count()
        == 0
    )
    assert files(store.read_bars()) == files_after_resume


def test_inventory_reports_on_local_bucket(spark, tmp_path):
    keys = [
        "A/B/prices.json",
        "A/B/formatted_prices/part-00001.csv",
        "A/B/formatted_prices/part-00000.csv",
        "^I 1%/formatted_prices/nested/part-00000.csv",
        "^I 1%/other/part-00000.csv",
        "0700/formatted_prices/part-00000.CSV",
    ]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text("é\n1\n")
    objects_df = scan_bucket(spark, str(tmp_path))
    watchlists_df = make_df(
        spark, "watchlists", [(1, "A/B"), (1, "^I 1%"), (1, "0700")]
    )

    assert collect_sorted_rows(
        inventory.manifest(objects_df), "object_key", "size_bytes"
    ) == [(key, 5) for key in sorted(keys)]
    assert collect_sorted_rows(inventory.get_first_outputs(objects_df)) == [
        ("A/B", keys[2], 2, 1, 1),
        ("^I 1%", keys[3], 1, 1, 0),
    ]
    assert collect_sorted_rows(
        inventory.missing_outputs(watchlists_df, objects_df), "symbol"
    ) == [("0700",)]
    with pytest.raises(inventory.MissingOutputError, match="0700"):
        inventory.missing_outputs(watchlists_df, objects_df, strict=True)


def test_listing_includes_markers_empty_files_and_hidden_paths(spark, tmp_path):
    contents = {
        ".DJI/prices.json": "{}",
        ".DJI/formatted_prices/a.csv": "",
        "_X/formatted_prices/_SUCCESS": "",
    }
    contents["plain.gz"] = "é"
    for key, content in contents.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(content)

    objects_df = landing.locate_files(spark, str(tmp_path))
    assert collect_sorted_rows(objects_df, "object_key", "content") == sorted(
        contents.items()
    )
    assert inventory.missing_outputs(
        make_df(spark, "watchlists", [(1, ".DJI")]), objects_df
    ).isEmpty()


def test_adopt_bucket_imports_files_without_overwriting_later_refresh(
    spark, tmp_path, table_name, root
):
    indented_json = json.dumps(document(".DJI", [1.0]), indent=1)
    csv_content = "any header\r\n1,9,,,,,\r\n\r\n2,9,,,,,"
    contents = {
        ".DJI/prices.json": indented_json,
        ".DJI/formatted_prices/deep/a.csv": csv_content,
        "CUT/prices.json": "{é",
    }
    contents |= {
        "_X/formatted_prices/_SUCCESS": "",
        "_X/formatted_prices/a.csv": "",
        "_X/formatted_prices/a.CSV": "",
    }
    source_dir = tmp_path / "bucket"
    store = PriceStore(spark, root)
    for key, content in contents.items():
        (source_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / key).write_bytes(content.encode())

    assert collect_sorted_rows(landing.adopt_bucket(str(source_dir), store)) == [
        (None, None, None, None, None, 1),
        (".DJI", len(indented_json), True, 2, False, 2),
        ("CUT", 3, False, 0, False, 1),
        ("_X", None, True, 0, True, 2),
    ]
    assert collect_sorted_rows(store.read_texts()) == [
        (".DJI", indented_json),
        ("CUT", "{é"),
    ]
    assert collect_sorted_rows(store.read_csv_files()) == [
        (".DJI", csv_content),
        ("_X", ""),
    ]
    assert collect_sorted_rows(store.read_documents(), "symbol", "verdict") == [
        (".DJI", "valid")
    ]

    refresh.refresh_symbols(*run(spark, answer(".DJI", [5.0])), root, table_name)
    landing.adopt_bucket(str(source_dir), store)
    assert collect_sorted_rows(store.read_bars(), "close") == [(5.0,)]
