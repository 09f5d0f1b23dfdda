"""Tests for document parsing, validation and flattening. All malformed JSON here is synthetic."""

import json
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    JAN_2_OPEN_TIMESTAMP,
    at,
    document,
    make_chart_response,
    make_df,
    physical_plan,
    collect_sorted_rows,
)
from tickloom.functions import csv_text, dates, documents
from tickloom.operators import flatten, grouping, responses, snapshots
from tickloom.operators.schema_drift import schema_drift
from tickloom.queries import archive, ingestion, steps
from tickloom.schemas import BAR_FIELDS
from tickloom.scratch import checkpoint
from tickloom.sources.tables import read_table

VALID_DOCUMENT_JSON = json.dumps(document("AAA", [1.5, 2.5]))
RESPONSE_TEMPLATE = '{"chart":{"result":[%s]}}'


def evaluate(spark, values, column_fn, data_type="string"):
    df = make_df(spark, f"number int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("number", column_fn(F.col("value")))
        )
    ]


def test_provider_is_up_requires_explicit_null_result(spark):
    cases = {
        '{"finance":{"result":null}}': True,
        ' {"a":[1],"finance":{"error":{},"result":null}}\n': True,
        '{"finance":{"result":[],"result":null}}': True,
        '{"finance":{"result":[]}}': False,
        '{"finance":{"result":"null"}}': False,
        '{"finance":{"result":{"result":null}}}': False,
        '{"finance":{"Result":null}}': False,
        '{"finance":null}': False,
        '[{"finance":{"result":null}}]': False,
        "{'finance':{'result':null}}": False,
        '{"finance":{"result":null}} trailing': False,
        '{"finance":{"result":null}},{}': False,
        '{"finance":{"result":null},}': False,
        '{"finance":{"result":null}}]}': False,
        "<html>": False,
        "": False,
        None: False,
    }
    assert dict(zip(cases, evaluate(spark, cases, documents.provider_is_up))) == cases


def test_response_validation_verdicts(spark):
    def make_modified_response(old, new):
        assert old in VALID_DOCUMENT_JSON
        return RESPONSE_TEMPLATE % VALID_DOCUMENT_JSON.replace(old, new, 1)

    cases = {
        RESPONSE_TEMPLATE % VALID_DOCUMENT_JSON: "valid",
        RESPONSE_TEMPLATE
        % f'{VALID_DOCUMENT_JSON}, {{"timestamp": "only the first result counts"}}': "valid",
        make_modified_response("1.5", "1e-5"): "valid",
        make_modified_response("1.5", "123456789012345678901234567890"): "valid",
        make_modified_response("1.5", "null"): "valid",
        make_modified_response('{"meta"', '{"meta": 1, "meta"'): "valid",
        None: "no_body",
        "": "no_body",
        " ": "not_json",
        RESPONSE_TEMPLATE % VALID_DOCUMENT_JSON + "{}": "not_json",
        (RESPONSE_TEMPLATE % VALID_DOCUMENT_JSON)[:-1]: "not_json",
        make_modified_response("1.5", "NaN"): "not_json",
        make_modified_response("1.5", "01.5"): "not_json",
        make_modified_response("2.5]", "2.5,]"): "not_json",
        "null": "no_result",
        f"[{RESPONSE_TEMPLATE % VALID_DOCUMENT_JSON}]": "no_result",
        RESPONSE_TEMPLATE % "": "no_result",
        RESPONSE_TEMPLATE % "null": "no_result",
        RESPONSE_TEMPLATE % json.dumps(VALID_DOCUMENT_JSON): "no_result",
        '{"chart":{"result":%s}}' % VALID_DOCUMENT_JSON: "no_result",
        make_modified_response('"AAA"', "700"): "no_symbol",
        make_modified_response('"AAA"', '""'): "no_symbol",
        make_modified_response('"symbol"', '"Symbol"'): "no_symbol",
        make_modified_response(
            str(JAN_2_OPEN_TIMESTAMP), f"{JAN_2_OPEN_TIMESTAMP}.0"
        ): "bad_timestamps",
        make_modified_response(
            str(JAN_2_OPEN_TIMESTAMP), "9223372036854775808"
        ): "bad_timestamps",
        make_modified_response('"quote": [', '"quote": [], "other": ['): "no_quotes",
        make_modified_response('"quote": [', '"quote": {}, "other": ['): "no_quotes",
        make_modified_response('"quote": [', '"quote": [null, '): "bad_quote",
        make_modified_response("1.5", '"1.5"'): "bad_quote",
        make_modified_response("1.5", '"NaN"'): "bad_quote",
        make_modified_response("1.5", "true"): "bad_quote",
        make_modified_response("[100,", "[3.0,"): "bad_quote",
        make_modified_response("[100,", "[1e2,"): "bad_quote",
        make_modified_response('"volume"', '"Volume"'): "bad_quote",
    }
    bodies_df = make_df(spark, "number int, body string", list(enumerate(cases)))
    validated_rows = collect_sorted_rows(
        responses.parse_and_validate_responses(bodies_df),
        "number",
        "verdict",
        "bar_count",
        "symbol",
    )

    assert dict(zip(cases, [row[1] for row in validated_rows])) == cases
    assert {row[2] for row in validated_rows if row[1] == "valid"} == {2}
    assert evaluate(spark, cases, documents.response_symbol) == [
        row[3] for row in validated_rows
    ]


def test_response_text_returns_full_document_as_single_line(spark):
    first_result = {
        "meta": {"symbol": "A", "name": 'é 🜁 \\uD83D\\uDF01 "\n', "lot": None},
        "volume": [3.0, 3, 1e-5],
    }
    (text,) = evaluate(
        spark,
        [json.dumps({"chart": {"result": [first_result, {}]}}, indent=2)],
        documents.response_text,
    )

    assert json.loads(text) == first_result
    assert "é 🜁" in text and "[3.0,3," in text and "\n" not in text


def test_converts_epoch_seconds_to_dates(spark):
    epoch_seconds = [-1, 0, 1_704_153_599, 1_704_153_600, 2_147_483_648, -(2**63), None]

    def to_iso_dates(column_fn):
        return [
            day and day.isoformat()
            for day in evaluate(spark, epoch_seconds, column_fn, "bigint")
        ]

    assert to_iso_dates(dates.utc_date) == [
        "1969-12-31",
        "1970-01-01",
        "2024-01-01",
        "2024-01-02",
        "2038-01-19",
        None,
        None,
    ]
    assert to_iso_dates(lambda value: dates.local_date(value, "America/New_York")) == [
        "1969-12-31",
        "1969-12-31",
        "2024-01-01",
        "2024-01-01",
        "2038-01-18",
        None,
        None,
    ]
    assert to_iso_dates(lambda value: dates.local_date(value, "Australia/Sydney")) == [
        "1970-01-01",
        "1970-01-01",
        "2024-01-02",
        "2024-01-02",
        "2038-01-19",
        None,
        None,
    ]
    assert evaluate(
        spark,
        ["Asia/Tokyo", "Mars/Olympus", "+02:00", "asia/tokyo"],
        dates.is_time_zone,
    ) == [True, False, False, False]


def test_csv_line_validation_reports_first_error(spark):
    cases = {
        "1,2.5,1.0E-5,+3,.5,-7,2024-02-29": None,
        ",,,,,,": None,
        "-9223372036854775808,,,,,,": None,
        "1,2,3,4,5,6": "field_count",
        " ": "field_count",
        "9223372036854775808,,,,,,": "timestamp",
        "1,NaN,x,,,,": "close",
        "1,1, 1,,,,": "high",
        "1,1,1,1d,,,": "low",
        "1,1,1,1,.,,": "open",
        "1,1,1,1,1,3.0,2024-01-02": "volume",
        "1,1,1,1,1,1,2023-02-29": "date",
        "1,1,1,1,1,1,2024-1-2": "date",
        "1,1,1,1,1,1,2024-01-02\r": "date",
    }
    assert dict(zip(cases, evaluate(spark, cases, csv_text.line_fault))) == cases


def test_flatten_handles_ragged_arrays_and_multiple_quotes(spark):
    ragged_doc = document("RAGGED", [2.0, 2.5])
    ragged_doc["timestamp"] = [-1]
    ragged_doc["indicators"]["quote"][0]["low"] = []
    multi_quote_doc = document("DOUBLE", [3.0])
    multi_quote_doc["indicators"]["quote"] *= 2
    rows = [
        {"snapshot_id": n, **doc}
        for n, doc in enumerate([ragged_doc, multi_quote_doc, document("EMPTY", [])])
    ]

    assert collect_sorted_rows(
        snapshots.flatten_snapshots(make_df(spark, "price_snapshots", rows))
    ) == [
        (0, 0, 0, "RAGGED", -1, 2.0, 2.0, None, 2.0, 100, date(1969, 12, 31)),
        (0, 0, 1, "RAGGED", None, 2.5, 2.5, None, 2.5, 100, None),
        (
            1,
            0,
            0,
            "DOUBLE",
            JAN_2_OPEN_TIMESTAMP,
            3.0,
            3.0,
            3.0,
            3.0,
            100,
            date(2024, 1, 2),
        ),
        (
            1,
            1,
            0,
            "DOUBLE",
            JAN_2_OPEN_TIMESTAMP,
            3.0,
            3.0,
            3.0,
            3.0,
            100,
            date(2024, 1, 2),
        ),
    ]


def test_flatten_derives_date_in_given_time_zone(spark):
    valid_df = snapshots.filter_valid_snapshots(
        make_df(spark, "price_snapshots", [document("A", [1.0])])
    )
    assert collect_sorted_rows(
        flatten.flatten_documents(valid_df, zone="Australia/Sydney"), "date"
    ) == [(date(2024, 1, 3),)]


def test_flatten_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(archive.flatten_snapshots(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_each_body_is_parsed_once(spark, sample_dir):
    validated_df = responses.parse_and_validate_responses(
        read_table(spark, sample_dir, "chart_responses")
    )
    assert (
        physical_plan(
            validated_df.filter(responses.is_valid()).select("symbol", "bar_count")
        ).count("from_json(")
        == 1
    )


_INTEGERS = st.none() | st.integers(-(2**63), 2**63 - 1)
_PRICES = st.none() | st.floats(allow_nan=False, allow_infinity=False)
_BARS = st.tuples(
    _INTEGERS,
    _PRICES,
    _PRICES,
    _PRICES,
    _PRICES,
    _INTEGERS,
    st.none(),
    st.sampled_from(["A", "0700", 'é/"🜁']),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(bars=st.lists(_BARS, min_size=5, max_size=30))
def test_bars_round_trip_through_json(spark, bars):
    bars_df = make_df(spark, "warehouse_bars", bars + bars[:2])
    serialized_df = flatten.serialize_packed_bars(flatten.pack_bars(bars_df))
    validated_df = responses.parse_and_validate_responses(
        serialized_df.select(
            F.format_string(RESPONSE_TEMPLATE, "document").alias("body")
        )
    )

    assert collect_sorted_rows(
        flatten.warehouse_rows(validated_df), "symbol", *BAR_FIELDS
    ) == collect_sorted_rows(bars_df, "symbol", *BAR_FIELDS)


def test_schema_drift_counts_each_response_once(spark):
    early_body = make_chart_response({"a": [1, 2.5, None, [{"b": True}]]})
    late_body = make_chart_response({"a": "x"})
    bodies = [
        (1, early_body, 0),
        (1, early_body, 0),
        (2, early_body, 5),
        (3, late_body, 9),
        (4, early_body + "x", 20),
        (5, make_chart_response([1]), 30),
    ]
    rows = [
        {"response_id": response_id, "body": body, "fetched_at": at(offset_seconds)}
        for response_id, body, offset_seconds in bodies
    ]

    early_path_types = [
        ("a", "array"),
        ("a[]", "array"),
        ("a[]", "null"),
        ("a[]", "number"),
        ("a[][]", "object"),
        ("a[][].b", "boolean"),
    ]
    expected = [(*path_type, 2, at(0), at(5)) for path_type in early_path_types] + [
        ("a", "string", 1, at(9), at(9))
    ]
    assert collect_sorted_rows(
        schema_drift(make_df(spark, "chart_responses", rows))
    ) == sorted(expected)


def reference_documents_with_symbol(spark, data_dir):
    """Return (fetched_at, response_id, document) for each response with a symbol, parsed in plain Python."""
    records = []
    for fetched_at, response_id, body in collect_sorted_rows(
        read_table(spark, data_dir, "chart_responses"),
        "fetched_at",
        "response_id",
        "body",
    ):
        try:
            first_result = json.loads(body)["chart"]["result"][0]
            if (
                isinstance(first_result["meta"]["symbol"], str)
                and first_result["meta"]["symbol"]
            ):
                records.append((fetched_at, response_id, first_result))
        except (ValueError, TypeError, LookupError):
            continue
    return records


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_raw_landing_stores_full_latest_document_per_symbol(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_records = reference_documents_with_symbol(spark, data_dir)
    latest_by_symbol = {
        doc["meta"]["symbol"]: (response_id, doc)
        for _, response_id, doc in reference_records
    }

    landed_rows = collect_sorted_rows(ingestion.land_raw_documents(spark, data_dir))
    assert {
        symbol: (response_id, json.loads(text))
        for symbol, response_id, _, _, text in landed_rows
    } == latest_by_symbol
    for symbol, _, name, timestamp_count, text in landed_rows:
        doc = latest_by_symbol[symbol][1]
        assert name == doc["meta"].get("name") and "\\u" not in text
        assert timestamp_count == (
            None if doc.get("timestamp") is None else len(doc["timestamp"])
        )
    unwrapped_docs = {
        response_id: json.loads(text)
        for response_id, text in collect_sorted_rows(
            steps.unwrap_envelope(spark, data_dir)
        )
    }
    assert unwrapped_docs == {
        response_id: doc for _, response_id, doc in reference_records
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_snapshot_serialization_is_lossless(spark, request, data):
    data_dir = request.getfixturevalue(data)
    source_rows = sorted(
        read_table(spark, data_dir, "price_snapshots").toArrow().to_pylist(),
        key=lambda row: (row["fetched_at"], row["snapshot_id"]),
    )
    expected = {
        row["snapshot_id"]: json.dumps(
            {name: row[name] for name in ("meta", "timestamp", "indicators")}
        )
        for row in source_rows
    }

    def normalize_json(text):
        return json.dumps(json.loads(text.replace('"NaN"', "NaN")))

    exported_rows = collect_sorted_rows(archive.serialize_snapshots(spark, data_dir))
    assert {
        row[0]: normalize_json(row[-1]) for row in exported_rows
    } == expected and len(exported_rows) == len(expected)
    for _, symbol, name, timestamp_count, quote_count, text in exported_rows:
        doc = json.loads(text)
        meta, quotes = doc["meta"] or {}, (doc["indicators"] or {}).get("quote")
        assert (symbol, name) == (
            meta.get("symbol"),
            meta.get("name"),
        ) and "\\u" not in text
        assert [timestamp_count, quote_count] == [
            None if array is None else len(array)
            for array in (doc["timestamp"], quotes)
        ]
    assert {
        key: normalize_json(text)
        for key, text in collect_sorted_rows(steps.serialize_json(spark, data_dir))
    } == expected
    latest_by_symbol = {
        row["meta"]["symbol"]: expected[row["snapshot_id"]]
        for row in source_rows
        if row["meta"] and row["meta"]["symbol"]
    }
    assert {
        symbol: normalize_json(text)
        for symbol, text in collect_sorted_rows(steps.raw_json_sink(spark, data_dir))
    } == latest_by_symbol


def test_handles_time_zone_names_missing_from_java(spark):
    def local_date_at_end_of_epoch_day(zone):
        return F.when(
            dates.is_time_zone(zone),
            dates.local_date(F.lit(86_399), zone).cast("string"),
        )

    local_dates = evaluate(
        spark, ["ROC", "GMT+0", "GMT-0", "GMT+1"], local_date_at_end_of_epoch_day
    )
    assert local_dates == ["1970-01-02", "1970-01-01", "1970-01-01", None]


def test_schema_drift_handles_deep_nesting_without_checkpointing_prices(
    spark, monkeypatch
):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr("tickloom.operators.schema_drift.checkpoint", checkpoint_spy)
    body = make_chart_response({**document("A", [1.5]), "a": [[[[[[{"b": None}]]]]]]})
    drift_df = schema_drift(
        make_df(spark, "chart_responses", [(1, 1, "A", 200, body, None, at(0))])
    )

    drift_rows = collect_sorted_rows(drift_df, "path", "json_type", "documents")
    assert {
        ("indicators.quote[].close[]", "number", 1),
        ("a[][][][][][].b", "null", 1),
    } < set(drift_rows)
    assert [
        collect_sorted_rows(df.filter("value IS NOT NULL").select("path"))
        for df in checkpointed_dfs
    ] == [[("a[][][][]",)], []]


def collect_schema_drift(spark, bodies):
    rows = [
        {"response_id": response_id, "body": body, "fetched_at": at(0)}
        for response_id, body in bodies
    ]
    return collect_sorted_rows(
        schema_drift(make_df(spark, "chart_responses", rows)),
        "path",
        "json_type",
        "documents",
    )


def test_schema_drift_parsed_size_is_independent_of_history_length(spark, monkeypatch):
    body_lengths = []

    def spread_spy(df):
        body_lengths.extend(len(body) for (body,) in collect_sorted_rows(df, "body"))
        return grouping.spread(df)

    monkeypatch.setattr("tickloom.operators.schema_drift.spread", spread_spy)
    drift_rows = collect_schema_drift(
        spark,
        [
            (num_days, make_chart_response(document("A", [1.5] * num_days)))
            for num_days in (10, 20_000)
        ],
    )

    assert ("indicators.quote[].close[]", "number", 2) in drift_rows
    assert body_lengths[0] == body_lengths[1] < 500


def test_schema_drift_detects_mixed_types_in_numeric_arrays(spark):
    literals_by_type = {
        "null": "null",
        "string": '"1,2,3,4"',
        "boolean": "true",
        "array": "[]",
        "object": "{}",
        "number": "1e9999",
    }
    numbers_json = "1,-0, 2.5,\n3E-7,4 ,5,6"
    bodies = [
        RESPONSE_TEMPLATE
        % f'{{"{json_type}":[{numbers_json},{literal},{numbers_json}]}}'
        for json_type, literal in literals_by_type.items()
    ]
    field_names = [",1,2,3,4,", '",1,2,3,4,', "\\", "[1,2,3,4]"]

    expected = {(name, "number", 1) for name in field_names}
    for json_type in literals_by_type:
        expected |= {
            (json_type, "array", 1),
            (f"{json_type}[]", "number", 1),
            (f"{json_type}[]", json_type, 1),
        }
    assert collect_schema_drift(
        spark, enumerate([*bodies, make_chart_response(dict.fromkeys(field_names, 1))])
    ) == sorted(expected)


def test_schema_drift_skips_malformed_json_and_counts_null_and_negative_ids_separately(
    spark,
):
    malformed_literals = [
        "",
        "01",
        "1.",
        ".5",
        "+1",
        "-",
        "1e",
        "1 2",
        "NaN",
        "\f1",
        "\u0661",
        '"',
        "1" * 2_000,
    ]
    bodies = [
        RESPONSE_TEMPLATE % f'{{"bad":[1,2,3,{literal},4,5,6]}}'
        for literal in malformed_literals
    ]
    bodies += [
        RESPONSE_TEMPLATE % '{"bad":1,2,3,4,"b":5}',
        RESPONSE_TEMPLATE % '{"bad":[1,2,3,4,]}',
        RESPONSE_TEMPLATE % '1,2,3,{"bad":1}',
        "",
        None,
    ]
    valid_body = make_chart_response({"a": [1, 2, 3, 4, 5]})
    edge_case_id_rows = [
        (None, valid_body),
        (None, valid_body),
        (-1, valid_body),
        (-1, make_chart_response({"a": [5, 4, 3, 2, None]})),
    ]

    assert collect_schema_drift(spark, [*enumerate(bodies), *edge_case_id_rows]) == [
        ("a", "array", 2),
        ("a[]", "null", 1),
        ("a[]", "number", 2),
    ]
    assert collect_schema_drift(spark, []) == []
