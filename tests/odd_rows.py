"""A small synthetic dataset in which nearly every row has a data quality issue."""

import json
import random
from datetime import date, timedelta

from tests.support import (
    SECONDS_PER_DAY,
    API_DOWN_BODY,
    API_UP_BODY,
    at,
    document,
    make_chart_response,
)

SYMBOLS = ["^ZQX", "0700", "A/B", "AAABBB=X", "É 🜁", "a%41", "b", "B ", "_X", "Ａ"]
NAN, INFINITY = float("nan"), float("inf")
FIRST_DAY = date(2024, 1, 1)
HEADER = "timestamp,close,high,low,open,volume,date"


def market_open_timestamp(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY + 52_200


def _maybe_edge_case(rng: random.Random, value, *edge_cases, share=0.06):
    return rng.choice(edge_cases) if rng.random() < share else value


def _random_bar_values(rng: random.Random, close: float) -> tuple:
    prices = [
        _maybe_edge_case(
            rng, price, None, NAN, INFINITY, 0.0, -1.0, price * 100, share=0.03
        )
        for price in (close, close + 1, close - 1, close)
    ]
    return (*prices, _maybe_edge_case(rng, rng.randrange(3) * 100, None, -1))


def _make_warehouse_rows(rng: random.Random) -> list[tuple]:
    days = [FIRST_DAY + timedelta(3 * step) for step in range(140)]
    market_moves = [rng.choice([-1, 0, 1]) for _ in days]
    rows = []
    for i, symbol in enumerate([*SYMBOLS, "", None, "UNLISTED"]):
        close = 60.0
        for day, move in zip(days, market_moves):
            close += (
                0
                if 30 < day.toordinal() % 200 < 55
                else move if i < 5 else rng.choice([-1, 0, 1])
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                timestamp = _maybe_edge_case(
                    rng,
                    market_open_timestamp(day),
                    None,
                    market_open_timestamp(day) + 60,
                    market_open_timestamp(day) + 40_000,
                )
                rows.append(
                    (
                        timestamp,
                        *_random_bar_values(rng, close),
                        _maybe_edge_case(rng, day, None, share=0.02),
                        symbol,
                    )
                )
    rows += [
        (market_open_timestamp(day), 5.0, 5.0, 5.0, 5.0, 0, day, "FLAT") for day in days
    ]
    rows += [(-1, 2.0, 2.0, 2.0, 2.0, 1, date(1969, 12, 31), "ONCE"), (None,) * 8]
    return rows + rng.sample(rows, 60)


def _make_update_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(700):
        issued_seconds = rng.randrange(60) * 3_600 * rng.choice([1, 4])
        timestamp = _maybe_edge_case(
            rng,
            market_open_timestamp(date(2025, 2, 26) + timedelta(rng.randrange(7))),
            None,
            -1,
            market_open_timestamp(date(2025, 2, 27)) + 5,
        )
        symbol = _maybe_edge_case(rng, rng.choice(["^ZQX"] * 4 + SYMBOLS), None, "")
        values = rng.choice(
            [
                _random_bar_values(rng, rng.choice([1.5, 60.0, 9e9])),
                (NAN, None, 1.0, 1.0, 7),
                (3.0, 3.0, 3.0, 3.0, None),
            ]
        )
        delay_seconds = rng.choice([-5, 0, 0.25, 3_600, 3_600.5, 400_000])
        rows.append(
            (
                update_id * 7 % 701,
                symbol,
                timestamp,
                *values,
                _maybe_edge_case(rng, at(issued_seconds), None),
                at(issued_seconds + delay_seconds),
            )
        )
    return rows + rng.sample(rows, 40)


def _make_dirty_document(rng: random.Random, symbol) -> dict:
    factor = rng.choice([1, 1, 1, 0.25])
    start = rng.randrange(3)
    doc = document(
        symbol,
        [factor * (10.5 + day) for day in range(start, start + 26)],
        first=rng.choice([-10, 19_000]) * SECONDS_PER_DAY + start * SECONDS_PER_DAY,
    )
    (quote,) = doc["indicators"]["quote"]
    match rng.randrange(16):
        case 0:
            quote["close"] = quote["close"][:-3]
        case 1:
            doc["timestamp"] = doc["timestamp"][:-2]
        case 2:
            doc["timestamp"][3:6] = [None, doc["timestamp"][9], doc["timestamp"][8] + 5]
        case 3:
            quote["volume"][2] = quote["close"][4] = None
        case 4:
            doc["indicators"]["quote"] = rng.choice(
                [[], None, [None], [quote, quote], [quote, {**quote, "low": None}]]
            )
        case 5:
            doc = document(symbol, [])
        case 6:
            doc[rng.choice(["meta", "timestamp", "indicators"])] = None
    return doc


def _make_json_document(rng: random.Random, symbol) -> dict:
    doc = {
        "extra": [[1, {"deep": None}], "x", True],
        **_make_dirty_document(rng, symbol),
    }
    quotes = (doc["indicators"] or {}).get("quote")
    if quotes and quotes[0] and quotes[0]["close"] and rng.random() < 0.3:
        field, value = rng.choice(
            [
                ("volume", 3.0),
                ("close", "12.5"),
                ("open", "NaN"),
                ("low", 1e-5),
                ("high", 7),
                ("high", [1]),
            ]
        )
        quotes[0][field][0] = value
    return doc


def _make_response_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in range(150):
        symbol = rng.choice(["^ZQX"] * 3 + SYMBOLS)
        doc = _make_json_document(
            rng, _maybe_edge_case(rng, symbol, None, "", 700, "RENAMED", share=0.1)
        )
        body = rng.choice(
            [make_chart_response(doc)] * 6
            + [
                make_chart_response(doc, {"timestamp": "x"}),
                json.dumps(
                    json.loads(make_chart_response(doc)), indent=1, ensure_ascii=False
                ),
            ]
        )
        body = _maybe_edge_case(
            rng,
            body,
            None,
            "",
            "<html>",
            body[:-4],
            body + "}",
            make_chart_response(),
            make_chart_response(None),
            make_chart_response(5),
            "[]",
            share=0.2,
        )
        rows.append(
            (
                response_id * 11 % 151,
                rng.randrange(9),
                symbol,
                rng.choice([200, 500, None]),
                body,
                None,
                at(rng.randrange(40) * 30),
            )
        )
    renames = [
        ("OLD1", "OLD2"),
        ("OLD2", "OLD3"),
        ("OLD3", "OLD4"),
        ("OLD4", "GONE"),
        ("INTO", "LOOP1"),
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
    ]
    rows += [
        (
            200 + i,
            1,
            old,
            200,
            make_chart_response({"meta": {"symbol": new}}),
            None,
            at(0),
        )
        for i, (old, new) in enumerate(renames)
    ]
    return rows + rng.sample(rows, 10)


def _probes(rng: random.Random) -> list[tuple]:
    bodies = [
        API_UP_BODY,
        API_UP_BODY,
        API_DOWN_BODY,
        None,
        "",
        '{"finance":{"result":"null"}}',
        '{"finance":{}}',
        '{"Finance":{"result":null}}',
        API_UP_BODY[:-1],
        API_UP_BODY + "x",
        "null",
    ]
    rows = [
        (
            i * 13 % 97,
            rng.randrange(1, 11),
            at(rng.choice([0, 30, 300, 300.5, 600, 900])),
            200,
            rng.choice(bodies),
        )
        for i in range(90)
    ]
    return rows + rng.sample(rows, 10)


def _make_object_rows(rng: random.Random) -> list[tuple]:
    valid_lines = [
        "1,2.5,1.0E-5,+3,.5,-7,2024-02-29",
        ",,,,,,",
        "9223372036854775807,1.,1e3,0,0,0,1969-12-31",
        "",
    ]
    malformed_lines = [
        "1,2,3,4,5,3.0,2024-01-02",
        "1,2,3,4,5,6,2023-02-29",
        "9223372036854775808,,,,,,",
        "1,NaN,x,,,,",
        " ",
        ",,,,,,,",
        HEADER,
        ',"1",,,,,',
        ",,,,,,2024-01-02\r\r",
    ]
    files = {
        "stray.csv": "x",
        "/prices.json": "{}",
        "/formatted_prices/a.csv": "",
        "EMPTY/formatted_prices/a.csv": "",
        "Z/formatted_prices/a.CSV": "x",
    }
    for i, symbol in enumerate([*SYMBOLS, "ORPHAN", "FLAT"]):
        text = json.dumps(
            _make_json_document(rng, rng.choice([symbol, "OTHER"])),
            indent=rng.choice([None, 1]),
        )
        files[f"{symbol}/prices.json"] = _maybe_edge_case(
            rng, text, "", text[:-1], f"[{text}]", text + text, share=0.3
        )
        for name in rng.sample(
            ["part-0.csv", "_1.csv", "deep/er/2.csv", "3.csv.bak", "_SUCCESS"], 3
        ):
            lines = [
                rng.choice([HEADER, HEADER, "", valid_lines[0]]),
                *rng.choices(
                    valid_lines + malformed_lines * (i % 3 == 0),
                    k=rng.choice([0, 6, 12]),
                ),
            ]
            files[f"{symbol}/formatted_prices/{name}"] = rng.choice(
                ["\n", "\r\n"]
            ).join(lines) + rng.choice(["", "\n"])
    return [(key, at(rng.randrange(3)), content) for key, content in files.items()]


def _make_snapshot_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(90):
        symbol = _maybe_edge_case(rng, rng.choice(["^ZQX"] * 4 + SYMBOLS[:5]), None, "")
        doc, fetched_at = _make_dirty_document(rng, symbol), at(rng.randrange(30) * 400)
        for quote in (doc["indicators"] or {}).get("quote") or []:
            if quote and quote["close"] and rng.random() < 0.3:
                quote["close"][1] = NAN
        rows += [
            {
                "snapshot_id": i * 17 % 91 * 4 + copy_index,
                "fetched_at": fetched_at,
                **doc,
            }
            for copy_index in range(rng.choice([1, 1, 3]))
        ]
    return rows


def tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    calendar = [FIRST_DAY + timedelta(day) for day in range(430)]
    return {
        "exchanges": [
            ("N", "North", "America/New_York", "N"),
            ("S", "South", "Pacific/Auckland", "S"),
            ("C", "Closed", "Asia/Tokyo", "C"),
        ],
        "trading_days": [
            (code, day)
            for code in ("N", "S", "?")
            for day in calendar + calendar[::5]
            if day.weekday() < 5
        ],
        "instruments": [
            (
                symbol,
                None,
                _maybe_edge_case(rng, rng.choice("NS"), None, "n", "C", "?", share=0.3),
                "equity",
                rng.choice(["retail", "unknown", None]),
                rng.choice(
                    [
                        None,
                        FIRST_DAY,
                        date(2020, 6, 1),
                        date(2025, 1, 31),
                        date(2025, 2, 1),
                    ]
                ),
                _maybe_edge_case(
                    rng, None, date(2025, 1, 31), date(2025, 2, 1), share=0.2
                ),
            )
            for symbol in [*SYMBOLS, "B", "FLAT", "ONCE", "NEVER"]
        ],
        "watchlists": [
            (
                i % 4,
                rng.choice(
                    [
                        *SYMBOLS,
                        "FLAT",
                        "ONCE",
                        "NEVER",
                        " b ",
                        "flat",
                        "\tB",
                        " ",
                        "",
                        None,
                    ]
                ),
            )
            for i in range(60)
        ]
        + [(7, None)],
        "fetch_runs": [
            (run_id, run_id % 8, "scheduled", at(rng.randrange(50) * 7_200))
            for run_id in range(10)
        ],
        "health_probes": _probes(rng),
        "chart_responses": _make_response_rows(rng),
        "bucket_objects": _make_object_rows(rng),
        "price_snapshots": _make_snapshot_rows(rng),
        "warehouse_bars": _make_warehouse_rows(rng),
        "bar_updates": _make_update_rows(rng),
    }
