"""Test provider requests using local files or stub functions. No test opens a network connection."""

import io
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from tests.support import (
    API_DOWN_BODY,
    API_UP_BODY,
    document,
    make_chart_response,
    make_df,
    inject_before_next_call,
    collect_sorted_rows,
)
from tickloom.plans import refresh
from tickloom.plans.fetching import FetchRun
from tickloom.session import s3a_settings
from tickloom.sources.provider import HttpTransport, Provider, http_get


def test_fetch_deduplicates_symbols_and_records_failures_as_rows(spark, root, tmp_path):
    log_path = str(tmp_path / "requests")

    def fake_get(url, headers, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        if "BROKEN" in url:
            raise TimeoutError("too slow")
        return (503, "busy") if "BUSY" in url else (404, headers["Accept"])

    transport = HttpTransport(tasks=2, attempts=2, backoff_seconds=0, get=fake_get)
    provider = Provider(
        "https://quotes.invalid/", {"Accept": "json"}, "1wk", "5y", transport
    )
    watchlists_df = make_df(
        spark, "watchlists", [(1, "A"), (2, "A"), (1, "BROKEN"), (1, "BUSY"), (1, None)]
    )

    responses_df = FetchRun(spark, root).fetch(watchlists_df, provider)
    assert collect_sorted_rows(
        responses_df, "requested_symbol", "status", "body", "error"
    ) == [
        ("A", 404, "json", None),
        ("BROKEN", None, None, "TimeoutError: too slow"),
        ("BUSY", 503, "busy", None),
    ]
    assert responses_df.dropna(subset=["fetched_at"]).count() == 3
    expected_urls = [
        f"https://quotes.invalid/{symbol}?interval=1wk&range=5y"
        for symbol in ("A", "BROKEN", "BROKEN", "BUSY", "BUSY")
    ]
    assert sorted(Path(log_path).read_text().split()) == expected_urls


def test_restart_requests_only_symbols_without_valid_stored_response(
    spark, root, tmp_path
):
    log_path = tmp_path / "requests"
    bodies = {f"S{i}": make_chart_response(document("X", [1.0])) for i in range(30)}

    def fake_get(url, headers, timeout):
        symbol = url.removeprefix("q:").partition("?")[0]
        with open(log_path, "a") as log_file:
            log_file.write(f"{symbol}\n")
        return 500, bodies.get(symbol, "{}")

    def run_fetch(run_name, transport=HttpTransport(tasks=1, attempts=1, get=fake_get)):
        log_path.write_text("")
        symbols_df = make_df(
            spark,
            "symbol string",
            [(symbol,) for symbol in [*bodies, "BAD", "BAD", None]],
        )
        report_df = FetchRun(spark, root, run_name).fetch(
            symbols_df, Provider("q:", transport=transport), wave_symbols=16
        )
        return collect_sorted_rows(report_df, "requested_symbol", "action"), sorted(
            log_path.read_text().split()
        )

    def fail_after_first_batch(requests, headers):
        if log_path.read_text():
            raise InterruptedError
        return HttpTransport(tasks=1, attempts=1, get=fake_get)(requests, headers)

    with pytest.raises(InterruptedError):
        run_fetch("monday", fail_after_first_batch)
    stored_symbols = set(log_path.read_text().split()) - {"BAD"}
    expected_actions = [
        ("BAD", "failed"),
        *sorted(
            (symbol, "kept" if symbol in stored_symbols else "fetched")
            for symbol in bodies
        ),
    ]
    assert 0 < len(stored_symbols) < len(bodies) and run_fetch("monday") == (
        expected_actions,
        sorted({"BAD", *bodies} - stored_symbols),
    )
    assert run_fetch("monday") == (
        [("BAD", "failed"), *[(symbol, "kept") for symbol in sorted(bodies)]],
        ["BAD"],
    )
    assert run_fetch("tuesday")[1] == sorted(["BAD", *bodies])
    with pytest.raises(ValueError, match="name"):
        FetchRun(spark, root, "../*")


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(request, timeout):
        assert (
            request.full_url == "https://quotes.invalid/%5EI%20%C3%89=X?range=1y"
            and request.get_header("Accept") == "json"
        )
        raise urllib.error.HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO("é".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get(
        "https://quotes.invalid/^I É=X?range=1y", {"Accept": "json"}, 1
    ) == (404, "é")


def test_concurrent_attempts_yield_one_response_per_symbol(spark, root, monkeypatch):
    def make_provider(*known_symbols):
        responses = {
            f"/{s}?interval=1d&range=1y": (200, make_chart_response(document(s, [1.0])))
            for s in known_symbols
        }
        return Provider(
            "/",
            transport=HttpTransport(
                tasks=1, get=lambda url, *_: responses.get(url, (404, "none"))
            ),
        )

    symbols_df = make_df(spark, "symbol string", [(symbol,) for symbol in "ABCD"])
    restart_reports = []
    restarted_run = FetchRun(spark, root, "monday")
    inject_before_next_call(
        monkeypatch,
        Provider,
        "send",
        lambda: restart_reports.append(
            restarted_run.fetch(symbols_df, make_provider("B", "C"))
        ),
    )
    slow_report_df = FetchRun(spark, root, "monday").fetch(
        symbols_df, make_provider("A", "B")
    )

    assert collect_sorted_rows(
        restart_reports[0].filter("action = 'fetched'"), "requested_symbol"
    ) == [("B",), ("C",)]
    assert [
        action
        for _, action in collect_sorted_rows(
            slow_report_df, "requested_symbol", "action"
        )
    ] == [*["fetched"] * 3, "failed"]
    assert collect_sorted_rows(
        restarted_run.responses(), "requested_symbol", "attempt"
    ) == [("A", 1), ("B", 2), ("C", 2), ("D", 2)]
    assert collect_sorted_rows(restarted_run.remaining(symbols_df)) == [("D",)]


def test_fetch_times_out_when_provider_stays_down(spark, root):
    provider = Provider(
        "https://quotes.invalid/",
        transport=HttpTransport(tasks=1, get=lambda *_: (200, API_DOWN_BODY)),
    )
    with pytest.raises(refresh.ProviderDownError):
        refresh.fetch_when_available(
            make_df(spark, "symbol string", [("A",)]),
            provider,
            root,
            patience_seconds=1,
            probe_interval_seconds=0.5,
        )


@pytest.fixture
def refresh_options(table_name, root, tmp_path):
    """Return CLI options that point the refresh command at a provider backed by local files."""
    (tmp_path / "chart-").write_text(API_UP_BODY)
    for symbol, closes in {"^A": [1.0, 2.0], "B": [3.0]}.items():
        (tmp_path / f"chart-{symbol}?interval=1d&range=1y").write_text(
            make_chart_response(document(symbol, closes))
        )
    return [
        "--base-url",
        f"file://{tmp_path}/chart-",
        "--attempts",
        "1",
        "--root",
        root,
        "--table",
        table_name,
    ]


def test_s3a_settings_have_no_default_credentials():
    settings = s3a_settings("http://store.invalid:9000")
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert not [name for name in settings if name.endswith(".key")]
