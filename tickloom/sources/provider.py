"""Client for the quote provider.

A transport is a callable that takes a DataFrame of requests (requested_symbol, url) and the headers, and returns
the DataFrame with `status`, `body`, `error` and `fetched_at` added. `HttpTransport` makes live HTTP requests;
`RecordedTransport` replays recorded responses.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.grouping import max_row_per_key

Transport = Callable[[DataFrame, Mapping[str, str]], DataFrame]

RESPONSE_SCHEMA = "requested_symbol string, url string, status int, body string, error string, fetched_at timestamp"

_RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
_URL_SAFE_CHARS = "%/:?&=@+,;$!*'()[]~"


class FetchResult(NamedTuple):
    status: int | None
    body: str | None
    error: str | None
    fetched_at: datetime


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str]:
    """Send a GET request and return (status, body). HTTP error responses are returned rather than raised."""
    request = urllib.request.Request(
        quote(url, safe=_URL_SAFE_CHARS), headers=dict(headers)
    )
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, with at most `tasks * connections_per_task` in flight."""

    tasks: int = 8
    connections_per_task: int = 4
    timeout_seconds: float = 10.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    get: Callable[[str, Mapping[str, str], float], tuple[int | None, str]] = http_get

    def send(self, url: str, headers: Mapping[str, str]) -> FetchResult:
        """Fetch a URL, retrying transport errors and transient HTTP statuses with exponential backoff."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status = body = error = None
            try:
                status, body = self.get(url, headers, self.timeout_seconds)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            if error is None and status not in _RETRY_STATUSES:
                break
        return FetchResult(status, body, error, datetime.now(timezone.utc))

    def __call__(self, requests: DataFrame, headers: Mapping[str, str]) -> DataFrame:
        headers = dict(headers)
        rows_per_batch = 64 * self.connections_per_task

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(self.connections_per_task) as pool:
                for batch in batches:
                    for start in range(0, len(batch), rows_per_batch):
                        chunk = batch.iloc[start : start + rows_per_batch].reset_index(
                            drop=True
                        )
                        results = pool.map(
                            lambda url: self.send(url, headers), chunk["url"]
                        )
                        yield chunk.join(
                            pd.DataFrame(list(results)).astype({"status": "Int32"})
                        )

        return requests.repartition(self.tasks, "requested_symbol").mapInPandas(
            fetch_partition, RESPONSE_SCHEMA
        )


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest response for each requested symbol from a `chart_responses` table."""

    responses: DataFrame

    def __call__(self, requests: DataFrame, headers: Mapping[str, str]) -> DataFrame:
        recorded = self.responses.drop("run_id")
        latest_responses = max_row_per_key(
            recorded, ["requested_symbol"], ["fetched_at", "response_id"]
        )
        error = F.when(F.col("response_id").isNull(), "no answer").otherwise(
            F.col("error")
        )
        return requests.join(latest_responses, "requested_symbol", "left").select(
            "requested_symbol",
            "url",
            "status",
            "body",
            error.alias("error"),
            "fetched_at",
        )


@dataclass(frozen=True)
class Provider:
    """Chart API client, configured with an endpoint, query parameters and a transport."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict)
    interval: str = "1d"
    range: str = "1y"
    transport: Transport = HttpTransport()

    def chart_url(self, symbol: Column) -> Column:
        return F.concat(
            F.lit(self.base_url),
            symbol,
            F.lit(f"?interval={self.interval}&range={self.range}"),
        )

    def chart_requests(self, symbols: DataFrame) -> DataFrame:
        """Build one request per distinct non-null `symbol`, without normalizing it."""
        distinct_symbols = symbols.select("symbol").dropna().distinct()
        return distinct_symbols.select(
            F.col("symbol").alias("requested_symbol"),
            self.chart_url(F.col("symbol")).alias("url"),
        )

    def send(self, requests: DataFrame) -> DataFrame:
        """Return the responses to `requests`. Every action on the result resends them, so materialize it first."""
        return self.transport(requests, self.headers)
