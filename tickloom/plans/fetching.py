"""Resumable fetching: a named run persists responses incrementally, and a restart requests only the remaining symbols.

<root>/responses/run=<name>/attempt=<n>/wave=<name>/   responses and failures for one wave (batch) of requests
"""

from __future__ import annotations

import itertools
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.documents import response_symbol
from tickloom.scratch import materialize, generate_unique_name
from tickloom.sources import files
from tickloom.sources.provider import RESPONSE_SCHEMA, Provider

# Each wave is a separate Spark job. At this cap, an interruption loses at most 1% of a run's requests.
_MAX_WAVES = 100


def _is_usable() -> Column:
    return response_symbol(F.col("body")).isNotNull()


def _select_best_responses(stored: DataFrame, attempts: list[int]) -> DataFrame:
    """Deduplicate `stored` to one row per symbol, parsing bodies only for symbols requested after a restart."""
    if len(attempts) < 2:
        return stored
    retried_symbols = materialize(
        stored.filter(F.col("attempt") > attempts[0]).select("requested_symbol")
    )
    candidates = stored.join(retried_symbols, "requested_symbol", "left_semi").groupBy(
        "requested_symbol"
    )
    best_attempts = materialize(
        candidates.agg(
            F.max(F.struct(_is_usable(), "attempt"))["attempt"].alias("best")
        )
    )
    is_best = F.col("best").isNull() | (F.col("attempt") == F.col("best"))
    return (
        stored.join(best_attempts, "requested_symbol", "left")
        .filter(is_best)
        .drop("best")
    )


class FetchRun:
    """A resumable fetch run under `root` whose only state is its stored responses. Omit `name` to start a new run.

    A response is usable if its first result contains a symbol, regardless of status. Attempts may overlap, e.g. when
    a scheduler restarts a slow run. Both may then request the same symbol, but only one response is returned for it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.name = generate_unique_name() if name is None else name
        if not re.fullmatch(r"[\w.-]+", self.name, re.ASCII):
            raise ValueError(
                f"A run's name is made of letters, digits, dots, dashes and underscores, unlike {name!r}"
            )
        self.folder = f"{root}/responses/run={self.name}"

    def _stored(self) -> tuple[DataFrame, list[int]]:
        """Return the responses of all completed waves with their `attempt`, and the sorted attempt numbers."""
        success_markers = files.matching(
            self.spark, f"{self.folder}/attempt=*/wave=*/_SUCCESS"
        )
        wave_paths = [marker.rpartition("/")[0] for marker in success_markers]
        attempts = sorted(
            {int(path.rsplit("/", 2)[1].partition("=")[2]) for path in wave_paths}
        )
        return (
            self.spark.read.schema(f"{RESPONSE_SCHEMA}, attempt int").parquet(
                *wave_paths
            ),
            attempts,
        )

    def remaining(self, symbols: DataFrame) -> DataFrame:
        """Return the distinct non-null symbols that have no usable response in this run."""
        stored, _ = self._stored()
        fetched_symbols = stored.filter(_is_usable()).select(
            F.col("requested_symbol").alias("symbol")
        )
        return (
            symbols.select("symbol")
            .dropna()
            .distinct()
            .join(fetched_symbols, "symbol", "left_anti")
        )

    def responses(self) -> DataFrame:
        """Return each symbol's latest usable response, falling back to its latest failure, with its `attempt`."""
        return _select_best_responses(*self._stored())

    def _begin_attempt(self, last_attempt: int) -> int:
        """Reserve an attempt number that is unique within this run."""
        candidates = itertools.count(last_attempt + 1)
        return next(
            n
            for n in candidates
            if files.create_if_absent(
                self.spark, f"{self.folder}/attempt={n}/_BEGUN", ""
            )
        )

    def fetch(
        self, symbols: DataFrame, provider: Provider, wave_symbols: int | None = None
    ) -> DataFrame:
        """Request each of the `remaining` symbols once, and return the `responses` for all `symbols`.

        If `wave_symbols` is set, requests are sent in waves of about that size, each persisted before the next starts.
        The result replaces `attempt` with an `action` column: "kept" if reused from an earlier attempt, "fetched" if
        usable, "failed" if unusable, and "unanswered" if no response was received.
        """
        _, previous_attempts = self._stored()
        attempt = self._begin_attempt(max(previous_attempts, default=0))
        num_waves = 1
        requests = provider.chart_requests(
            self.remaining(symbols) if previous_attempts else symbols
        )
        if wave_symbols:
            requests = materialize(requests)
            num_waves = min(math.ceil(requests.count() / wave_symbols), _MAX_WAVES)
        for wave in range(num_waves):
            batch = provider.send(
                requests.filter(
                    F.pmod(F.xxhash64("requested_symbol"), F.lit(num_waves)) == wave
                )
            )
            wave_path = f"{self.folder}/attempt={attempt}/wave={generate_unique_name()}"
            batch.withColumn("attempt", F.lit(attempt)).write.parquet(wave_path)

        stored, attempts = self._stored()
        responses = _select_best_responses(stored, attempts)
        if attempts != [attempt]:
            requested_symbols = symbols.select(
                F.col("symbol").alias("requested_symbol")
            ).distinct()
            responses = responses.join(
                materialize(requested_symbols), "requested_symbol", "left_semi"
            )
        action = F.when(F.col("attempt") < attempt, "kept").when(
            F.col("fetched_at").isNull(), "unanswered"
        )
        return responses.withColumn(
            "action", action.when(_is_usable(), "fetched").otherwise("failed")
        ).drop("attempt")
