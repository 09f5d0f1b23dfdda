"""Streaming tables built from the provider's health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import MICROS_PER_SECOND, time_bucket, to_utc_date
from tickloom.operators import ordered
from tickloom.operators.responses import classify_probes
from tickloom.sinks.tables import (
    VersionedTable,
    partition_by_days,
    partition_by_month,
    cached,
)
from tickloom.streaming.base import StreamingTable

_OUTAGE_MIN_PROBES = 5
_OUTAGE_PERCENT_DOWN = 80
_DAYS_PER_PARTITION = 7
_TIME_BUCKET_SECONDS = 10
_RESPONSE_COLUMNS = ("response_id", "run_id", "requested_symbol", "fetched_at")


class ProviderHealth(StreamingTable):
    """Counts of probes, failures and affected runs over 15-minute windows that slide every 5 minutes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        super().__init__(spark, name, root)
        self.windows = self._table(
            "window_start timestamp, probes bigint, down bigint, runs_affected bigint, outage boolean",
            partition_by_month(to_utc_date("window_start"), ("window_start",)),
        )

    def prepare(self, probes: DataFrame) -> DataFrame:
        def assign_windows(df: DataFrame) -> DataFrame:
            windowed = df.withColumn(
                "window", F.window("probed_at", "15 minutes", "5 minutes")
            )
            return windowed.select(
                F.col("window.start").alias("window_start"), "run_id", "up"
            )

        # Structured Streaming doesn't support distinct counts. Instead, one branch deduplicates probes, the other
        # deduplicates affected runs per window, and a single aggregation over their union counts both.
        classified = classify_probes(probes)
        unique_probes = assign_windows(classified.dropDuplicates(["probe_id"])).drop(
            "run_id"
        )
        affected_runs = (
            assign_windows(classified.filter(~F.col("up"))).drop("up").dropDuplicates()
        )
        counts = (
            unique_probes.unionByName(affected_runs, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                F.count("up").alias("probes"),
                F.count_if(~F.col("up")).alias("down"),
                F.count("run_id").alias("runs_affected"),
            )
        )
        exceeds_failure_threshold = 100 * F.col("down") > _OUTAGE_PERCENT_DOWN * F.col(
            "probes"
        )
        return counts.withColumn(
            "outage",
            (F.col("probes") >= _OUTAGE_MIN_PROBES) & exceeds_failure_threshold,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch, ["window_start"])

    def read(self) -> DataFrame:
        return self.windows.read()


class GatedResponses(StreamingTable):
    """As-of join of each response to its run's latest successful probe within the preceding `valid_seconds`.

    A stream-stream outer join requires watermarks and would pair every probe in a run with every response.
    Instead, both inputs are stored in weekly partitions. Each micro-batch recomputes the as-of join for the runs it
    contains and writes only the responses that are new or whose match has changed.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, valid_seconds: int = 600
    ) -> None:
        super().__init__(spark, name, root)
        if valid_seconds > _DAYS_PER_PARTITION * 86_400:
            raise ValueError(
                f"A probe can't be valid for more than {_DAYS_PER_PARTITION} days"
            )
        self.valid_micros = valid_seconds * MICROS_PER_SECOND
        self.probes = self._table(
            "probe_id bigint, run_id bigint, probed_at timestamp",
            partition_by_days(to_utc_date("probed_at"), _DAYS_PER_PARTITION),
            "_probes",
        )
        matches = self._table(
            "response_id bigint, run_id bigint, requested_symbol string, gated boolean, probe_id bigint,"
            " probed_at timestamp, fetched_at timestamp",
            partition_by_days(to_utc_date("fetched_at"), _DAYS_PER_PARTITION),
        )
        # The matched probe serves as the row version, since new probes can only move a match forward.
        self.responses = VersionedTable(
            matches, ["response_id"], ["probed_at", "probe_id"]
        )

    def prepare(self, responses: DataFrame, probes: DataFrame) -> DataFrame:
        successful_probes = classify_probes(probes).filter("up").drop("up")
        return responses.select(*_RESPONSE_COLUMNS).unionByName(
            successful_probes, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Duplicate probes match the same responses, so this append is safe to replay.
            self.probes.append(batch.dropna(subset=["probe_id"]))
            expiry = F.timestamp_micros(F.unix_micros("probed_at") + self.valid_micros)
            affected_times = F.explode(
                F.array_compact(F.array("fetched_at", "probed_at", expiry))
            )
            affected_partitions = self.responses.stored.partitions_of(
                batch.select(affected_times.alias("fetched_at"))
            )
            if affected_partitions:
                runs = batch.select("run_id").distinct()
                existing = self.responses.stored.read_partitions(
                    affected_partitions
                ).join(runs, "run_id", "left_semi")
                incoming = batch.dropna(subset=["response_id"]).select(
                    *_RESPONSE_COLUMNS
                )
                probes = self.probes.read_partitions(
                    affected_partitions | {period - 1 for period in affected_partitions}
                )
                matches = self._match(
                    existing.select(*_RESPONSE_COLUMNS).union(incoming).distinct(),
                    probes.join(runs, "run_id", "left_semi"),
                )
                self.responses.put(matches.subtract(existing.select(*matches.columns)))

    def _match(self, responses: DataFrame, probes: DataFrame) -> DataFrame:
        # Probes have a null response_id, so they sort before responses with the same timestamp.
        events = responses.unionByName(probes, allowMissingColumns=True)
        timeline = events.withColumn("at", F.coalesce("fetched_at", "probed_at"))
        probe = F.when(F.col("probe_id").isNotNull(), F.struct("probed_at", "probe_id"))
        forward_filled = ordered.with_running_aggregates(
            timeline,
            ["run_id"],
            ["at", "response_id"],
            time_bucket("at", _TIME_BUCKET_SECONDS),
            latest=ordered.max_before(probe),
        )
        has_valid_probe = F.coalesce(
            F.unix_micros("at") - F.unix_micros("latest.probed_at")
            <= self.valid_micros,
            F.lit(False),
        )
        match = F.when(has_valid_probe, F.col("latest"))
        return forward_filled.dropna(subset=["response_id"]).select(
            *_RESPONSE_COLUMNS,
            has_valid_probe.alias("gated"),
            match["probe_id"].alias("probe_id"),
            match["probed_at"].alias("probed_at"),
        )

    def read(self) -> DataFrame:
        return self.responses.read().drop("fetched_at")

    def compact(self) -> None:
        self.responses.compact()
