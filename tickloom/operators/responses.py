"""Validation of provider responses: availability checks and document validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import documents
from tickloom.functions.dates import MICROS_PER_SECOND
from tickloom.operators.grouping import (
    max_row_per_key,
    find_hot_keys,
    salted_join,
    spread,
    with_expensive_column,
)

PROVIDER_TIMEOUT_SECONDS = 300
NEWEST = ("fetched_at", "response_id")


def is_valid() -> Column:
    return F.col("verdict") == documents.VALID


def classify_probes(probes: DataFrame) -> DataFrame:
    """Replace each probe's body with a boolean `up` flag. The HTTP status is ignored."""
    return spread(probes).select(
        "probe_id",
        "run_id",
        "probed_at",
        documents.provider_is_up(F.col("body")).alias("up"),
    )


def _compute_run_readiness(probes: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each probed run's `deadline` and its first successful probe by that deadline (`ready`)."""
    per_run = (
        classify_probes(probes)
        .groupBy("run_id")
        .agg(
            (
                F.unix_micros(F.min("probed_at")) + timeout_seconds * MICROS_PER_SECOND
            ).alias("deadline"),
            F.min(F.when(F.col("up"), F.struct("probed_at", "probe_id"))).alias(
                "ready"
            ),
        )
    )
    within_deadline = F.unix_micros("ready.probed_at") <= F.col("deadline")
    return per_run.withColumn("ready", F.when(within_deadline, F.col("ready")))


def get_ready_runs(
    probes: DataFrame, timeout_seconds: int = PROVIDER_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the `run_id` of every run that found the provider available within the timeout."""
    return (
        _compute_run_readiness(probes, timeout_seconds)
        .filter(F.col("ready").isNotNull())
        .select("run_id")
    )


def report_provider_availability(
    runs: DataFrame, probes: DataFrame, timeout_seconds: int = PROVIDER_TIMEOUT_SECONDS
) -> DataFrame:
    """Report, per run, whether and when the provider became available and how many probes were used."""
    is_used = F.when(
        F.col("ready").isNull(), F.unix_micros("probed_at") <= F.col("deadline")
    ).otherwise(F.struct("probed_at", "probe_id") <= F.col("ready"))
    distinct_probes = probes.select("run_id", "probe_id", "probed_at").distinct()
    outcomes = (
        salted_join(
            distinct_probes,
            _compute_run_readiness(probes, timeout_seconds),
            "run_id",
            find_hot_keys(probes, ["run_id"]),
        )
        .groupBy("run_id")
        .agg(
            F.min("ready.probed_at").alias("ready_at"),
            F.count_if(is_used).alias("probes_used"),
        )
    )
    return runs.join(outcomes, "run_id", "left").select(
        "run_id",
        F.col("ready_at").isNotNull().alias("available"),
        "ready_at",
        F.coalesce("probes_used", F.lit(0)).alias("probes_used"),
    )


def with_verdict(df: DataFrame, document: Column, parse_error: Column) -> DataFrame:
    """Add `symbol`, `timestamp`, `indicators`, `verdict` and `bar_count` for a parsed document.

    `parse_error` is the verdict for rows with no document to validate, and null for all other rows.
    """
    symbol = document["meta"]["symbol"]
    timestamp = document["timestamp"]
    quotes = document["indicators"]["quote"]
    validated = df.withColumns(
        {
            "symbol": symbol,
            "timestamp": timestamp,
            "indicators": document["indicators"],
            "verdict": F.coalesce(
                parse_error, documents.verdict(symbol, timestamp, quotes)
            ),
        }
    )
    bar_count = documents.bar_count(F.col("timestamp"), F.col("indicators.quote"))
    return validated.withColumn("bar_count", F.when(is_valid(), bar_count))


def parse_and_validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's `body` and add its document fields and verdict, regardless of HTTP status."""
    body, parsed = F.col("body"), F.col("_parsed")
    parse_error = (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(~parsed["well_formed"], "not_json")
        .when(parsed["document"].isNull(), "no_result")
    )
    parsed_responses = with_expensive_column(
        spread(responses), "_parsed", documents.parse_response(body)
    )
    return with_verdict(parsed_responses, parsed["document"], parse_error).drop(
        "_parsed"
    )


def with_response_symbol(responses: DataFrame) -> DataFrame:
    """Add the `symbol` reported in the response body, or null if there is none."""
    return with_expensive_column(
        spread(responses), "symbol", documents.response_symbol(F.col("body"))
    )


def deduplicate_usable_responses(
    responses: DataFrame, is_usable: Column, *extra_keys: str
) -> DataFrame:
    """Keep the latest usable response per `symbol` and `extra_keys`, plus every unusable response.

    A single aggregation handles both, so bodies are parsed once and superseded responses are dropped before
    the shuffle. The `usable` output column distinguishes the two kinds of row.
    """
    keyed = responses.withColumns(
        {
            "usable": is_usable,
            "_symbol": F.when(is_usable, F.col("symbol")),
            "_response": F.when(~is_usable, F.col("response_id")),
        }
    )
    return max_row_per_key(keyed, ["_symbol", "_response", *extra_keys], NEWEST).drop(
        "_symbol", "_response"
    )


def report_runs(
    runs: DataFrame, watchlists: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the delivered, failed and unanswered watchlist symbols for each run that has responses."""
    calls = (
        parse_and_validate_responses(
            responses.select("response_id", "run_id", "requested_symbol", "body")
        )
        .select(
            "response_id",
            "run_id",
            F.col("requested_symbol").alias("symbol"),
            is_valid().alias("valid"),
        )
        .distinct()
    )
    symbol_results = calls.groupBy("run_id", "symbol").agg(
        F.count("*").alias("calls"), F.max("valid").alias("valid")
    )
    # Derive unanswered counts from the watchlist size to avoid expanding each run to one row per list member.
    members = watchlists.dropna(subset=["symbol"]).distinct()
    list_sizes = members.groupBy("list_id").agg(F.count("*").alias("expected"))
    per_run = (
        symbol_results.join(runs.select("run_id", "list_id"), "run_id")
        .join(members.withColumn("listed", F.lit(True)), ["list_id", "symbol"], "left")
        .groupBy("run_id", "list_id")
        .agg(
            F.count_if(F.col("listed") & F.col("valid")).alias("delivered"),
            F.count_if(F.col("listed") & ~F.col("valid")).alias("failed"),
            F.sum("calls").alias("calls"),
        )
    )
    expected = F.coalesce("expected", F.lit(0))
    return per_run.join(list_sizes, "list_id", "left").select(
        "run_id",
        "list_id",
        expected.alias("expected"),
        "delivered",
        "failed",
        (expected - F.col("delivered") - F.col("failed")).alias("unanswered"),
        "calls",
        (F.col("delivered") == expected).alias("succeeded"),
    )
