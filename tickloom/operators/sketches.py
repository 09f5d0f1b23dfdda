"""Market-wide estimates from mergeable sketches, which use fixed memory regardless of group size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import (
    MICROS_PER_SECOND,
    month_start,
    period_starts,
    to_utc_date,
    week_start,
)
from tickloom.operators import series
from tickloom.operators.feed import has_bar_key
from tickloom.operators.market import UNKNOWN

# Bounds the quantile rank error to 0.1 percent of the row count.
_QUANTILE_ACCURACY = 1_000
# Retains the 2**14 smallest hashes: distinct counts are exact up to that size, with about 0.8 percent error above it.
_DISTINCT_PRECISION = 14
# Bounds the count error to 3.5 / 10,000 of the row count.
_MAX_TRACKED_SYMBOLS = 10_000
_MAX_REPORTED_SYMBOLS = 1_000
_MIN_REPORTED_SHARE = 0.0015


def _approx_quantiles(
    df: DataFrame,
    keys: list[Column | str],
    value: Column,
    count_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(count_column),
        F.percentile_approx(
            value, list(probabilities.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return aggregated.withColumns(
        {name: F.col("quantiles")[index] for index, name in enumerate(probabilities)}
    ).drop("quantiles")


def estimate_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate quantiles of daily returns across all symbols for each month."""
    probabilities = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    returns = series.returns(series.get_daily_closes(bars))
    return _approx_quantiles(
        returns,
        [month_start("date").alias("month")],
        F.col("daily_return"),
        "return_count",
        probabilities,
    )


def estimate_arrival_delay(updates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Estimate quantiles of update latency in seconds, per UTC quote date and exchange."""
    distinct_updates = (
        updates.dropna(subset=["quoted_at"])
        .select("update_id", "symbol", "quoted_at", "received_at")
        .distinct()
    )
    with_exchange = distinct_updates.join(
        instruments.select("symbol", "exchange_code"), "symbol", "left"
    ).fillna({"exchange_code": UNKNOWN})
    delay = (
        F.unix_micros("received_at") - F.unix_micros("quoted_at")
    ) / MICROS_PER_SECOND
    keys = [to_utc_date("quoted_at").alias("day"), "exchange_code"]
    return _approx_quantiles(
        with_exchange, keys, delay, "updates", {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def estimate_feed_coverage(updates: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per arrival day, week and month. Weeks and months merge the daily sketches."""
    hashes = {
        "symbols": F.xxhash64("symbol"),
        "bars": F.xxhash64("symbol", "timestamp"),
    }
    daily_sketches = (
        updates.filter(has_bar_key())
        .groupBy(to_utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.theta_sketch_agg(value, _DISTINCT_PRECISION).alias(name)
                for name, value in hashes.items()
            ],
        )
    )
    return (
        daily_sketches.select(
            "*", F.inline(period_starts("day", "day", "week", "month"))
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _DISTINCT_PRECISION)
                ).alias(name)
                for name in hashes
            ],
        )
    )


def find_most_frequent_symbols(updates: DataFrame) -> DataFrame:
    """Find heavy hitters per arrival week: every symbol with at least 0.2 percent of rows, and none below 0.1 percent."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("symbol"),
        F.lit(_MAX_REPORTED_SYMBOLS),
        F.lit(_MAX_TRACKED_SYMBOLS),
    )
    by_week = updates.dropna(subset=["symbol"]).groupBy(
        week_start(to_utc_date("received_at")).alias("week_start")
    )
    candidates = by_week.agg(
        F.count("*").alias("week_rows"), top_k.alias("top")
    ).select(
        "week_start", F.inline("top").alias("symbol", "estimated_rows"), "week_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") >= _MIN_REPORTED_SHARE * F.col("week_rows")
    )
