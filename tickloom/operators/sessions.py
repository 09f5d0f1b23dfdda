"""Alignment of bars with their exchange's time zone and trading calendar.

Joins to the instruments table have no broadcast hint because the table grows with the data. Spark
broadcasts it automatically while it is small, and otherwise splits skewed symbol partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import is_time_zone, local_date
from tickloom.functions.prices import is_valid_price
from tickloom.operators.grouping import (
    max_row_per_step,
    find_hot_keys,
    with_expensive_column,
)


def _with_time_zone(
    bars: DataFrame, instruments: DataFrame, exchanges: DataFrame, how: str
) -> DataFrame:
    """Join each bar to its symbol's `exchange_code` and that exchange's `time_zone`."""
    time_zones = exchanges.filter(is_time_zone("time_zone")).select(
        "exchange_code", "time_zone"
    )
    return bars.join(instruments.select("symbol", "exchange_code"), "symbol", how).join(
        time_zones, "exchange_code", how
    )


def compute_exchange_local_dates(
    bars: DataFrame, instruments: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Compare each bar's stored date with its date in the exchange's time zone, falling back to UTC."""
    bars_with_tz = _with_time_zone(bars, instruments, exchanges, "left").fillna(
        {"time_zone": "UTC"}
    )
    bar_dates = bars_with_tz.select(
        "symbol",
        "timestamp",
        "time_zone",
        local_date("timestamp", F.col("time_zone")).alias("local_date"),
        F.col("date").alias("stored_date"),
    )
    return bar_dates.withColumn("differs", F.col("local_date") != F.col("stored_date"))


def _build_session_calendar(trading_days: DataFrame) -> DataFrame:
    """Number each exchange's distinct trading days as `session` and add the previous and next trading day."""
    window = Window.partitionBy("exchange_code").orderBy("trade_date")
    return trading_days.distinct().withColumns(
        {
            "session": F.row_number().over(window),
            "day_before": F.lag("trade_date").over(window),
            "day_after": F.lead("trade_date").over(window),
        }
    )


def _get_covered_sessions(
    bars: DataFrame,
    instruments: DataFrame,
    exchanges: DataFrame,
    trading_days: DataFrame,
    value_columns: list[str],
) -> DataFrame:
    """Return the maximum bar by `value_columns` per symbol and session with a valid close, with its calendar columns."""
    bars_with_tz = _with_time_zone(
        bars.filter(is_valid_price("close")), instruments, exchanges, "inner"
    )
    dated_bars = with_expensive_column(
        bars_with_tz, "trade_date", local_date("timestamp", F.col("time_zone"))
    )
    calendar = _build_session_calendar(trading_days)
    session_bars = dated_bars.join(calendar, ["exchange_code", "trade_date"]).select(
        "symbol", *calendar.columns, *value_columns
    )
    return max_row_per_step(
        session_bars,
        "symbol",
        "session",
        value_columns,
        find_hot_keys(bars, ["symbol"]),
    )


def find_missing_sessions(
    bars: DataFrame,
    instruments: DataFrame,
    exchanges: DataFrame,
    trading_days: DataFrame,
) -> DataFrame:
    """Find gaps of consecutive sessions with no usable bar, between each symbol's first and last covered session."""
    covered = _get_covered_sessions(bars, instruments, exchanges, trading_days, [])
    window = Window.partitionBy("symbol").orderBy("session")
    gaps = covered.select(
        "symbol",
        F.col("day_after").alias("gap_start"),
        F.lead("day_before").over(window).alias("gap_end"),
        (F.lead("session").over(window) - F.col("session") - 1)
        .cast("bigint")
        .alias("sessions"),
    )
    return gaps.filter(F.col("sessions") > 0)


def fill_missing_sessions(
    bars: DataFrame,
    instruments: DataFrame,
    exchanges: DataFrame,
    trading_days: DataFrame,
) -> DataFrame:
    """Return one row per symbol and session, forward-filling gaps with the last close and volume 0."""
    sessions = _get_covered_sessions(
        bars, instruments, exchanges, trading_days, ["timestamp", "close", "volume"]
    )
    covered = sessions.select(
        "symbol",
        "exchange_code",
        "session",
        "close",
        "volume",
        F.col("trade_date").alias("source_date"),
    )
    next_covered = F.lead("session").over(
        Window.partitionBy("symbol").orderBy("session")
    )
    forward_filled = covered.withColumn(
        "until", F.coalesce(next_covered - 1, "session")
    ).withColumn("session", F.explode(F.sequence("session", "until")))
    is_filled = F.col("trade_date") != F.col("source_date")
    return forward_filled.join(
        _build_session_calendar(trading_days), ["exchange_code", "session"]
    ).select(
        "symbol",
        "trade_date",
        "close",
        F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
        "source_date",
    )


def find_stale_symbols(
    watchlists: DataFrame,
    instruments: DataFrame,
    trading_days: DataFrame,
    bars: DataFrame,
    as_of_date: date,
    max_sessions_behind: int = 2,
) -> DataFrame:
    """Find listed watchlist symbols that were never loaded or lag by more than `max_sessions_behind` sessions."""
    as_of = F.lit(as_of_date)
    is_unlisted = (F.col("listed_on") > as_of) | (F.col("delisted_on") <= as_of)
    listed = instruments.filter(~F.coalesce(is_unlisted, F.lit(False))).select(
        "symbol", "exchange_code"
    )
    watchlist_counts = watchlists.groupBy("symbol").agg(
        F.countDistinct("list_id").alias("list_count")
    )
    loaded = bars.filter(F.col("close").isNotNull() & (F.col("date") <= as_of))
    last_dates = loaded.groupBy("symbol").agg(F.max("date").alias("last_date"))
    calendars = (
        trading_days.filter(F.col("trade_date") <= as_of)
        .groupBy("exchange_code")
        .agg(F.collect_set("trade_date").alias("days"))
    )
    last_date = F.col("last_date")
    sessions_behind = F.coalesce(
        F.array_size(F.filter("days", lambda trade_date: trade_date > last_date)),
        F.lit(0),
    )
    report = (
        listed.join(watchlist_counts, "symbol")
        .join(last_dates, "symbol", "left")
        .join(calendars, "exchange_code", "left")
        .select(
            "symbol",
            "last_date",
            F.when(last_date.isNotNull(), sessions_behind)
            .cast("bigint")
            .alias("sessions_behind"),
            "list_count",
        )
    )
    return report.filter(
        last_date.isNull() | (F.col("sessions_behind") > max_sessions_behind)
    )
