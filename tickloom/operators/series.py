"""Per-symbol daily time series, the input to all analyses.

The warehouse may hold any number of rows per symbol and day. A series has one, so its size is bounded by the
calendar, which makes plain windows and one-row-per-symbol arrays safe regardless of data skew. It is
partitioned by symbol and sorted by date, so downstream analyses need no further shuffle or sort.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import clip, is_valid_price
from tickloom.operators.grouping import max_row_per_step, find_hot_keys
from tickloom.schemas import BAR_FIELDS

# Models clip returns to this magnitude, so that a single bad quote can't dominate a fit.
RETURN_LIMIT = 0.1
# Minimum number of returns required to compute statistics for a symbol.
MIN_RETURNS = 60


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(size: int, skip: int = 0) -> WindowSpec:
    """Return a window of `size` bars ending `skip` bars before the current one."""
    return symbol_date_window().rowsBetween(1 - size - skip, -skip)


def expanding_window(skip: int = 0) -> WindowSpec:
    return symbol_date_window().rowsBetween(Window.unboundedPreceding, -skip)


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a date and a finite positive close."""
    return bars.filter(
        F.col("symbol").isNotNull()
        & F.col("date").isNotNull()
        & is_valid_price("close")
    )


def get_daily_bars(bars: DataFrame, fields: Sequence[str] = BAR_FIELDS) -> DataFrame:
    """Deduplicate usable bars by symbol and date, keeping the maximum row ordered by `fields`."""
    usable = filter_usable_bars(bars).select("symbol", "date", *fields)
    return max_row_per_step(
        usable, "symbol", "date", fields, find_hot_keys(bars, ["symbol"])
    )


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return (symbol, date, close) without reading the other value columns."""
    return get_daily_bars(bars, ["timestamp", "close"]).drop("timestamp")


def with_previous_close(series: DataFrame) -> DataFrame:
    """Add `previous_close` and `growth` (close / previous close). Both are null on a symbol's first bar."""
    lagged = series.withColumn(
        "previous_close", F.lag("close").over(symbol_date_window())
    )
    return lagged.withColumn("growth", F.col("close") / F.col("previous_close"))


def returns(series: DataFrame) -> DataFrame:
    """Add `previous_close`, `growth` and `daily_return`, dropping each symbol's first bar."""
    lagged = with_previous_close(series).filter(F.col("previous_close").isNotNull())
    return lagged.withColumn("daily_return", F.col("growth") - 1)


def clipped_return() -> Column:
    return clip(F.col("growth") - 1, RETURN_LIMIT)


def collect_vectors(series: DataFrame, value: Column) -> DataFrame:
    """Aggregate to one row per symbol with date-ordered `days` (since the Unix epoch) and `values` arrays."""
    entry = F.struct(F.unix_date("date").alias("day"), value.alias("value"))
    per_symbol = series.groupBy("symbol").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return per_symbol.select(
        "symbol",
        F.col("entries.day").alias("days"),
        F.col("entries.value").alias("values"),
    )


def build_return_vectors(
    series: DataFrame, min_returns: int = MIN_RETURNS, clipped: bool = True
) -> DataFrame:
    """Apply `collect_vectors` to daily returns, keeping symbols with at least `min_returns` returns."""
    vectors = collect_vectors(
        returns(series), clipped_return() if clipped else F.col("daily_return")
    )
    return vectors.filter(F.size("days") >= min_returns)


def collect_calendar(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days of all vectors. The size is bounded by the calendar, not the symbol count."""
    return np.sort(
        vectors.select(F.explode("days").alias("day"))
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )


def has_nonzero_entry() -> Column:
    """Check whether a vector has any nonzero entry."""
    return (F.array_max("values") != 0) | (F.array_min("values") != 0)


def neighbour_values(column: str, radius: int) -> Column:
    """Return an array of `column` values from the `radius` bars on each side, null-padded at series boundaries."""
    return F.array(
        *[
            F.lag(column, offset).over(symbol_date_window())
            for offset in range(-radius, radius + 1)
            if offset
        ]
    )
