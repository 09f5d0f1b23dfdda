"""Data quality checks for warehouse and watchlist defects that are not caught at load time."""

from __future__ import annotations

import string
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import utc_date
from tickloom.functions.prices import (
    is_finite,
    is_valid_price,
    median_of_sorted,
    is_within_bar_range,
)
from tickloom.operators import series
from tickloom.operators.grouping import max_row_per_key, aggregate_per_key
from tickloom.schemas import BAR_COLUMNS, BAR_FIELDS, PRICE_FIELDS, WAREHOUSE_COLUMNS


def _is_incomplete() -> Column:
    return reduce(or_, [F.col(name).isNull() for name in BAR_COLUMNS])


def _has_invalid_price() -> Column:
    return reduce(or_, [~is_valid_price(name) for name in PRICE_FIELDS])


def defect() -> Column:
    """Return the first validation failure reason for a warehouse row, or null if the row is valid."""
    return (
        F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), "no_symbol")
        .when(_is_incomplete(), "incomplete")
        .when(_has_invalid_price(), "bad_price")
        .when(~is_within_bar_range(), "bad_range")
        .when(F.col("volume") < 0, "bad_volume")
    )


def unsound_bars(bars: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the failure `reason`."""
    return bars.withColumn("reason", defect()).dropna(subset=["reason"])


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop invalid bars, then deduplicate by symbol and date, counting removed duplicates in `dropped_copies`."""
    valid_bars = bars.filter(defect().isNull()).select("symbol", "date", *BAR_FIELDS)
    return max_row_per_key(
        valid_bars,
        ["symbol", "date"],
        BAR_FIELDS,
        (F.count("*") - 1).alias("dropped_copies"),
    )


def build_quality_report(bars: DataFrame) -> DataFrame:
    """Count each symbol's incomplete, invalid, misdated and duplicate rows, and its dates with conflicting rows."""
    return aggregate_per_key(bars, "symbol", _count_defects)


def _count_defects(bars: DataFrame) -> DataFrame:
    has_date_and_timestamp = F.col("date").isNotNull() & F.col("timestamp").isNotNull()
    defects = {
        "incomplete": _is_incomplete(),
        "bad_values": _has_invalid_price() | (F.col("volume") < 0),
        "bad_range": reduce(and_, [is_finite(name) for name in PRICE_FIELDS])
        & ~is_within_bar_range(),
        "wrong_date": has_date_and_timestamp
        & ~F.col("date").eqNullSafe(utc_date("timestamp")),
    }
    copies = F.col("copies")
    per_date = (
        bars.groupBy(*WAREHOUSE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("symbol", "date")
        .agg(
            F.sum(copies).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            *[
                F.sum(F.when(condition, copies).otherwise(0)).alias(name)
                for name, condition in defects.items()
            ],
        )
    )
    return per_date.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in ["row_count", *defects]],
        F.sum(F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col("date").isNotNull() & (F.col("distinct_rows") > 1)).alias(
            "conflicting_dates"
        ),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def find_stuck_prices(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least `min_bars` consecutive bars with an identical close."""
    window = series.symbol_date_window()
    close_changed = ~F.col("close").eqNullSafe(F.lag("close").over(window))
    flagged = series.get_daily_bars(bars).withColumns(
        {"moved": close_changed, "is_last": F.lead("date").over(window).isNull()}
    )
    start_date = F.max(F.when(F.col("moved"), F.col("date"))).over(
        series.expanding_window()
    )
    runs = (
        flagged.withColumn("start_date", start_date)
        .groupBy("symbol", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.max("close").alias("close"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("total_volume"),
            F.max("is_last").alias("ongoing"),
        )
    )
    return runs.filter(F.col("bars") >= min_bars)


def find_price_spikes(
    bars: DataFrame, radius: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return the closes that are more than `factor` times above or below the median of their neighbours.

    The window covers up to `radius` bars on each side. Symbols with `radius` bars or fewer are skipped.
    """
    close = F.col("close")
    neighbours = F.col("around")

    def is_outlier(lowest: Column, highest: Column) -> Column:
        return (close / lowest > factor) | (close / highest < 1 / factor)

    closes = series.get_daily_closes(bars).withColumns(
        {
            "around": series.neighbour_values("close", radius),
            "bars": F.count("*").over(Window.partitionBy("symbol")),
        }
    )
    # Prefilter: an outlier against the median must also be one against the min or max neighbour, and few closes are.
    candidates = closes.filter(
        (F.col("bars") > radius)
        & is_outlier(F.array_min(neighbours), F.array_max(neighbours))
    )
    with_median = candidates.withColumn("around", F.sort_array(neighbours)).withColumn(
        "median_close", median_of_sorted(neighbours)
    )
    median = F.col("median_close")
    return with_median.filter(is_outlier(median, median)).select(
        "symbol", "date", "close", "median_close", (close / median).alias("ratio")
    )


def audit_watchlists(watchlists: DataFrame, instruments: DataFrame) -> DataFrame:
    """Validate each distinct watchlist entry against `instruments`, returning its `resolved_symbol` and `verdict`."""
    normalised = F.translate(
        F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    )
    entries = (
        watchlists.groupBy("list_id", "symbol")
        .agg(F.count("*").alias("copies"))
        .withColumn("tidy", normalised)
    )

    def build_lookup(join_key: str, struct_name: str) -> DataFrame:
        return instruments.select(
            F.col("symbol").alias(join_key),
            F.struct("symbol", "delisted_on").alias(struct_name),
        )

    resolved = (
        entries.join(build_lookup("symbol", "as_typed"), "symbol", "left")
        .join(build_lookup("tidy", "tidied"), "tidy", "left")
        .withColumn("found", F.coalesce("as_typed", "tidied"))
    )
    status = (
        F.when(F.col("tidy").isNull() | (F.col("tidy") == ""), "blank")
        .when(F.col("found").isNull(), "unknown")
        .when(F.col("found.delisted_on").isNotNull(), "delisted")
        .when(F.col("as_typed").isNull(), "misspelt")
        .otherwise("ok")
    )
    return resolved.select(
        "list_id",
        "symbol",
        "copies",
        F.col("found.symbol").alias("resolved_symbol"),
        status.alias("verdict"),
    )
