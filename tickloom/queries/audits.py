"""Data quality checks and repairs for the warehouse and watchlists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quality, sessions
from tickloom.plans import maintenance
from tickloom.queries.workspace import Workspace
from tickloom.sources.tables import read_table, read_tables

AS_OF_DATE = date(2025, 1, 31)


def clean_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table with one valid bar per symbol and date, and quarantine invalid rows with a reason.

    A row is valid if it is complete, its prices are positive, open and close are between low and high, and
    volume is non-negative. Valid rows are deduplicated by keeping the latest.
    """
    workspace = Workspace(spark)
    bars_df = read_table(spark, data_dir, "warehouse_bars")
    clean_df, _ = maintenance.publish_clean_bars(
        bars_df, workspace.table("clean_bars"), workspace.root
    )
    return clean_df


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse rows with nulls, duplicates, invalid values or incorrect dates per symbol.

    A row can fail multiple checks. `conflicting_dates` counts dates with more than one distinct row.
    """
    return quality.build_quality_report(read_table(spark, data_dir, "warehouse_bars"))


def exchange_local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's date in its exchange's time zone and flag mismatches with the stored date.

    Stored dates are in UTC, so they are one day early for exchanges that open before midnight UTC. Symbols
    without a known exchange default to UTC.
    """
    return sessions.compute_exchange_local_dates(
        *read_tables(spark, data_dir, "warehouse_bars", "instruments", "exchanges")
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days where a symbol has no usable bar and needs a backfill.

    Bars are assigned to sessions by their timestamp in the exchange's time zone. Weekends, holidays and dates
    before a symbol's first bar or after its last do not count as gaps.
    """
    return sessions.find_missing_sessions(
        *read_tables(
            spark,
            data_dir,
            "warehouse_bars",
            "instruments",
            "exchanges",
            "trading_days",
        )
    )


def fill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close over missing sessions in its exchange's trading calendar.

    Filled sessions have volume 0 and record the `source_date` of their close. There is no look-ahead.
    """
    return sessions.fill_missing_sessions(
        *read_tables(
            spark,
            data_dir,
            "warehouse_bars",
            "instruments",
            "exchanges",
            "trading_days",
        )
    )


def stale_symbols(
    spark: SparkSession, data_dir: str, as_of_date: date = AS_OF_DATE
) -> DataFrame:
    """Find watchlist symbols whose data lags their exchange's trading calendar or was never loaded.

    A symbol is stale if it is more than two sessions behind on `as_of_date`. Symbols not listed on that date
    are excluded.
    """
    tables = read_tables(
        spark, data_dir, "watchlists", "instruments", "trading_days", "warehouse_bars"
    )
    return sessions.find_stale_symbols(*tables, as_of_date)


def stuck_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close, which suggest a stale feed or a trading halt.

    A run has at least five bars and is marked `ongoing` if it includes the symbol's latest bar.
    """
    return quality.find_stuck_prices(read_table(spark, data_dir, "warehouse_bars"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in closing prices, such as prices quoted in the wrong unit.

    A close is flagged if it is more than twice, or less than half, the median of the five bars on either side.
    """
    return quality.find_price_spikes(read_table(spark, data_dir, "warehouse_bars"))


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually entered watchlist symbols against the instruments table.

    The verdict is blank, unknown, delisted, misspelt or ok. An entry is misspelt if it matches only after
    trimming spaces and converting to upper case. Fixing invalid entries avoids requests that cannot succeed.
    """
    return quality.audit_watchlists(
        *read_tables(spark, data_dir, "watchlists", "instruments")
    )
