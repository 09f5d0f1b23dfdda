"""Batch jobs on the bar update feed, and maintenance of the warehouse it is merged into."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed, sketches
from tickloom.operators.graphs import resolve_aliases
from tickloom.plans import maintenance
from tickloom.queries.workspace import Workspace
from tickloom.sources.tables import read_table, read_tables

RUN_DATE = date(2025, 3, 31)


def merge_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest version of each bar and return the updated warehouse.

    The most recently issued version replaces all rows for its symbol and date, regardless of arrival order. Only
    the affected monthly partitions are rewritten.
    """
    bars_df, updates_df = read_tables(spark, data_dir, "warehouse_bars", "bar_updates")
    workspace = Workspace(spark)
    warehouse = maintenance.get_or_create_monthly_warehouse(
        spark, workspace.table("bars"), workspace.root
    )
    warehouse.append(bars_df)
    maintenance.merge_updates(updates_df, warehouse, workspace.root)
    return warehouse.read()


def expire_old_bars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive bars older than one year and return retained and archived row counts per symbol.

    Merges never remove dates, so this enforces a one-year retention window. Rows with a null date are retained.
    """
    workspace = Workspace(spark)
    warehouse = maintenance.get_or_create_monthly_warehouse(
        spark, workspace.table("bars"), workspace.root
    )
    archive = maintenance.get_or_create_monthly_archive(
        spark, workspace.table("archive"), workspace.root
    )
    warehouse.append(read_table(spark, data_dir, "warehouse_bars"))
    return maintenance.archive_expired_bars(warehouse, archive, run_date)


def merge_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap rows of renamed symbols to the provider's current symbol and return the updated warehouse.

    This gives each instrument a single time series. If two of its symbols have rows for the same date, the more
    recent symbol's rows are retained and the others are archived. Symbols with cyclic renames are left unchanged.
    """
    bars_df, responses_df = read_tables(
        spark, data_dir, "warehouse_bars", "chart_responses"
    )
    workspace = Workspace(spark)
    warehouse = maintenance.get_or_create_monthly_warehouse(
        spark, workspace.table("bars"), workspace.root
    )
    archive = maintenance.get_or_create_monthly_archive(
        spark, workspace.table("archive"), workspace.root
    )
    warehouse.append(bars_df)
    maintenance.merge_renamed(resolve_aliases(responses_df), warehouse, archive)
    return warehouse.read()


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 table of every bar version and its validity interval.

    The table supports point-in-time queries. Updates that change no values do not create a version, and the
    current version has a null `valid_to`.
    """
    workspace = Workspace(spark)
    versions_df = feed.build_version_history(read_table(spark, data_dir, "bar_updates"))
    return maintenance.publish_table(
        versions_df, workspace.table("versions"), workspace.root
    )


def prices_at_run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price of each watchlist symbol as of each run's start time.

    Only updates received by then are used, which avoids look-ahead bias in backtests. Bar timestamp takes
    precedence over update time, so a correction to an older bar never overrides a newer bar.
    """
    return feed.get_prices_at_run_start(
        *read_tables(spark, data_dir, "fetch_runs", "watchlists", "bar_updates")
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, out-of-order and correction updates per day.

    An update is late if it took over an hour to arrive, out of order if a later-issued update for its symbol
    arrived first, and a correction if it was issued at least a day after its trading session opened.
    """
    return feed.build_delivery_report(read_table(spark, data_dir, "bar_updates"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of update arrival delay per day and exchange.

    Delays are in seconds and can be negative due to clock skew. The quantile rank error is at most about
    0.1 percent.
    """
    return sketches.estimate_arrival_delay(
        *read_tables(spark, data_dir, "bar_updates", "instruments")
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars in the feed per day, week and month.

    Counts are exact up to 16,384 and accurate to about one percent above that. A drop indicates missing feed
    data.
    """
    return sketches.estimate_feed_coverage(read_table(spark, data_dir, "bar_updates"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's most frequent symbols (heavy hitters) per week, with estimated row counts.

    Every symbol with at least 0.2 percent of a week's rows is reported, and none with under 0.1 percent. These
    are the hot keys that cause data skew in other jobs.
    """
    return sketches.find_most_frequent_symbols(
        read_table(spark, data_dir, "bar_updates")
    )
