"""Streaming jobs that each start from an empty table and process all available files in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries.workspace import Workspace
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.health import GatedResponses, ProviderHealth
from tickloom.streaming.quotes import BreakoutAlerts, FeedSpells, QuoteBoard, WeeklyBars
from tickloom.streaming.responses import BarLog, LiveWarehouse


def _create_stream_target(
    spark: SparkSession, table_name: str
) -> tuple[SparkSession, str, str]:
    workspace = Workspace(spark)
    return spark, workspace.table(table_name), workspace.root


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each symbol's warehouse bars whenever a newer valid response arrives.

    Late-arriving older responses never overwrite newer data. Invalid responses are quarantined.
    """
    return LiveWarehouse(*_create_stream_target(spark, "bars")).catch_up(
        stream_table(spark, data_dir, "chart_responses")
    )


def stream_flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bars of every valid response to a log exactly once.

    Unlike the warehouse, the log retains the full history. Invalid responses are quarantined with a reason.
    """
    return BarLog(*_create_stream_target(spark, "bar_log")).catch_up(
        stream_table(spark, data_dir, "chart_responses")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest bar and its change from the previous close.

    A correction to the previous bar also updates `change`.
    """
    return QuoteBoard(*_create_stream_target(spark, "board")).catch_up(
        stream_table(spark, data_dir, "bar_updates")
    )


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest version of each daily bar into weekly bars.

    A superseded high or volume is fully retracted, which a running aggregate could not do.
    """
    return WeeklyBars(*_create_stream_target(spark, "weekly_bars")).catch_up(
        stream_table(spark, data_dir, "bar_updates")
    )


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per symbol, day and side when a live price breaks out of the warehouse's range of closes.

    The alert uses the earliest-issued update outside the range. Later corrections do not retract it.
    """
    alerts = BreakoutAlerts(
        *_create_stream_target(spark, "alerts"),
        read_table(spark, data_dir, "warehouse_bars"),
    )
    return alerts.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's updates, starting a new session after a gap of more than four hours.

    Gaps between sessions show when a symbol was inactive. A late update can merge two sessions.
    """
    return FeedSpells(*_create_stream_target(spark, "spells")).catch_up(
        stream_table(spark, data_dir, "bar_updates")
    )


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track provider availability across all runs in sliding windows and flag outages.

    Windows are 15 minutes long and slide every 5 minutes. A window is an outage if it has at least five probes and
    over 80 percent of them failed.
    """
    return ProviderHealth(*_create_stream_target(spark, "health")).catch_up(
        stream_table(spark, data_dir, "health_probes")
    )


def stream_gated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to its preceding successful health probe, flagging fetches made without one.

    A probe matches responses fetched in the same run within the next ten minutes, even if it is logged after them.
    """
    responses_df, probes_df = (
        stream_table(spark, data_dir, name)
        for name in ("chart_responses", "health_probes")
    )
    return GatedResponses(*_create_stream_target(spark, "gated_responses")).catch_up(
        responses_df, probes_df
    )
