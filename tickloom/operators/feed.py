"""Deduplication, version history, point-in-time lookups and delivery metrics for the bar update feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    time_bucket,
    utc_date,
    to_utc_date,
)
from tickloom.operators import ordered
from tickloom.operators.grouping import max_row_per_key
from tickloom.schemas import QUOTE_FIELDS, WAREHOUSE_COLUMNS

BAR_KEY = ("symbol", "timestamp")
VERSION_ORDER = ("quoted_at", "update_id")

LATE_THRESHOLD_SECONDS = 3_600

# Windows over a hot symbol's updates are split into time buckets of this length.
_TIME_BUCKET_SECONDS = 1_800


def has_bar_key() -> Column:
    return F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()


def get_latest_versions(
    updates: DataFrame, key_columns: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the most recently issued update for each bar, regardless of arrival order."""
    return max_row_per_key(updates.filter(has_bar_key()), key_columns, VERSION_ORDER)


def get_latest_daily_bars(updates: DataFrame) -> DataFrame:
    """Return one warehouse row per symbol and UTC day, from the most recently issued update of that day's bar."""
    dated_updates = (
        updates.drop("received_at")
        .withColumn("date", utc_date("timestamp"))
        .dropna(subset=["date"])
    )
    return get_latest_versions(dated_updates, ["symbol", "date"]).select(
        *WAREHOUSE_COLUMNS
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with a version number and validity interval for every change."""
    valid_updates = updates.drop("received_at").filter(
        has_bar_key() & F.col("quoted_at").isNotNull()
    )
    deduplicated = max_row_per_key(
        valid_updates, [*BAR_KEY, "quoted_at"], ["update_id"]
    )
    bar_window = ordered.SkewAwareWindow.of(
        valid_updates,
        BAR_KEY,
        ["quoted_at"],
        time_bucket("quoted_at", _TIME_BUCKET_SECONDS),
    )
    quote_values = F.struct(*QUOTE_FIELDS)
    with_previous = bar_window.add(
        deduplicated,
        previous=ordered.previous(F.struct("quoted_at", quote_values.alias("values"))),
    )
    changes = with_previous.filter(
        ~quote_values.eqNullSafe(F.col("previous.values"))
    ).drop("previous")
    versions = bar_window.add(
        changes,
        earlier=ordered.count_before(),
        valid_to=ordered.next_value(F.col("quoted_at")),
    )
    return versions.select(
        *BAR_KEY,
        (F.col("earlier") + 1).cast("int").alias("version"),
        "update_id",
        *QUOTE_FIELDS,
        F.col("quoted_at").alias("valid_from"),
        "valid_to",
    )


def get_prices_at_run_start(
    runs: DataFrame, watchlists: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the latest price known at the start of each run for every symbol on its watchlist.

    This is an as-of join. Runs and updates are unioned into one timeline per symbol, and the latest version of
    the latest bar is forward-filled, so the work is linear even for a symbol that appears in every run.
    """
    members = watchlists.dropna(subset=["symbol"]).distinct()
    lookups = runs.join(members, "list_id").select(
        "symbol", F.col("started_at").alias("at"), "run_id"
    )
    price_updates = updates.filter(has_bar_key() & F.col("close").isNotNull()).select(
        "symbol",
        F.col("received_at").alias("at"),
        F.struct("timestamp", *VERSION_ORDER, "close", "received_at").alias("update"),
    )
    # Updates have a null run_id, so they sort before a run that starts at the same instant.
    timeline = ordered.with_running_aggregates(
        lookups.unionByName(price_updates, allowMissingColumns=True),
        ["symbol"],
        ["at", "run_id"],
        time_bucket("at", _TIME_BUCKET_SECONDS),
        best=ordered.max_before(F.col("update")),
    )
    return timeline.dropna(subset=["run_id"]).select(
        "run_id",
        "symbol",
        "best.update_id",
        "best.timestamp",
        "best.close",
        "best.received_at",
    )


def build_delivery_report(updates: DataFrame) -> DataFrame:
    """Count duplicate, invalid, late, out-of-order and correction updates per UTC arrival date."""
    deduplicated = updates.groupBy(
        "update_id", *BAR_KEY, "quoted_at", "received_at"
    ).agg(F.count("*").alias("copies"))
    is_valid = has_bar_key() & F.col("quoted_at").isNotNull()
    # Break arrival ties by quoted_at, so only a strictly earlier arrival can make an update out of order.
    arrival_window = ordered.SkewAwareWindow.of(
        updates.filter(is_valid),
        ["symbol"],
        ["received_at", "quoted_at"],
        time_bucket("received_at", _TIME_BUCKET_SECONDS),
    )
    timeline = arrival_window.add(
        deduplicated.filter(is_valid),
        newest_issue=ordered.max_before(F.col("quoted_at")),
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("quoted_at")
    is_correction = time_bucket("quoted_at", 1) - SECONDS_PER_DAY >= F.col("timestamp")
    return (
        timeline.unionByName(deduplicated.filter(~is_valid), allowMissingColumns=True)
        .groupBy(to_utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("updates"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if(~is_valid).alias("unusable"),
            F.count_if(
                is_valid & (delay_micros > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND)
            ).alias("late"),
            F.count_if(F.col("newest_issue") > F.col("quoted_at")).alias(
                "out_of_order"
            ),
            F.count_if(is_valid & is_correction).alias("corrections"),
        )
    )
