"""Column expressions that convert epoch seconds and timestamps to calendar dates."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Spark timestamps overflow at about 9.2e12 seconds on either side of the epoch.
_MAX_EPOCH_SECONDS = 9_000_000_000_000
# IANA time zone names that Java omits, mapped to their equivalent zones.
_ZONE_ALIASES = {"GMT+0": "Etc/GMT", "GMT-0": "Etc/GMT", "ROC": "Asia/Taipei"}


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity so that second -1 falls on day -1."""
    value = _column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return F.date_from_unix_date(
        floor_div(epoch_seconds, SECONDS_PER_DAY).try_cast("int")
    )


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-long interval, counted from the epoch, that contains a timestamp."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def local_date(epoch_seconds: Column | str, time_zone: Column | str) -> Column:
    """Convert epoch seconds to a date in `time_zone`, which is a column or a literal time zone name."""
    seconds = _column(epoch_seconds)
    in_range_seconds = F.when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    resolved_zone = F.coalesce(
        *[
            F.when(F.lit(time_zone) == alias, name)
            for alias, name in _ZONE_ALIASES.items()
        ],
        F.lit(time_zone),
    )
    local_timestamp = F.from_utc_timestamp(
        F.timestamp_seconds(in_range_seconds), resolved_zone
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def period_starts(day: Column | str, *periods: str) -> Column:
    """Return an array of (period, period_start) structs, one per requested period: "day", "week" or "month"."""
    start_by_period = {
        "day": _column(day),
        "week": week_start(day),
        "month": month_start(day),
    }
    return F.array(
        *[
            F.struct(F.lit(p).alias("period"), start_by_period[p].alias("period_start"))
            for p in periods
        ]
    )


@cache
def _supported_zone_names() -> str:
    java = SparkSession.active()._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    # Java adds non-IANA zones under SystemV, and exposes three IANA zones only as short IDs.
    iana_zones = {name for name in jvm_zones if not name.startswith("SystemV/")}
    return ",".join(sorted(iana_zones | {"EST", "HST", "MST", *_ZONE_ALIASES}))


def is_time_zone(name: Column | str) -> Column:
    """Check whether a name is in the version of the IANA time zone database used by Spark's JVM."""
    return F.array_contains(F.split(F.lit(_supported_zone_names()), ","), _column(name))
