"""Predicates, formulas and aggregates for price columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return (F.col(column) > -_INFINITY) & (F.col(column) < _INFINITY)


def is_valid_price(value: Column | str) -> Column:
    """Check that a value is finite and positive. Nulls propagate."""
    value = F.col(value) if isinstance(value, str) else value
    return (value > 0) & (value < _INFINITY)


def finite_or_null(column: str) -> Column:
    return F.when(is_finite(column), F.col(column))


def is_within_bar_range() -> Column:
    """Check that a bar's open and close both lie between its low and high."""
    low, high = F.col("low"), F.col("high")
    return F.col("open").between(low, high) & F.col("close").between(low, high)


def clip(value: Column, limit: float) -> Column:
    """Clip a value to the range `[-limit, limit]`, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def median_of_sorted(values: Column) -> Column:
    """Return the median of the non-null values in an array sorted ascending with nulls first."""
    last_index = F.size(values) - 1
    first_index = F.size(values) - F.size(F.array_compact(values))
    midpoint = (first_index + last_index) / 2
    return (
        F.get(values, F.floor(midpoint).cast("int"))
        + F.get(values, F.ceil(midpoint).cast("int"))
    ) / 2


def first_non_null(value_col: str, order_col: str) -> Column:
    """Aggregate to the first non-null value, ordered by `order_col`."""
    return F.min_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col)))


def latest(value_col: str, order_col: str) -> Column:
    """Aggregate to the last non-null value, ordered by `order_col`."""
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col)))


def resample_aggregates(order_col: str) -> list[Column]:
    """Return the aggregates that resample OHLCV bars, ordered by `order_col`, into one longer bar."""
    return [
        latest("close", order_col).alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        first_non_null("open", order_col).alias("open"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    ]
