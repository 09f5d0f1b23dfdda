"""Sector classification of symbols from their daily returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import utc_date
from tickloom.operators import series
from tickloom.operators.grouping import max_row_per_key
from tickloom.scratch import materialize

TRAINING = "training"
TEST = "test"
UNLABELLED = "unlabelled"

# The earliest exchanges open up to three hours before midnight UTC; this shift maps their bars to the local trading day.
_DAY_SHIFT_SECONDS = 4 * 3_600


def _standardise_returns(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Scale the returns of each equity with enough history to unit RMS, and add its `sector` and `role`."""
    role = (
        F.when(F.col("sector").isNull(), UNLABELLED)
        .when(F.quarter("listed_on") == 1, TEST)
        .otherwise(TRAINING)
    )
    equities = instruments.filter(F.col("kind") == "equity").select(
        "symbol", "sector", role.alias("role")
    )
    symbol_window = Window.partitionBy("symbol")
    daily_return = series.clipped_return()
    trading_day = F.coalesce(
        utc_date(F.try_add("timestamp", F.lit(_DAY_SHIFT_SECONDS))), "date"
    )
    returns = series.returns(
        series.get_daily_bars(bars, ["timestamp", "close"])
    ).select(
        "symbol",
        trading_day.alias("day"),
        F.coalesce(
            F.try_divide(
                daily_return, F.sqrt(F.avg(daily_return**2).over(symbol_window))
            ),
            F.lit(0.0),
        ).alias("move"),
        F.count("*").over(symbol_window).alias("returns"),
    )
    return (
        returns.filter(F.col("returns") >= series.MIN_RETURNS)
        .drop("returns")
        .join(equities, "symbol")
    )


def _compute_sector_patterns(training: DataFrame) -> DataFrame:
    """Compute the mean market return and the sector's excess return for each day and sector."""
    sector_totals = training.groupBy("day", "sector").agg(
        F.sum("move").alias("total"), F.count("*").alias("symbols")
    )
    day_window = Window.partitionBy("day")
    market_return = F.sum("total").over(day_window) / F.sum("symbols").over(day_window)
    # Shrink towards the market return with one pseudo-observation to reduce noise in sectors with few symbols.
    excess_return = (F.col("total") - F.col("symbols") * market_return) / (
        F.col("symbols") + 1
    )
    return sector_totals.select(
        "day",
        F.col("sector").alias("candidate"),
        market_return.alias("market"),
        excess_return.alias("excess"),
    )


def classify_sectors(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return a `predicted_sector` for every equity that is unlabelled or in the test set.

    Labelled equities listed in Q1 of any year form the test set; the rest define each sector's daily excess returns.
    A symbol is assigned the sector it correlates with most after controlling for the market return.
    """
    returns = materialize(_standardise_returns(bars, instruments))
    is_training = F.col("role") == TRAINING
    patterns = materialize(_compute_sector_patterns(returns.filter(is_training)))
    inference_returns = returns.filter(~is_training)

    def dot_product(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right))

    def residual_dot_product(left: str, right: str) -> Column:
        market_term = F.try_divide(
            dot_product(left, "market") * dot_product(right, "market"),
            dot_product("market", "market"),
        )
        return dot_product(left, right) - F.coalesce(market_term, F.lit(0.0))

    pattern_norm = F.sqrt(
        F.greatest(residual_dot_product("excess", "excess"), F.lit(0.0))
    )
    score = F.try_divide(residual_dot_product("move", "excess"), pattern_norm)
    scores = (
        inference_returns.join(patterns, "day")
        .groupBy("symbol", "candidate")
        .agg(score.alias("score"))
    )
    best_matches = max_row_per_key(scores, ["symbol"], ["score", "candidate"])
    # A symbol with no dates in common with the training set falls back to the sector present on the most days.
    fallback_row = (
        patterns.groupBy("candidate")
        .count()
        .orderBy(F.desc("count"), "candidate")
        .first()
    )
    predicted = F.coalesce(
        "candidate", F.lit(fallback_row and fallback_row.candidate).cast("string")
    )
    symbols = inference_returns.select("symbol", "role", "sector").distinct()
    return symbols.join(best_matches, "symbol", "left").select(
        "symbol", "role", "sector", predicted.alias("predicted_sector")
    )


def sector_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the classification accuracy on the test set."""
    is_correct = F.col("predicted_sector").eqNullSafe(F.col("sector")).cast("double")
    return predictions.filter(F.col("role") == TEST).agg(
        F.count("*").alias("test_symbols"), F.avg(is_correct).alias("accuracy")
    )
