"""Next-day forecasts, trained on bars before a cutoff date and evaluated on bars from that date onward.

Every feature is computed over a window that ends at the previous bar, which prevents look-ahead bias.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import clip
from tickloom.operators import series
from tickloom.scratch import checkpoint

_HISTORY_BARS = 20
_LARGE_RISE, _LARGE_FALL = 1.03, 0.97
_RIDGE_PENALTY = 1e-4
_PROBABILITY_BINS = 10_000


def _build_examples(
    bars: DataFrame, min_prior_bars: int, columns: Mapping[str, Column]
) -> DataFrame:
    prior_bar_count = (F.row_number().over(series.symbol_date_window()) - 1).alias(
        "earlier"
    )
    examples = bars.select(
        "symbol",
        "date",
        prior_bar_count,
        *[expr.alias(name) for name, expr in columns.items()],
    )
    return checkpoint(examples.filter(F.col("earlier") >= min_prior_bars))


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    features: list[str],
) -> Column | None:
    """Fit the estimator and return its linear predictor as a column, or None if the training set is empty."""
    if training.isEmpty():
        return None
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(training)
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def forecast_volume(bars: DataFrame, cutoff: date) -> DataFrame:
    """Forecast log volume from `cutoff` onward, alongside the `actual` value and the previous bar's as `baseline`.

    A single ridge regression is fitted across all symbols. It predicts the deviation of log volume from the
    symbol's trailing mean, using past deviations and the magnitude of the previous return.
    """
    traded_bars = series.get_daily_bars(bars).filter(F.col("volume") > 0)
    traded_bars = series.with_previous_close(traded_bars).withColumn(
        "actual", F.log("volume")
    )
    trailing_mean = F.avg("actual").over(series.trailing_window(_HISTORY_BARS, skip=1))
    baseline = F.lag("actual").over(series.symbol_date_window())
    features = {
        "last_day": clip(baseline - trailing_mean, 2.0),
        "last_week": clip(
            F.avg("actual").over(series.trailing_window(5, skip=1)) - trailing_mean, 2.0
        ),
        "long_run": clip(
            F.avg("actual").over(series.expanding_window(skip=1)) - trailing_mean, 2.0
        ),
        "last_move": F.lag(F.abs(series.clipped_return())).over(
            series.symbol_date_window()
        ),
    }
    examples = _build_examples(
        traded_bars,
        _HISTORY_BARS,
        {
            "actual": F.col("actual"),
            "baseline": baseline,
            "level": trailing_mean,
            **features,
        },
    )
    training = examples.filter(F.col("date") < cutoff).withColumn(
        "label", F.col("actual") - F.col("level")
    )
    deviation = _fit_linear(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
        training,
        list(features),
    )
    predicted = F.col("level") if deviation is None else F.col("level") + deviation
    return examples.filter(F.col("date") >= cutoff).select(
        "symbol", "date", "actual", "baseline", predicted.alias("predicted")
    )


def evaluate_volume_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error (RMSE) of the forecast and of the baseline."""
    rmse_columns = [
        F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2)).alias(f"{name}_rmse")
        for name in ("predicted", "baseline")
    ]
    return forecast.agg(F.count("*").alias("bars"), *rmse_columns)


def forecast_large_moves(bars: DataFrame, cutoff: date) -> DataFrame:
    """Return whether each close from `cutoff` onward moved by over 3%, and the predicted probability of such a move.

    Volatility is persistent, so the model is a logistic regression on past volatility at several horizons.
    """
    date_window = series.symbol_date_window()
    growth = F.col("growth")
    returns = series.with_previous_close(series.get_daily_closes(bars)).withColumns(
        {
            "large_move": (growth > _LARGE_RISE) | (growth < _LARGE_FALL),
            "square": series.clipped_return() ** 2,
        }
    )
    horizons = {
        "day": series.trailing_window(1, skip=1),
        "week": series.trailing_window(5, skip=1),
        "month": series.trailing_window(_HISTORY_BARS, skip=1),
        "ever": series.expanding_window(skip=1),
    }
    # A close far from both preceding closes is usually a bad quote that reverts on the next bar.
    distances = [
        F.abs(
            F.log(F.lag("close").over(date_window))
            - F.log(F.lag("close", n).over(date_window))
        )
        for n in (2, 3)
    ]
    features = {
        **{
            f"volatility_{name}": F.log(F.avg("square").over(window) + 1e-5)
            for name, window in horizons.items()
        },
        "share_large": F.avg(F.col("large_move").cast("double")).over(horizons["ever"]),
        "misquoted": (F.least(*distances) > 1).cast("double"),
    }
    examples = _build_examples(
        returns, _HISTORY_BARS + 1, {"large_move": F.col("large_move"), **features}
    )
    training = examples.filter(F.col("date") < cutoff).withColumn(
        "label", F.col("large_move").cast("double")
    )
    log_odds = _fit_linear(
        LogisticRegression(regParam=_RIDGE_PENALTY, family="binomial", tol=1e-4),
        training,
        list(features),
    )
    probability = (
        F.col("share_large") if log_odds is None else 1 / (1 + F.exp(-log_odds))
    )
    return examples.filter(F.col("date") >= cutoff).select(
        "symbol", "date", "large_move", probability.alias("probability")
    )


def large_move_quality(forecast: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the mean predicted probability and the observed rate of large moves."""
    probability = F.col("probability")
    bin_stats = forecast.groupBy(
        F.floor(probability * _PROBABILITY_BINS).alias("bin")
    ).agg(
        F.count_if("large_move").cast("double").alias("large"),
        F.count_if(~F.col("large_move")).cast("double").alias("calm"),
        F.sum(probability).alias("expected"),
    )
    totals = bin_stats.agg(
        *[F.sum(name).alias(name) for name in ("large", "calm", "expected")],
        F.sort_array(F.collect_list(F.struct("bin", "large", "calm"))).alias("bins"),
    )

    def count_concordant_pairs(acc: Column, bin_: Column) -> Column:
        """Count each positive against the negatives in lower bins; ties within a bin count as half a pair."""
        concordant_pairs = acc["outranked"] + bin_["large"] * (
            acc["calm"] + bin_["calm"] / 2
        )
        return F.struct(
            (acc["calm"] + bin_["calm"]).alias("calm"),
            concordant_pairs.alias("outranked"),
        )

    initial_state = F.struct(F.lit(0.0).alias("calm"), F.lit(0.0).alias("outranked"))
    positives = F.col("large")
    negatives = F.col("calm")
    return totals.select(
        (positives + negatives).cast("bigint").alias("bars"),
        F.try_divide(
            F.aggregate("bins", initial_state, count_concordant_pairs)["outranked"],
            positives * negatives,
        ).alias("roc_area"),
        (F.col("expected") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("large_move_share"),
    )
