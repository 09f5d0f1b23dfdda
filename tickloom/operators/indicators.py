"""Per-symbol time series metrics and technical indicators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import period_starts
from tickloom.functions.prices import finite_or_null, resample_aggregates
from tickloom.operators import series
from tickloom.schemas import PRICE_FIELDS

TRADING_DAYS_PER_YEAR = 252

_RSI_BARS = 14
_CROSSOVER_TOLERANCE = 1e-9


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's simple return, log return and cumulative return since the symbol's first bar."""
    return series.with_previous_close(series.get_daily_closes(bars)).select(
        "symbol",
        "date",
        "close",
        F.lag("date").over(series.symbol_date_window()).alias("previous_date"),
        (F.col("growth") - 1).alias("simple_return"),
        F.log("growth").alias("log_return"),
        (F.col("close") / F.first("close").over(series.expanding_window()) - 1).alias(
            "cumulative_return"
        ),
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars, including incomplete periods."""
    daily = series.get_daily_bars(bars).withColumns(
        {field: finite_or_null(field) for field in PRICE_FIELDS}
    )
    with_periods = daily.select("*", F.inline(period_starts("date", "week", "month")))
    return with_periods.groupBy("symbol", "period", "period_start").agg(
        *resample_aggregates("date")
    )


def _mask_warmup_bars(min_bars: int, value: Column) -> Column:
    return F.when(F.row_number().over(series.symbol_date_window()) >= min_bars, value)


def _moving_average(window_size: int) -> Column:
    return _mask_warmup_bars(
        window_size, F.avg("close").over(series.trailing_window(window_size))
    )


def compute_rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute 20- and 50-bar SMAs, annualised 20-bar volatility, and volume relative to the previous 20 bars."""
    daily = series.with_previous_close(series.get_daily_bars(bars)).withColumn(
        "log_return", F.log("growth")
    )
    volatility = F.stddev_samp("log_return").over(
        series.trailing_window(20)
    ) * math.sqrt(TRADING_DAYS_PER_YEAR)
    rolling = daily.withColumns(
        {
            "sma_20": _moving_average(20),
            "sma_50": _moving_average(50),
            "volatility_20": _mask_warmup_bars(21, volatility),
            "usual_volume": _mask_warmup_bars(
                21, F.avg("volume").over(series.trailing_window(20, skip=1))
            ),
        }
    )
    relative_volume = F.when(
        F.col("usual_volume") > 0, F.col("volume") / F.col("usual_volume")
    )
    return rolling.select(
        "symbol",
        "date",
        "close",
        "sma_20",
        "sma_50",
        "volatility_20",
        relative_volume.alias("relative_volume"),
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evaluate the EMA and RSI recurrences one bar at a time, vectorised across all symbols in a batch."""
    spans = np.array([12, 26])
    for batch in batches:
        close = batch["values"].flatten().to_numpy()
        lengths = batch["values"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        emas = np.stack([close, close], axis=1)
        gain_and_loss = np.zeros_like(emas)
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[lengths > step] + step
            emas[idx] = emas[idx - 1] + 2 / (spans + 1) * (
                close[idx, None] - emas[idx - 1]
            )
            changes = np.maximum((close[idx] - close[idx - 1])[:, None] * [1, -1], 0)
            if step <= _RSI_BARS:
                gain_and_loss[idx] = (gain_and_loss[idx - 1] + changes) / (
                    _RSI_BARS if step == _RSI_BARS else 1
                )
            else:
                gain_and_loss[idx] = (
                    (_RSI_BARS - 1) * gain_and_loss[idx - 1] + changes
                ) / _RSI_BARS
        total = gain_and_loss.sum(axis=1)
        null_mask = (
            np.arange(len(close)) - np.repeat(offsets, lengths) < _RSI_BARS
        ) | (total == 0)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(
                    np.repeat(np.arange(len(lengths)), lengths)
                ),
                "date": batch["days"].flatten().cast(pa.date32()),
                "ema_12": emas[:, 0],
                "ema_26": emas[:, 1],
                "rsi_14": pa.array(
                    100 * gain_and_loss[:, 0] / np.where(null_mask, 1, total),
                    mask=null_mask,
                ),
            }
        )


def compute_smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages and Wilder's 14-bar relative strength index.

    Each value depends on the previous one, which no window function can express.
    """
    closes = series.collect_vectors(series.get_daily_closes(bars), F.col("close"))
    return closes.mapInArrow(
        _smooth_batches,
        "symbol string, date date, ema_12 double, ema_26 double, rsi_14 double",
    )


def find_moving_average_crossovers(
    bars: DataFrame, fast_bars: int = 20, slow_bars: int = 50
) -> DataFrame:
    """Return the days on which the fast moving average crossed "above" or "below" the slow one."""
    window = series.symbol_date_window()
    diff = F.col("fast") - F.col("slow")
    tolerance = F.col("slow") * _CROSSOVER_TOLERANCE
    averages = series.get_daily_closes(bars).withColumns(
        {"fast": _moving_average(fast_bars), "slow": _moving_average(slow_bars)}
    )
    with_side = averages.withColumn(
        "side", F.when(diff > tolerance, "above").when(-diff > tolerance, "below")
    ).dropna(subset=["side"])
    crossovers = with_side.withColumn(
        "crossed", F.col("side") != F.lag("side").over(window)
    ).filter("crossed")
    return crossovers.select(
        "symbol",
        "date",
        "side",
        "close",
        "fast",
        "slow",
        F.lag("date").over(window).alias("previous_cross"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    window = series.expanding_window()
    peaks = series.get_daily_closes(bars).withColumns(
        {
            "peak": F.max("close").over(window),
            "old_peak": F.max("close").over(series.expanding_window(skip=1)),
        }
    )
    is_new_peak = ~F.col("peak").eqNullSafe(F.col("old_peak"))
    drawdowns = peaks.withColumns(
        {
            "peak_date": F.max(F.when(is_new_peak, F.col("date"))).over(window),
            "drawdown": 1 - F.col("close") / F.col("peak"),
        }
    )
    trough_sort_key = F.struct(
        (-F.col("drawdown")).alias("depth"), "date", "peak", "peak_date"
    )
    with_trough = drawdowns.withColumn(
        "trough", F.min(trough_sort_key).over(Window.partitionBy("symbol"))
    )
    is_recovered = (F.col("date") > F.col("trough.date")) & (
        F.col("close") >= F.col("trough.peak")
    )
    dates = {
        "peak_date": F.col("trough.peak_date"),
        "trough_date": F.col("trough.date"),
        "recovery_date": F.when(is_recovered, F.col("date")),
    }
    return with_trough.groupBy("symbol").agg(
        F.max("drawdown").alias("max_drawdown"),
        *[
            F.min(F.when(F.col("trough.depth") < 0, date_col)).alias(name)
            for name, date_col in dates.items()
        ],
    )


def summarise_trailing_year(bars: DataFrame) -> DataFrame:
    """Return one summary row per symbol for the 365 days ending at its last bar."""
    age_days = F.datediff(F.max("date").over(Window.partitionBy("symbol")), "date")
    trailing_year = (
        series.get_daily_bars(bars)
        .withColumn("age", age_days)
        .filter(F.col("age") < 365)
    )
    traded_volume = F.when(F.col("volume") > 0, F.col("volume").cast("double"))
    last_close = F.max_by("close", "date")
    close_30d_ago = F.max_by("close", F.when(F.col("age") >= 30, F.col("date")))
    return trailing_year.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        last_close.alias("last_close"),
        F.count("*").alias("bars"),
        F.max("close").alias("high_close"),
        F.min("close").alias("low_close"),
        F.max_by("date", F.struct("close", "age")).alias("high_date"),
        F.median("volume").alias("median_volume"),
        (F.sum(F.col("close") * traded_volume) / F.sum(traded_volume)).alias(
            "weighted_close"
        ),
        (last_close / close_30d_ago - 1).alias("change_30d"),
    )
