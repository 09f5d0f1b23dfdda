"""Backtesting of a trading strategy over each symbol's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators import series

# The position is open if `entry` is set. `due` means that the previous bar generated a buy or sell signal.
_STATE_SCHEMA = "struct<entry: int, peak: double, due: boolean, trades: array<struct<entry: int, exit: int>>>"


def _simulate_trades(bars: Column, lookback: int, stop_ratio: float) -> Column:
    """Return the (entry, exit) indices of the trades in an array of bars; the exit is null for an open trade."""
    null_index = F.lit(None).cast("int")
    null_peak = F.lit(None).cast("double")

    def build_state(
        entry: Column, peak: Column, has_signal: Column, trades: Column
    ) -> Column:
        return F.struct(
            entry.alias("entry"),
            peak.alias("peak"),
            has_signal.alias("due"),
            trades.alias("trades"),
        )

    def append_trade(state: Column, exit_: Column) -> Column:
        return F.array_append(
            state["trades"],
            F.struct(state["entry"].alias("entry"), exit_.alias("exit")),
        )

    def update_state(state: Column, bar: Column) -> Column:
        is_open = state["entry"].isNotNull()
        close = bar["close"]
        is_breakout = bar[f"breakout_{lookback}"]
        entry = F.coalesce(state["entry"], bar["position"])
        peak = F.greatest(state["peak"], close)
        return (
            F.when(
                is_open & state["due"],
                build_state(
                    null_index,
                    null_peak,
                    is_breakout,
                    append_trade(state, bar["position"]),
                ),
            )
            .when(
                is_open | state["due"],
                build_state(entry, peak, close / peak < stop_ratio, state["trades"]),
            )
            .otherwise(build_state(null_index, null_peak, is_breakout, state["trades"]))
        )

    def extract_trades(state: Column) -> Column:
        return F.when(state["entry"].isNull(), state["trades"]).otherwise(
            append_trade(state, null_index)
        )

    return F.aggregate(
        bars,
        build_state(null_index, null_peak, F.lit(False), F.array()).cast(_STATE_SCHEMA),
        update_state,
        extract_trades,
    )


def backtest_trend_strategy(
    bars: DataFrame, lookbacks: Sequence[int] = (20, 50), stop_ratio: float = 0.9
) -> DataFrame:
    """Return the trades of a breakout strategy with a trailing stop, backtested per symbol and lookback.

    With no open position, a close above all of the previous `lookback` closes is a buy signal. With one, a close
    below `stop_ratio` times the peak since entry is a sell signal. Orders fill at the next bar's close to avoid
    look-ahead bias. An open position is valued at the last close, and `equity` compounds the trades' `growth`.

    Window functions detect breakouts. Position-dependent logic runs as a fold over each symbol's array of bars.
    """
    bar_index = F.row_number().over(series.symbol_date_window()) - 1
    breakouts = [
        (
            (bar_index >= n)
            & (F.col("close") > F.max("close").over(series.trailing_window(n, skip=1)))
        ).alias(f"breakout_{n}")
        for n in lookbacks
    ]
    signals = series.get_daily_closes(bars).select(
        "symbol", bar_index.alias("position"), "date", "close", *breakouts
    )
    bars_by_symbol = signals.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*signals.columns[1:]))).alias("bars")
    )
    bar_array = F.col("bars")

    def build_trades(lookback: int) -> Column:
        def to_trade_struct(indices: Column) -> Column:
            entry_bar = bar_array[indices["entry"]]
            exit_bar = F.get(bar_array, indices["exit"])
            return F.struct(
                F.lit(lookback).alias("lookback"),
                entry_bar["date"].alias("entry_date"),
                entry_bar["close"].alias("entry_close"),
                exit_bar["date"].alias("exit_date"),
                F.coalesce(
                    exit_bar["close"], F.element_at(bar_array, -1)["close"]
                ).alias("exit_close"),
            )

        return F.transform(
            _simulate_trades(bar_array, lookback, stop_ratio), to_trade_struct
        )

    trades = bars_by_symbol.select(
        "symbol", F.inline(F.concat(*map(build_trades, lookbacks)))
    )
    cumulative_window = Window.partitionBy("symbol", "lookback").orderBy("entry_date")
    trades_with_growth = trades.withColumn(
        "growth", F.col("exit_close") / F.col("entry_close")
    )
    return trades_with_growth.withColumn(
        "equity", F.product("growth").over(cumulative_window)
    )
