"""Analytics queries over the warehouse bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtests, baskets, indicators, market, sketches
from tickloom.queries.ingestion import BENCHMARK
from tickloom.sources.tables import read_table, read_tables


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative return for each bar.

    Returns are computed between consecutive bars, regardless of date gaps. Outliers are kept.
    """
    return indicators.compute_daily_returns(
        read_table(spark, data_dir, "warehouse_bars")
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars.

    Weeks start on Monday, and incomplete periods are included. Missing values are ignored.
    """
    return indicators.resample_bars(read_table(spark, data_dir, "warehouse_bars"))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling volatility and relative volume for each bar.

    Windows are measured in bars, not days, and an indicator is null until its window is full. There is no look-ahead.
    """
    return indicators.compute_rolling_indicators(
        read_table(spark, data_dir, "warehouse_bars")
    )


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and the relative strength index (RSI) for each bar.

    The EMAs span 12 and 26 bars and are seeded with the first close. The RSI spans 14 bars and starts on the 15th
    bar.
    """
    return indicators.compute_smoothed_indicators(
        read_table(spark, data_dir, "warehouse_bars")
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's 20-bar and 50-bar moving averages crossed.

    Days on which the averages are approximately equal are skipped, so a symbol's crossovers alternate in direction.
    """
    return indicators.find_moving_average_crossovers(
        read_table(spark, data_dir, "warehouse_bars")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date.

    Drawdown is a fraction of the peak. A symbol that never declined has a drawdown of 0 and null dates.
    """
    return indicators.max_drawdown(read_table(spark, data_dir, "warehouse_bars"))


def symbol_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dashboard row per symbol: last price, yearly range, typical volume and recent change.

    The trailing year ends at each symbol's latest bar, so a stale symbol still gets a complete row.
    """
    return indicators.summarise_trailing_year(
        read_table(spark, data_dir, "warehouse_bars")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five gainers and losers per day and exchange.

    Ties are broken by symbol. Unchanged symbols and those without an exchange are excluded.
    """
    return market.find_top_movers(
        *read_tables(spark, data_dir, "warehouse_bars", "instruments")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day, by sector and exchange and in total.

    Shows whether a move was broad or driven by a few symbols. Missing instrument metadata is grouped as "unknown".
    """
    return market.compute_market_breadth(
        *read_tables(spark, data_dir, "warehouse_bars", "instruments")
    )


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols into deciles by monthly return, and include the following month's return.

    Averaging `next_return` per decile shows whether momentum persisted. Decile 1 has the lowest returns.
    """
    return market.compute_momentum_deciles(
        read_table(spark, data_dir, "warehouse_bars")
    )


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's beta against the benchmark index.

    Beta and alpha are the slope and intercept from regressing daily returns on benchmark returns, over at least 60
    overlapping days. Results are not annualised.
    """
    return market.compute_benchmark_beta(
        read_table(spark, data_dir, "warehouse_bars"), benchmark
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of daily returns for each month.

    The 1st and 99th percentiles show the tails. The maximum rank error is about 0.1%.
    """
    return sketches.estimate_return_quantiles(
        read_table(spark, data_dir, "warehouse_bars")
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's performance as an equal-weighted basket, rebalanced daily.

    Constituents with no bar on a given day are excluded from that day's mean.
    """
    return baskets.compute_basket_performance(
        *read_tables(spark, data_dir, "warehouse_bars", "watchlists")
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's one-day value at risk (VaR), expected shortfall and breach frequency.

    Both risk measures use the worst five of the previous 100 daily losses, so about 5% of days should breach VaR.
    """
    return baskets.value_at_risk(
        *read_tables(spark, data_dir, "warehouse_bars", "watchlists")
    )


def backtest_trend_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying 20-day and 50-day highs with a 10% trailing stop, and return the trades.

    Signals are filled at the next close with no transaction costs. `equity` compounds the trades in each backtest.
    """
    return backtests.backtest_trend_strategy(
        read_table(spark, data_dir, "warehouse_bars")
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for symbols that share a watchlist.

    High correlations indicate poor diversification. Each pair requires 60 overlapping days and is deduplicated
    across watchlists.
    """
    return baskets.basket_correlations(
        *read_tables(spark, data_dir, "warehouse_bars", "watchlists")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster watched symbols into the connected components of their correlation graph.

    Symbols that share a watchlist are connected if their correlation is at least 0.6. Each cluster is labelled with
    its lowest symbol, and an isolated symbol forms its own cluster.
    """
    return baskets.correlation_clusters(
        *read_tables(spark, data_dir, "warehouse_bars", "watchlists")
    )
