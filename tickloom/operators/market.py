"""Cross-sectional metrics that compare symbols with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import month_start
from tickloom.operators import ordered, series

UNKNOWN = "unknown"


def _compute_returns(bars: DataFrame) -> DataFrame:
    return series.returns(series.get_daily_closes(bars))


def find_top_movers(
    bars: DataFrame, instruments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each day's top gainers and losers per exchange.

    Spark keeps only the first `top_n` rows per group in each task before the shuffle.
    """
    daily_return = F.col("daily_return")
    listings = instruments.dropna(subset=["exchange_code"]).select(
        "symbol", "exchange_code"
    )
    movers = _compute_returns(bars).filter(daily_return != 0).join(listings, "symbol")
    with_side = movers.withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    window = Window.partitionBy("date", "exchange_code", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    ranked = with_side.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_n
    )
    return ranked.select(
        "date", "exchange_code", "side", "rank", "symbol", "close", "daily_return"
    )


def compute_market_breadth(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols per day, exchange and sector, with subtotals."""
    dims = ["exchange_code", "sector"]
    close = F.col("close")
    prev_close = F.col("previous_close")
    conditions = {
        "advancing": close > prev_close,
        "declining": close < prev_close,
        "unchanged": close == prev_close,
    }
    enriched = (
        _compute_returns(bars)
        .join(instruments.select("symbol", *dims), "symbol", "left")
        .fillna(UNKNOWN, dims)
    )
    # Roll up subtotals from the sector rows, so the bars are aggregated once instead of once per level.
    per_sector = enriched.groupBy("date", *dims).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        F.max("daily_return").alias("best_return"),
        F.min("daily_return").alias("worst_return"),
    )
    rollup = per_sector.groupingSets(
        [["date", *dims], ["date", "exchange_code"], ["date"]], "date", *dims
    ).agg(
        *[F.sum(name).alias(name) for name in conditions],
        F.max("best_return").alias("best_return"),
        F.min("worst_return").alias("worst_return"),
    )
    level = (
        F.when(F.col("exchange_code").isNull(), "all")
        .when(F.col("sector").isNull(), "exchange")
        .otherwise("sector")
    )
    return rollup.select(
        "date", level.alias("level"), *dims, *conditions, "best_return", "worst_return"
    )


def compute_momentum_deciles(bars: DataFrame) -> DataFrame:
    """Rank symbols into deciles by return within each month, and add the following month's return."""
    usable = series.filter_usable_bars(bars)
    last_close = F.max(F.struct("date", "timestamp", "close"))["close"]
    monthly_closes = usable.groupBy("symbol", month_start("date").alias("month")).agg(
        last_close.alias("close")
    )
    window = Window.partitionBy("symbol").orderBy("month")

    def get_close_at_offset(offset: int) -> Column:
        is_expected_month = F.lead("month", offset).over(window) == F.add_months(
            "month", offset
        )
        return F.when(is_expected_month, F.lead("close", offset).over(window))

    monthly_returns = monthly_closes.select(
        "month",
        "symbol",
        (F.col("close") / get_close_at_offset(-1) - 1).alias("month_return"),
        (get_close_at_offset(1) / F.col("close") - 1).alias("next_return"),
    ).filter(F.col("month_return").isNotNull())
    ranked = ordered.with_rank(monthly_returns, ["month"], ["month_return", "symbol"])
    decile = F.call_function("div", 10 * (F.col("rank") - 1), F.col("group_size")) + 1
    return ranked.select(
        "month",
        "symbol",
        "month_return",
        "rank",
        decile.cast("int").alias("decile"),
        "next_return",
    )


def compute_benchmark_beta(
    bars: DataFrame, benchmark: str, min_pairs: int = 60
) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily returns on those of `benchmark`."""
    is_benchmark = F.col("symbol") == benchmark
    market_returns = _compute_returns(bars.filter(is_benchmark)).select(
        "date", F.col("daily_return").alias("market")
    )
    # Safe to broadcast: one symbol has at most one row per calendar day, regardless of warehouse size.
    paired = _compute_returns(bars.filter(~is_benchmark)).join(
        F.broadcast(market_returns), "date"
    )

    def variance_unless_constant(col_name: str) -> Column:
        return F.when(F.max(col_name) > F.min(col_name), F.var_pop(col_name))

    moments = paired.groupBy("symbol").agg(
        F.count("*").alias("pairs"),
        F.covar_pop("daily_return", "market").alias("covariance"),
        F.avg("daily_return").alias("own_mean"),
        F.avg("market").alias("market_mean"),
        variance_unless_constant("daily_return").alias("own_variance"),
        variance_unless_constant("market").alias("market_variance"),
    )
    beta = F.try_divide("covariance", "market_variance")
    stddev_product = F.sqrt(F.col("own_variance") * F.col("market_variance"))
    return moments.filter(F.col("pairs") >= min_pairs).select(
        "symbol",
        "pairs",
        beta.alias("beta"),
        (F.col("own_mean") - beta * F.col("market_mean")).alias("alpha"),
        F.try_divide("covariance", stddev_product).alias("correlation"),
    )
