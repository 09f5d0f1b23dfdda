"""Performance, risk and member correlations of watchlists treated as baskets of symbols."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import matrices
from tickloom.operators import series
from tickloom.operators.graphs import connected_components
from tickloom.operators.grouping import salted_join
from tickloom.scratch import checkpoint

MIN_COMMON_DATES = 60
BLOCK_SIZE = 256

# A breach must exceed the value at risk by more than this, so floating-point summation order cannot affect the result.
_ROUNDING_TOLERANCE = 1e-9
_PAIR_SCHEMA = "first string, second string, common_dates bigint, correlation double"


def members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct (list_id, symbol) pairs with a non-null symbol, exactly as entered."""
    return watchlists.dropna(subset=["symbol"]).select("list_id", "symbol").distinct()


def assign_blocks(list_members: DataFrame, block_size: int) -> DataFrame:
    """Hash each watchlist's members into blocks of about `block_size`, adding the `blocks` count and `block` index."""
    block_counts = list_members.groupBy("list_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return list_members.join(block_counts, "list_id").withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.col("blocks"))
    )


def _compute_daily_means(
    bars: DataFrame, watchlists: DataFrame, value_column: str
) -> DataFrame:
    """Average a column of `series.returns` per watchlist and date, and count the `members` that have a return."""
    vectors = series.collect_vectors(
        series.returns(series.get_daily_closes(bars)), F.col(value_column)
    )
    holdings = salted_join(members(watchlists), vectors, "symbol")
    daily_values = holdings.select("list_id", F.inline(F.arrays_zip("days", "values")))
    return daily_values.groupBy(
        "list_id", F.date_from_unix_date("days").alias("date")
    ).agg(F.count("*").alias("members"), F.avg("values").alias(value_column))


def value_at_risk(
    bars: DataFrame, watchlists: DataFrame, lookback: int = 100, tail_size: int = 5
) -> DataFrame:
    """Compare each watchlist's daily loss with its historical value at risk (VaR), once it has `lookback` prior losses.

    VaR is the smallest of the `tail_size` worst losses in the lookback window, and expected shortfall is their
    mean. `breach_rate` is the cumulative fraction of the watchlist's days on which the loss exceeded VaR.
    """
    losses = _compute_daily_means(bars, watchlists, "daily_return").withColumn(
        "loss", -F.col("daily_return")
    )
    date_window = Window.partitionBy("list_id").orderBy("date")
    loss_history = losses.withColumn(
        "past", F.collect_list("loss").over(date_window.rowsBetween(-lookback, -1))
    )
    tail_losses = F.slice(F.sort_array("past", asc=False), 1, tail_size)
    risk_metrics = (
        loss_history.where(F.size("past") == lookback)
        .withColumn("worst", tail_losses)
        .select(
            "list_id",
            "date",
            "loss",
            F.array_min("worst").alias("value_at_risk"),
            (
                F.aggregate("worst", F.lit(0.0), lambda total, loss: total + loss)
                / tail_size
            ).alias("expected_shortfall"),
        )
    )
    flagged_metrics = risk_metrics.withColumn(
        "breach", F.col("loss") - F.col("value_at_risk") > _ROUNDING_TOLERANCE
    )
    return flagged_metrics.withColumn(
        "breach_rate", F.avg(F.col("breach").cast("int")).over(date_window)
    )


def compute_basket_performance(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's daily growth as an equal-weighted basket, and its index level (base 100)."""
    daily_growth = _compute_daily_means(bars, watchlists, "growth")
    cumulative_window = (
        Window.partitionBy("list_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_growth.withColumn(
        "level", 100 * F.product("growth").over(cumulative_window)
    )


def _correlate_tile(
    tile: pa.Table, is_diagonal: bool, at_least: float | None
) -> pa.Table:
    returns = matrices.to_dense_matrix(tile, absent=np.nan)
    is_left = np.asarray(tile["is_left"])
    left_indices = np.flatnonzero(is_left)
    right_indices = left_indices if is_diagonal else np.flatnonzero(~is_left)
    common_dates, correlation = matrices.correlations(
        returns[left_indices], returns[right_indices], MIN_COMMON_DATES
    )
    pair_mask = common_dates >= MIN_COMMON_DATES
    if at_least is not None:
        pair_mask &= correlation >= at_least
    rows, columns = np.nonzero(np.triu(pair_mask, 1) if is_diagonal else pair_mask)
    return pa.table(
        {
            "first": tile["symbol"].take(left_indices[rows]),
            "second": tile["symbol"].take(right_indices[columns]),
            "common_dates": common_dates[rows, columns],
            "correlation": pa.array(correlation[rows, columns], from_pandas=True),
        }
    )


def _find_correlated_members(
    closes: DataFrame, list_members: DataFrame, at_least: float | None, block_size: int
) -> DataFrame:
    """Correlate watchlist members by tiled matrix multiplication, pairing blocks of about `block_size` members.

    A typical watchlist fits in one tile. A large one is split into many tiles that are distributed across
    tasks, and only pairs that pass the thresholds are emitted as rows.
    """
    vectors = series.build_return_vectors(closes, MIN_COMMON_DATES, clipped=False)
    tiles = (
        salted_join(assign_blocks(list_members, block_size), vectors, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "list_id",
            F.least("block", "other").alias("left_block"),
            F.greatest("block", "other").alias("right_block"),
            (F.col("block") <= F.col("other")).alias("is_left"),
            *vectors.columns,
        )
    )

    def correlate(key: tuple, tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, key[1].as_py() == key[2].as_py(), at_least)

    pairs = tiles.groupBy("list_id", "left_block", "right_block").applyInArrow(
        correlate, _PAIR_SCHEMA
    )
    canonical_pair = [
        F.least("first", "second").alias("symbol_a"),
        F.greatest("first", "second").alias("symbol_b"),
    ]
    return pairs.groupBy(*canonical_pair).agg(
        F.count("*").alias("shared_lists"),
        F.min("common_dates").alias("common_dates"),
        F.min("correlation").alias("correlation"),
    )


def basket_correlations(
    bars: DataFrame, watchlists: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the correlation of daily returns for symbol pairs that share a watchlist and enough trading days."""
    return _find_correlated_members(
        series.get_daily_closes(bars), members(watchlists), None, block_size
    )


def correlation_clusters(
    bars: DataFrame,
    watchlists: DataFrame,
    at_least: float = 0.6,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster watched symbols into connected components, where edges link correlated symbols on the same watchlist."""
    list_members = members(watchlists)
    correlated_pairs = _find_correlated_members(
        series.get_daily_closes(bars), list_members, at_least, block_size
    )
    edges = checkpoint(
        correlated_pairs.select(
            F.col("symbol_a").alias("low"), F.col("symbol_b").alias("high")
        )
    )
    degrees = (
        edges.select(F.explode(F.array("low", "high")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("links"))
    )
    components = connected_components(edges).toDF("symbol", "cluster")
    cluster_sizes = components.groupBy("cluster").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    watched_symbols = (
        series.filter_usable_bars(bars)
        .select("symbol")
        .distinct()
        .join(list_members, "symbol", "left_semi")
    )
    return (
        watched_symbols.join(degrees, "symbol", "left")
        .join(components, "symbol", "left")
        .withColumn("cluster", F.coalesce("cluster", "symbol"))
        .join(cluster_sizes, "cluster", "left")
        .fillna({"cluster_size": 1, "links": 0})
        .select("symbol", "cluster", "cluster_size", "links")
    )
