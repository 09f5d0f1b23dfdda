"""Aggregations and joins for skewed data, where one key has a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is a hot key: its rows are never all sent to a single task.
ROWS_PER_KEY = 20_000

_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 2_000
_MAX_SALTS = 100_000


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key by `order`, with nulls sorting lowest and `extra_aggs` added as columns.

    Map-side aggregation leaves one row per key per task before the shuffle, so hot keys cost no more than others.
    """
    return _select_row_per_key(F.max, df, keys, order, extra_aggs)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by `order`."""
    return _select_row_per_key(F.min, df, keys, order, ())


def _select_row_per_key(
    agg_fn, df: DataFrame, keys: Sequence[str], order: Sequence[str], extra_aggs
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in keys and name not in order]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order, *other_cols)).alias("_row"), *extra_aggs
    )
    columns = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 1 :])


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters on it don't evaluate it again."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Streams and inputs that Spark estimates to be large are returned unchanged, so they incur no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        > cores * _SMALL_BYTES_PER_CORE
    ):
        return df
    return df.repartition(cores)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> dict[int, int]:
    """Return {xxhash64 of key: row count} for keys with more than `min_rows` rows (default `ROWS_PER_KEY`).

    Scans only the key columns. The result is limited to the `_MAX_HOT_KEYS` most frequent keys; any key beyond
    that limit accounts for less than 1 / `_MAX_HOT_KEYS` of the rows.
    """
    counts = (
        df.groupBy(F.xxhash64(*keys).alias("key"))
        .count()
        .filter(F.col("count") > (min_rows or ROWS_PER_KEY))
    )
    return dict(counts.orderBy(F.desc("count"), "key").limit(_MAX_HOT_KEYS).collect())


def is_hot_key(keys: Sequence[str], hot: Collection[int]) -> Column:
    """Return whether a row's key hash is in `hot`, the result of `find_hot_keys`."""
    return F.expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hot))})")


def max_row_per_step(
    df: DataFrame, key: str, step: str, order: Sequence[str], hot: Collection[int]
) -> DataFrame:
    """Deduplicate on (key, step) like `max_row_per_key`, leaving the rows partitioned by `key` and sorted by `step`.

    This takes a single shuffle, which downstream windows can reuse. The `hot` keys are pre-aggregated before
    it, so a task receives at most one row per step for each of them.
    """
    if hot:
        is_hot = is_hot_key([key], hot)
        df = df.filter(~is_hot).unionByName(
            max_row_per_key(df.filter(is_hot), [key, step], order)
        )
    next_step = F.lead(step).over(Window.partitionBy(key).orderBy(step, *order))
    return (
        df.withColumn("_is_last", ~F.col(step).eqNullSafe(next_step))
        .filter("_is_last")
        .drop("_is_last")
    )


def aggregate_per_key(
    df: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a chain of aggregations whose grouping columns all include `key`, using a single shuffle.

    Hot keys are processed separately, with a map-side aggregation and a shuffle at each step.
    """
    hot = find_hot_keys(df, [key])
    if not hot:
        return agg_fn(df.repartition(key))
    is_hot = is_hot_key([key], hot)
    return agg_fn(df.filter(~is_hot).repartition(key)).unionByName(
        agg_fn(df.filter(is_hot))
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot: Mapping[int, int] | None = None
) -> DataFrame:
    """Inner join `facts` to a lookup with one row per key, salting hot keys and replicating their lookup rows.

    Use this for skew that adaptive query execution doesn't handle: skewed join output when the lookup rows are
    wide, or a join whose partitioning is reused by the next step. By default, `hot` is computed from `facts`.
    """
    hot = find_hot_keys(facts, [key], _ROWS_PER_SALT) if hot is None else hot
    if not hot:
        return facts.join(lookup, key)
    # Safe to broadcast: at most _MAX_HOT_KEYS rows.
    counts = F.broadcast(
        facts.sparkSession.createDataFrame(
            list(hot.items()), "_key bigint, _rows bigint"
        )
    )
    num_salts = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / _ROWS_PER_SALT), F.lit(_MAX_SALTS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(counts, F.xxhash64(key) == F.col("_key"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    salted = add_salt(facts, F.pmod(F.xxhash64(*facts.columns), num_salts))
    return salted.join(
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))), [key, "_salt"]
    ).drop("_salt")
