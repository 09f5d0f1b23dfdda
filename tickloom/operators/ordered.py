"""Running aggregates and ranks over skewed keys whose rows may not fit in one task.

A standard window sends all rows of a key to one task. Here a first pass detects hot keys and splits their
rows into ordered buckets, such as hours. Each bucket is windowed independently, and the carry-over from
the other buckets comes from a second window over one summary row per bucket. The results are identical to
those of a standard window, which is all that runs for the remaining keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.grouping import find_hot_keys, is_hot_key
from tickloom.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows with the same key that precede, or follow, the current row.

    `combine` merges two partial results. `shortcut` is an equivalent but cheaper window function.
    """

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    after: bool = False
    shortcut: Callable[[WindowSpec], Column] | None = None

    def over_others(
        self, value: Column, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        sort_cols = [F.desc(name) if self.after else F.asc(name) for name in order]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        if self.shortcut:
            return self.shortcut(Window.partitionBy(*keys).orderBy(*order))
        return self.over_others(self.value, keys, order)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value)


def previous(value: Column) -> RunningAggregate:
    """Build a `lag` aggregate. `value` must increase in sort order, e.g. a struct starting with the sort key."""
    return RunningAggregate(F.max, F.greatest, value, shortcut=F.lag(value).over)


def next_value(value: Column) -> RunningAggregate:
    """Build a `lead` aggregate. `value` must increase in sort order."""
    return RunningAggregate(
        F.min, F.least, value, after=True, shortcut=F.lead(value).over
    )


def count_before() -> RunningAggregate:
    return RunningAggregate(
        F.sum,
        _null_safe_add,
        F.lit(1),
        shortcut=lambda window: F.row_number().over(window).cast("bigint") - 1,
    )


def sum_after(value: Column) -> RunningAggregate:
    """Build a sum over the following rows. The result is null or 0 if none of them has a value."""
    return RunningAggregate(F.sum, _null_safe_add, value, after=True)


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `keys` and sorted by `order`, with `hot` keys bucketed by the `stretch` expression."""

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column
    hot: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column
    ) -> SkewAwareWindow:
        """Build a window by detecting the hot keys in `df`.

        `bucket` must be non-decreasing along `order`. Neither it nor the keys may be null.
        """
        return cls(keys, order, bucket, list(find_hot_keys(df, keys)))

    def add(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per named measure. `df` may be derived from the DataFrame used to detect hot keys."""
        if not self.hot:
            return df.withColumns(
                {name: m.within(self.keys, self.order) for name, m in measures.items()}
            )
        is_hot = is_hot_key(self.keys, self.hot)
        bucketed = df.withColumn("_stretch", F.when(is_hot, self.stretch).otherwise(0))
        partition_cols = [*self.keys, "_stretch"]
        agg_exprs = [m.aggregate(m.value).alias(name) for name, m in measures.items()]
        per_bucket = bucketed.filter(is_hot).groupBy(*partition_cols).agg(*agg_exprs)
        carry_over = per_bucket.select(
            *partition_cols,
            *[
                m.over_others(F.col(name), self.keys, ["_stretch"]).alias(f"_{name}")
                for name, m in measures.items()
            ],
        )
        partials = bucketed.withColumns(
            {name: m.within(partition_cols, self.order) for name, m in measures.items()}
        )
        return partials.join(carry_over, partition_cols, "left").select(
            *df.columns,
            *[
                m.combine(F.col(name), F.col(f"_{name}")).alias(name)
                for name, m in measures.items()
            ],
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add `measures` over a one-off `SkewAwareWindow`. `df` is read more than once, so materialize it if costly."""
    return SkewAwareWindow.of(df, keys, order, bucket).add(df, **measures)


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `rank`, the 1-based row number within each key by `order`, and the key's `group_size`.

    Use this for sort orders with no natural buckets: range partitioning splits hot keys into evenly sized ones.
    """
    checkpointed = checkpoint(df)
    window = SkewAwareWindow.of(checkpointed, keys, order, F.col("_range"))
    if window.hot:
        # Range boundaries are sampled; the checkpoint keeps them stable across both passes and retries.
        checkpointed = checkpoint(
            checkpointed.repartitionByRange(*keys, *order).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    with_counts = window.add(
        checkpointed, _before=count_before(), _after=sum_after(F.lit(1))
    )
    rank = F.col("_before") + 1
    return with_counts.select(
        *df.columns,
        rank.alias("rank"),
        _null_safe_add(rank, F.col("_after")).alias("group_size"),
    )
