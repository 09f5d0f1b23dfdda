"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import SLICE_BYTES
from tickloom.operators.grouping import find_hot_keys, is_hot_key
from tickloom.scratch import materialize, get_scratch_dir, materialize_to_parquet
from tickloom.session import temporary_settings
from tickloom.sources import files

# Broadcast threshold, in rows, for tables of a few fixed-width columns. Larger tables use a shuffle join.
BROADCAST_ROWS = 500_000

# Spark's default batch sizes suit narrow rows. The Parquet reader and both the JVM and Python sides of a UDF
# buffer whole batches, which would be tens of megabytes each for text columns.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def sanitize_text(column: str | Column) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count(column: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def in_fold(column: str | Column, num_folds: int, fold: int) -> Column:
    """Check whether an id hashes to `fold`, using the CRC-32 of its string form modulo `num_folds`. False for null."""
    id_bytes = (
        (F.col(column) if isinstance(column, str) else column)
        .cast("string")
        .cast("binary")
    )
    return F.coalesce(F.crc32(id_bytes) % num_folds == fold, F.lit(False))


def text_digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text, for use as a fixed-width key."""
    return F.unhex(F.md5(text.cast("binary")))


def use_small_batches(spark: SparkSession) -> None:
    """Apply `SMALL_BATCHES` to the session without restoring it, for text results the caller evaluates later."""
    for name, value in SMALL_BATCHES.items():
        spark.conf.set(name, value)


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize a text-processing step with the `SMALL_BATCHES` settings temporarily applied."""
    with temporary_settings(rows.sparkSession, SMALL_BATCHES):
        return materialize(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows to temporary Parquet files. They are deleted on exit, so no result may still depend on them."""
    temp_dir = files.new_owned_path(f"{get_scratch_dir(rows.sparkSession)}/rows_")
    try:
        yield materialize_to_parquet(rows, temp_dir)
    finally:
        files.remove_own(rows.sparkSession, temp_dir)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most `BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with a table of one row per key, without sending all rows of a hot key to a single task.

    Rows with hot keys are broadcast-joined with the matching rows of `table`, whose number is bounded by
    `find_hot_keys`. Only the remaining rows are shuffled. `how` must be "left" or "inner".
    """
    quoted_keys = [f"`{key}`" for key in keys]
    hot_keys = find_hot_keys(rows, quoted_keys)
    if not hot_keys:
        return rows.join(table, list(keys), how)
    is_hot = is_hot_key(quoted_keys, hot_keys)
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(table.filter(is_hot)), list(keys), how
    )
    return rows.filter(~is_hot).join(table, list(keys), how).unionByName(hot_joined_df)


def broadcast_or_skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with a narrow, materialized table of one row per key, by broadcast if it is small or else `skew_join`."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    return skew_join(rows, table, keys, how)


def with_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
    **extra_cols: Column,
) -> DataFrame:
    """Left-join `rows` to the materialized lookup `table` on `key` and add the columns returned by `derive`.

    `derive` receives a struct of `key`, the `extra_cols` expressions and the lookup columns, which are null if there
    is no match. Input columns are nested in a struct during the join to avoid column name collisions.
    """
    aliased_cols = [value.alias(name) for name, value in extra_cols.items()]
    joined_df = broadcast_or_skew_join(
        rows.select(F.struct("*").alias("_row"), key.alias("key"), *aliased_cols),
        table,
        ["key"],
    )
    derived_cols = derive(
        F.struct(*[name for name in joined_df.columns if name != "_row"])
    )
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in derived_cols
    ]
    return joined_df.select(
        *[F.col("_row")[name].alias(name) for name in passthrough_cols],
        *[value.alias(name) for name, value in derived_cols.items()],
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.coalesce(all_finite, F.lit(False))
