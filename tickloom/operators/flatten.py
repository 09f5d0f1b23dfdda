"""Conversions between column-oriented price documents and one row per bar.

Flattening never shuffles, filters or cleans the data: nulls, duplicates and invalid prices are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import SECONDS_PER_DAY, floor_div, local_date, utc_date
from tickloom.functions.json_text import to_json_line
from tickloom.schemas import BAR_FIELDS, QUOTE_FIELDS, WAREHOUSE_COLUMNS

_PACKING_BLOCK_SECONDS = 64 * SECONDS_PER_DAY


def explode_quotes(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per quote, with its `quote_index` and the document's full `timestamp` array."""
    return documents.select(
        *keep_cols,
        "timestamp",
        F.posexplode("indicators.quote").alias("quote_index", "quote"),
    )


def expand_quotes(quotes: DataFrame) -> DataFrame:
    """Promote the five arrays of the `quote` struct to top-level columns."""
    return quotes.select(
        "*", *[F.col("quote")[field].alias(field) for field in QUOTE_FIELDS]
    ).drop("quote")


def zip_arrays(df: DataFrame, array_cols: Sequence[str] = BAR_FIELDS) -> DataFrame:
    """Replace parallel arrays with one array of structs, `zipped`, padding the shorter ones with null."""
    return df.withColumn("zipped", F.arrays_zip(*array_cols)).drop(*array_cols)


def explode_arrays(df: DataFrame, array_cols: Sequence[str] = BAR_FIELDS) -> DataFrame:
    """Explode parallel arrays into one row per `position`, up to the length of the longest array."""
    keep_cols = [name for name in df.columns if name not in array_cols]
    exploded = zip_arrays(df, array_cols).select(
        *keep_cols, F.posexplode("zipped").alias("position", "entry")
    )
    return exploded.select(*keep_cols, "position", "entry.*")


def flatten_documents(
    documents: DataFrame,
    keep_cols: Sequence[str] = ("symbol",),
    zone: Column | str | None = None,
) -> DataFrame:
    """Flatten valid documents into bars: `keep_cols`, `quote_index`, `position`, the six bar fields and `date`.

    Dates are in UTC unless `zone` is a time zone name or a time zone column included in `keep_cols`. A quote
    with a missing array is silently dropped, so validate documents before flattening them.
    """
    bars = explode_arrays(expand_quotes(explode_quotes(documents, keep_cols)))
    return bars.withColumn(
        "date", utc_date("timestamp") if zone is None else local_date("timestamp", zone)
    )


def warehouse_rows(documents: DataFrame) -> DataFrame:
    """Flatten valid documents into bars with the eight-column warehouse schema."""
    return flatten_documents(documents).select(*WAREHOUSE_COLUMNS)


def pack_bars(bars: DataFrame) -> DataFrame:
    """Collect bars into one row per symbol, with `bar_count` and six parallel arrays sorted by the bar fields.

    This is the inverse of flattening. Because all of a symbol's bars end up in one row, they are first sorted
    and packed in blocks of about two months, so the final step only concatenates a few compact arrays.
    """
    block = floor_div("timestamp", _PACKING_BLOCK_SECONDS).alias("block")
    blocks = (
        bars.filter(F.col("symbol").isNotNull())
        .groupBy("symbol", block)
        .agg(F.sort_array(F.collect_list(F.struct(*BAR_FIELDS))).alias("bars"))
        .select(
            "symbol",
            F.struct("block", *[F.col("bars")[f].alias(f) for f in BAR_FIELDS]).alias(
                "arrays"
            ),
        )
    )
    sorted_blocks = blocks.groupBy("symbol").agg(
        F.sort_array(F.collect_list("arrays")).alias("blocks")
    )
    packed = sorted_blocks.select(
        "symbol", *[F.flatten(F.col("blocks")[f]).alias(f) for f in BAR_FIELDS]
    )
    return packed.select(
        "symbol", F.size("timestamp").cast("bigint").alias("bar_count"), *BAR_FIELDS
    )


def serialize_packed_bars(packed: DataFrame) -> DataFrame:
    """Serialize the output of `pack_bars` to (symbol, document) rows of single-quote JSON price documents."""
    document = F.struct(
        F.struct("symbol").alias("meta"),
        "timestamp",
        F.struct(F.array(F.struct(*QUOTE_FIELDS)).alias("quote")).alias("indicators"),
    )
    return packed.select("symbol", to_json_line(document).alias("document"))
