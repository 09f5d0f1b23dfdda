"""Reports on a bucket's inventory: a table of (object_key, modified_at, content), one row per file.

A listing of real files also has `size_bytes`, so reports that only need sizes don't read file contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import csv_text, object_keys
from tickloom.operators.grouping import spread

_MAX_SYMBOLS_IN_ERROR = 10


class MissingOutputError(RuntimeError):
    """Raised when expected CSV output is missing for one or more symbols."""


def require_outputs(missing: DataFrame) -> None:
    """Raise `MissingOutputError` if `missing` is not empty, listing the first few symbols."""
    examples = [
        row.symbol
        for row in missing.select("symbol")
        .orderBy("symbol")
        .head(_MAX_SYMBOLS_IN_ERROR)
    ]
    if examples:
        raise MissingOutputError(
            f"No CSV output for {missing.count()} symbols, such as {examples}"
        )


def _file_size_bytes(objects: DataFrame) -> Column:
    return (
        F.col("size_bytes")
        if "size_bytes" in objects.columns
        else F.octet_length("content").cast("bigint")
    )


def manifest(objects: DataFrame) -> DataFrame:
    """List every file with its symbol, kind and size in bytes."""
    key, kind = F.col("object_key"), F.col("kind")
    symbol = F.when(kind == "raw", object_keys.raw_symbol(key)).when(
        kind != "other", object_keys.output_symbol(key)
    )
    return objects.withColumn("kind", object_keys.kind(key)).select(
        "object_key",
        symbol.alias("symbol"),
        "kind",
        _file_size_bytes(objects).alias("size_bytes"),
        "modified_at",
    )


def raw_documents(objects: DataFrame) -> DataFrame:
    """Filter the inventory to raw documents and add the `symbol` parsed from each object key."""
    raw = objects.filter(F.col("object_key").endswith(object_keys.RAW_SUFFIX))
    return raw.withColumn("symbol", object_keys.raw_symbol(F.col("object_key"))).dropna(
        subset=["symbol"]
    )


def filter_csv_outputs(objects: DataFrame) -> DataFrame:
    """Filter the inventory to CSV outputs and add the `symbol` parsed from each object key."""
    files = objects.filter(F.col("object_key").endswith(object_keys.CSV_SUFFIX))
    return files.withColumn(
        "symbol", object_keys.symbol_from_csv_key(F.col("object_key"))
    ).dropna(subset=["symbol"])


def get_first_outputs(objects: DataFrame) -> DataFrame:
    """Return each symbol's first CSV file by object key, with data line counts for that file and for the rest."""
    files = filter_csv_outputs(objects).withColumn(
        "lines", csv_text.count_data_lines(F.col("content")).cast("bigint")
    )
    per_symbol = files.groupBy("symbol").agg(
        F.min("object_key").alias("first_key"),
        F.count("*").alias("file_count"),
        F.min_by("lines", "object_key").alias("first_lines"),
        F.sum("lines").alias("all_lines"),
    )
    return per_symbol.withColumn(
        "other_lines", F.col("all_lines") - F.col("first_lines")
    ).drop("all_lines")


def compute_output_sizes(objects: DataFrame) -> DataFrame:
    """Compute the `file_count` and total `size_bytes` of the CSV output for each symbol that has any."""
    outputs = filter_csv_outputs(objects).groupBy("symbol")
    return outputs.agg(
        F.count("*").alias("file_count"),
        F.sum(_file_size_bytes(objects)).alias("size_bytes"),
    )


def build_storage_paths(watchlists: DataFrame) -> DataFrame:
    """Return each watchlist symbol's storage paths and the number of watchlists that contain it."""
    symbol = F.col("symbol")
    list_counts = (
        watchlists.filter(symbol != "")
        .groupBy("symbol")
        .agg(F.countDistinct("list_id").alias("list_count"))
    )
    return list_counts.select(
        "symbol",
        object_keys.raw_key(symbol).alias("raw_key"),
        object_keys.output_prefix(symbol).alias("output_prefix"),
        "list_count",
    )


def missing_outputs(
    watchlists: DataFrame, objects: DataFrame, strict: bool = False
) -> DataFrame:
    """Return watchlist symbols with no CSV output. With `strict`, raise `MissingOutputError` if there are any."""
    keys = objects.select("object_key")
    raw_symbols = raw_documents(keys).select("symbol", F.lit(True).alias("has_raw"))
    missing = (
        build_storage_paths(watchlists)
        .join(
            filter_csv_outputs(keys).select("symbol").distinct(), "symbol", "left_anti"
        )
        .join(raw_symbols, "symbol", "left")
        .select(
            "symbol",
            "raw_key",
            "output_prefix",
            F.col("has_raw").isNotNull().alias("has_raw"),
            "list_count",
        )
    )
    if strict:
        require_outputs(missing)
    return missing


def validate_csv_lines(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per CSV line with `line_number`, `is_data` and a `fault` for data lines that won't load."""
    lines = files.select(
        *keep_cols,
        F.posexplode(csv_text.lines(F.col("content"))).alias("index", "line"),
    )
    is_data = (F.col("index") > 0) & (F.col("line") != "")
    return lines.select(
        *keep_cols,
        (F.col("index") + 1).alias("line_number"),
        is_data.alias("is_data"),
        F.when(is_data, csv_text.line_fault(F.col("line"))).alias("fault"),
        "line",
    )


def find_csv_rejects(objects: DataFrame) -> DataFrame:
    """Return every CSV output line that would abort a load."""
    files = spread(
        filter_csv_outputs(objects).select("object_key", "symbol", "content")
    )
    invalid_lines = validate_csv_lines(files, ["object_key", "symbol"]).filter(
        F.col("fault").isNotNull()
    )
    return invalid_lines.select("object_key", "line_number", "symbol", "fault", "line")


def find_orphaned_storage(
    objects: DataFrame, bars: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return storage usage for symbols that have files or warehouse rows but are not on any watchlist."""
    files = objects.select(
        object_keys.owner(F.col("object_key")).alias("symbol"),
        _file_size_bytes(objects).alias("bytes"),
    )
    usage = (
        files.unionByName(bars.select("symbol", "date"), allowMissingColumns=True)
        .dropna(subset=["symbol"])
        .groupBy("symbol")
        .agg(
            F.count("bytes").alias("object_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("size_bytes"),
            F.count_if(F.col("bytes").isNull()).alias("warehouse_rows"),
            F.max("date").alias("last_date"),
        )
    )
    return usage.join(watchlists.select("symbol").distinct(), "symbol", "left_anti")
