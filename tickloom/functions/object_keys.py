"""Keys in a bucket laid out as `<symbol>/prices.json` and `<symbol>/formatted_prices/...`.

Symbols may hold slashes, so a key is cut at these endings and never at its first slash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed segments of the key layout.
RAW_SUFFIX = "/prices.json"
OUTPUT_FOLDER = "/formatted_prices/"
CSV_SUFFIX = ".csv"
MARKER_NAME = "_SUCCESS"


def raw_key(symbol: Column) -> Column:
    return F.concat(symbol, F.lit(RAW_SUFFIX))


def output_prefix(symbol: Column) -> Column:
    return F.concat(symbol, F.lit(OUTPUT_FOLDER))


def marker_key(symbol: Column) -> Column:
    return F.concat(symbol, F.lit(OUTPUT_FOLDER + MARKER_NAME))


def _strip_suffix(key: Column, suffix: str) -> Column:
    symbol_length = F.length(key) - len(suffix)
    return F.when(
        key.endswith(suffix) & (symbol_length > 0), F.left(key, symbol_length)
    )


def raw_symbol(key: Column) -> Column:
    """Extract the symbol from a raw document key, or return null for other keys."""
    return _strip_suffix(key, RAW_SUFFIX)


def symbol_from_marker_key(key: Column) -> Column:
    """Extract the symbol from a `_SUCCESS` marker key, or return null for other keys."""
    return _strip_suffix(key, OUTPUT_FOLDER + MARKER_NAME)


def output_symbol(key: Column) -> Column:
    """Extract the symbol from a key at any depth under an output folder, or return null for other keys."""
    return F.when(
        F.instr(key, OUTPUT_FOLDER) > 1, F.substring_index(key, OUTPUT_FOLDER, 1)
    )


def symbol_from_csv_key(key: Column) -> Column:
    """Extract the symbol from a CSV output key, or return null for other keys."""
    return F.when(key.endswith(CSV_SUFFIX), output_symbol(key))


def owner(key: Column) -> Column:
    """Return the symbol that an object's storage usage is attributed to, or null if there is none."""
    return F.coalesce(output_symbol(key), raw_symbol(key))


def kind(key: Column) -> Column:
    """Classify a key as "raw", "csv", "marker" or "other"."""
    return (
        F.when(raw_symbol(key).isNotNull(), "raw")
        .when(symbol_from_csv_key(key).isNotNull(), "csv")
        .when(key == marker_key(output_symbol(key)), "marker")
        .otherwise("other")
    )
