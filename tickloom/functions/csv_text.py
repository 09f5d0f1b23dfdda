"""CSV parsing and validation for bars, as strict as a database bulk loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.json_text import bind_once
from tickloom.schemas import BAR_COLUMNS

HEADER = ",".join(BAR_COLUMNS)

_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_SHORT_INTEGER_PATTERN = r"[+-]?+[0-9]{1,18}+"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Column name -> (regex the value must match, data type it must cast to).
_FIELDS = {
    "timestamp": (_INTEGER_PATTERN, "bigint"),
    "close": (_DECIMAL_PATTERN, "double"),
    "high": (_DECIMAL_PATTERN, "double"),
    "low": (_DECIMAL_PATTERN, "double"),
    "open": (_DECIMAL_PATTERN, "double"),
    "volume": (_INTEGER_PATTERN, "bigint"),
    "date": (_DATE_PATTERN, "date"),
}
_SIMPLE_LINE_PATTERN = ",".join(
    f"(?:{p.replace(_INTEGER_PATTERN, _SHORT_INTEGER_PATTERN)})?+"
    for p, _ in _FIELDS.values()
)


def lines(content: Column) -> Column:
    """Split file content into lines, dropping the LF or CRLF line endings."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def count_data_lines(content: Column) -> Column:
    """Count the non-empty lines after the header line."""
    return F.size(
        F.filter(lines(content), lambda line, index: (index > 0) & (line != ""))
    )


def parse_bar_fields(fields: list[Column]) -> list[Column]:
    """Cast fields to the seven bar columns by position. Empty, missing or unparseable fields become null."""
    data_types = {name: data_type for name, (_, data_type) in _FIELDS.items()}
    return [
        F.nullif(text, F.lit("")).try_cast(data_types[name]).alias(name)
        for name, text in zip(data_types, fields)
    ]


def line_fault(line: Column) -> Column:
    """Return null for a valid line, otherwise "field_count" or the name of its first invalid field."""

    def find_first_error(fields: Column) -> Column:
        error = F.when(F.size(fields) != len(_FIELDS), "field_count")
        for index, (name, (pattern, data_type)) in enumerate(_FIELDS.items()):
            text = F.get(fields, index)
            is_parseable = (
                text.rlike(rf"\A(?:{pattern})\z") & text.try_cast(data_type).isNotNull()
            )
            error = error.when((text != "") & ~is_parseable, name)
        return error

    # Nearly every line passes a single whole-line match; only the rest are split and validated per field.
    passes_fast_path = (
        line.rlike(rf"\A{_SIMPLE_LINE_PATTERN}\z")
        & F.right(line, F.lit(10)).try_cast("date").isNotNull()
    )
    return F.when(~passes_fast_path, bind_once(F.split(line, ","), find_first_error))
