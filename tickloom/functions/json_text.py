"""Strict JSON parsing and serialization.

Spark's JSON functions are lenient: they accept single quotes and `NaN`, coerce numbers to strings
and stop reading after the first value. These expressions parse strictly, so that a pipeline can
distinguish valid responses from corrupt ones, and run entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD = "_corrupt_record"
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "tickloom_end_of_text"
_NUMBER_MARKER = "tickloom_number:"
# Captures the text up to the next number outside a string literal (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array with a trailing sentinel, which is at index 1 only if the text is one value."""
    return F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )


def parse_struct(text: Column, fields: str) -> Column:
    """Parse the declared `fields` of a JSON object, returning null for malformed text or a type mismatch."""
    schema = f"values array<struct<{fields}, {_END_SENTINEL} boolean>>, {CORRUPT_RECORD} string"

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        return F.when(
            parsed[CORRUPT_RECORD].isNull() & F.get(values, 1)[_END_SENTINEL],
            F.get(values, 0),
        )

    return bind_once(
        F.from_json(_wrap_with_sentinel(text), schema, STRICT_OPTIONS), unwrap
    )


def parse_variant(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one well-formed JSON value."""

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(
            parsed, f"$.values[1].{_END_SENTINEL}", "boolean"
        )
        return F.when(has_sentinel, F.try_variant_get(parsed, "$.values[0]", "variant"))

    return bind_once(F.try_parse_json(_wrap_with_sentinel(text)), unwrap)


def cast_if_type(value: Column, type_pattern: str, cast_to: str) -> Column:
    """Cast a variant if its type matches `type_pattern`; otherwise return null instead of coercing it."""
    return F.when(
        F.schema_of_variant(value).rlike(type_pattern),
        F.try_variant_get(value, "$", cast_to),
    )


def string_or_null(value: Column) -> Column:
    return cast_if_type(value, "^STRING$", "string")


def extract_object_json(text: Column, path: str) -> Column:
    """Extract the object at `path` as single-line JSON, keeping all fields and leaving non-ASCII text unescaped."""

    def unescape_token(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE")
        return F.when(token.rlike(f"^{_SURROGATE_PAIR_PATTERN}"), character).otherwise(
            token
        )

    def unescape_surrogate_pairs(extracted: Column) -> Column:
        tokens = F.regexp_extract_all(
            extracted, F.lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
        )
        has_surrogates = extracted.contains("\\uD")
        return F.when(
            has_surrogates, F.array_join(F.transform(tokens, unescape_token), "")
        ).otherwise(extracted)

    def restore_number_literals(extracted: Column) -> Column:
        quoted = F.get_json_object(
            F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'),
            path,
        )
        restored = F.regexp_replace(quoted, f'"{_NUMBER_MARKER}([0-9.eE+-]+)"', "$1")
        return F.when(extracted.contains('Infinity"'), restored).otherwise(extracted)

    # get_json_object serializes numbers that overflow a double as the string "Infinity", and characters above
    # U+FFFF as escaped surrogate pairs.
    return bind_once(
        bind_once(F.get_json_object(text, path), restore_number_literals),
        unescape_surrogate_pairs,
    )


def to_json_line(value: Column) -> Column:
    """Serialize a struct as single-line JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
