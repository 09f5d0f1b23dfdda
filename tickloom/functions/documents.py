"""Parsing and validation of provider JSON: health checks, chart envelopes and price documents.

A price document contains `meta.symbol`, a `timestamp` array and, in `indicators.quote`, quotes of five
parallel arrays. Parsing returns a struct with that schema in which every missing or wrongly typed field
is null, so the same null checks validate new responses, stored files and archived snapshots.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions import json_text
from tickloom.functions.json_text import bind_once
from tickloom.schemas import PRICE_ARRAYS_SCHEMA, PRICE_FIELDS, QUOTE_FIELDS

VALID = "valid"
FIRST_RESULT_PATH = "$.chart.result[0]"

# The symbol is read as a variant, because a string field would also accept numbers and objects.
RAW_DOCUMENT_SCHEMA = f"meta struct<symbol: variant>, {PRICE_ARRAYS_SCHEMA}"

_VARIANT_QUOTE_FIELDS = ", ".join(f"{field}: variant" for field in QUOTE_FIELDS)
_VARIANT_DOCUMENT_SCHEMA = (
    "struct<meta: struct<symbol: variant>, timestamp: variant,"
    f" indicators: struct<quote: array<struct<{_VARIANT_QUOTE_FIELDS}>>>>"
)
_INTEGER_ARRAY_PATTERN = r"^ARRAY<(VOID|BIGINT)>$"
_NUMBER_ARRAY_PATTERN = r"^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def provider_is_up(body: Column) -> Column:
    """Check whether a health check body is JSON with an explicit null at `finance.result`. Never returns null."""
    result = json_text.parse_struct(body, "finance struct<result: variant>")["finance"][
        "result"
    ]
    # Failed parses are slow, and a substring check rules out most error pages without parsing.
    return F.when(body.contains("null"), F.is_variant_null(result)).otherwise(False)


def _symbol(meta: Column) -> Column:
    symbol = json_text.string_or_null(meta["symbol"])
    return F.when(symbol != "", symbol)


def _build_document(meta: Column, timestamp: Column, indicators: Column) -> Column:
    return F.struct(
        F.struct(_symbol(meta).alias("symbol")).alias("meta"),
        timestamp.alias("timestamp"),
        indicators.alias("indicators"),
    )


def document_from_struct(parsed: Column) -> Column:
    """Build a document from a struct that was parsed with `RAW_DOCUMENT_SCHEMA` without errors."""
    return F.when(
        parsed.isNotNull(),
        _build_document(parsed["meta"], parsed["timestamp"], parsed["indicators"]),
    )


def document_from_variant(variant: Column) -> Column:
    """Build a document from a variant, type-checking each array separately. Return null for non-objects."""

    def cast_quote(quote: Column) -> Column:
        prices = [
            json_text.cast_if_type(
                quote[f], _NUMBER_ARRAY_PATTERN, "array<double>"
            ).alias(f)
            for f in PRICE_FIELDS
        ]
        volume = json_text.cast_if_type(
            quote["volume"], _INTEGER_ARRAY_PATTERN, "array<bigint>"
        )
        return F.struct(*prices, volume.alias("volume"))

    def cast_document(fields: Column) -> Column:
        timestamp = json_text.cast_if_type(
            fields["timestamp"], _INTEGER_ARRAY_PATTERN, "array<bigint>"
        )
        indicators = F.struct(
            F.transform(fields["indicators"]["quote"], cast_quote).alias("quote")
        )
        return F.when(
            fields.isNotNull(), _build_document(fields["meta"], timestamp, indicators)
        )

    return bind_once(
        F.try_variant_get(variant, "$", _VARIANT_DOCUMENT_SCHEMA), cast_document
    )


def parse_response(body: Column) -> Column:
    """Parse a chart response into struct<well_formed, document>, where the document is its first result.

    A body that matches the schema needs a single typed parse. Other bodies fall back to the variant
    parser, which is about ten times slower, to identify exactly what is invalid.
    """

    def build_result(well_formed: Column, document: Column) -> Column:
        return F.struct(well_formed.alias("well_formed"), document.alias("document"))

    def result_from_variant(variant: Column) -> Column:
        return build_result(
            variant.isNotNull(),
            document_from_variant(
                F.try_variant_get(variant, FIRST_RESULT_PATH, "variant")
            ),
        )

    def resolve_result(parsed: Column) -> Column:
        typed_result = build_result(
            F.lit(True), document_from_struct(F.get(parsed["chart"]["result"], 0))
        )
        return F.when(parsed.isNotNull(), typed_result).otherwise(
            bind_once(json_text.parse_variant(body), result_from_variant)
        )

    return bind_once(
        json_text.parse_struct(
            body, f"chart struct<result: array<struct<{RAW_DOCUMENT_SCHEMA}>>>"
        ),
        resolve_result,
    )


def response_symbol(body: Column) -> Column:
    """Extract the non-empty `meta.symbol` from a response's first result without converting its arrays."""
    meta_schema = "struct<meta: struct<symbol: variant>>"

    def extract_first_result(parsed: Column) -> Column:
        variant_fallback = F.try_variant_get(
            json_text.parse_variant(body), FIRST_RESULT_PATH, meta_schema
        )
        return F.when(
            parsed.isNotNull(), F.get(parsed["chart"]["result"], 0)
        ).otherwise(variant_fallback)

    first_result = bind_once(
        json_text.parse_struct(body, f"chart struct<result: array<{meta_schema}>>"),
        extract_first_result,
    )
    return bind_once(first_result, lambda document: _symbol(document["meta"]))


def response_text(body: Column) -> Column:
    """Extract the first result of a well-formed response as single-line JSON, preserving unknown fields."""
    return json_text.extract_object_json(body, FIRST_RESULT_PATH)


def is_json_object(text: Column) -> Column:
    return json_text.parse_struct(text, "meta variant").isNotNull()


def verdict(symbol: Column, timestamp: Column, quotes: Column) -> Column:
    """Return `VALID`, or the first validation error that prevents converting the document to bars."""

    def has_null_field(quote: Column) -> Column:
        return reduce(or_, [quote[field].isNull() for field in QUOTE_FIELDS])

    return (
        F.when(symbol.isNull() | (symbol == ""), "no_symbol")
        .when(timestamp.isNull(), "bad_timestamps")
        .when(quotes.isNull() | (F.size(quotes) == 0), "no_quotes")
        .when(F.exists(quotes, has_null_field), "bad_quote")
        .otherwise(VALID)
    )


def bar_count(timestamp: Column, quotes: Column) -> Column:
    """Count the bars in a valid document by summing, per quote, the length of the longest of the six arrays."""

    def add_quote_length(acc: Column, quote: Column) -> Column:
        return acc + F.greatest(
            F.size(timestamp), *[F.size(quote[field]) for field in QUOTE_FIELDS]
        )

    return F.aggregate(quotes, F.lit(0).cast("bigint"), add_quote_length)
