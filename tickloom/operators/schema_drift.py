"""Schema drift detection: profile the fields and types observed in provider responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.documents import FIRST_RESULT_PATH
from tickloom.functions.json_text import bind_once, parse_variant
from tickloom.operators.grouping import spread, with_expensive_column
from tickloom.scratch import checkpoint
from tickloom.session import temporary_settings

_RESPONSE_COLUMNS = ("response_id", "fetched_at")
# Matches the nesting depth of price array elements in a document.
_LEVELS_PER_PASS = 5
# Also matches an unterminated string, so that it is scanned only once.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
# A number and its trailing comma. Overlong numbers are left for the parser to validate.
_ARRAY_NUMBER_PATTERN = (
    r"[ \t\r\n]*-?(?:[1-9]\d{0,99}+|0)(?:\.\d{1,99}+)?(?:,|[eE][+-]?\d{1,3},)"
)


def _collapse_number_runs(text: Column) -> Column:
    """Collapse each run of comma-enclosed JSON numbers to its first number, skipping string literals.

    The dropped numbers have the same path and type, so they add no schema information. Malformed JSON stays malformed.
    """
    return F.regexp_replace(
        text,
        f"({_JSON_STRING_PATTERN})|(,{_ARRAY_NUMBER_PATTERN})(?:{_ARRAY_NUMBER_PATTERN})++",
        "$1$2",
    )


def _get_object_members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _entries(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _json_type(value: Column) -> Column:
    def to_type_name(schema: Column) -> Column:
        return (
            F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.isin("STRING", "BOOLEAN"), F.lower(schema))
            .when(schema.isNull() | (schema == "VOID"), "null")
            .otherwise("number")
        )

    return bind_once(F.schema_of_variant(value), to_type_name)


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Emit each node with a null `value`, plus its direct children with `path`, `json_type` and any nested `value`.

    Scalar array elements are deduplicated by type within the row.
    """
    path, value = F.col("path"), F.col("value")

    def build_child(child_path: Column, child_value: Column) -> Column:
        def build_node(json_type: Column) -> Column:
            nested = F.when(json_type.isin("object", "array"), child_value)
            return F.struct(
                child_path.alias("path"),
                json_type.alias("json_type"),
                nested.alias("value"),
            )

        return bind_once(_json_type(child_value), build_node)

    def deduplicate_scalars(entries: Column) -> Column:
        scalar_types = F.array_distinct(
            F.filter(entries, lambda entry: entry["value"].isNull())["json_type"]
        )
        first_per_type = F.transform(
            scalar_types,
            lambda json_type: entries[
                (F.array_position(entries["json_type"], json_type) - 1).cast("int")
            ],
        )
        return F.concat(
            first_per_type, F.filter(entries, lambda entry: entry["value"].isNotNull())
        )

    members = F.transform(
        F.map_entries(_get_object_members(value)),
        lambda m: build_child(F.concat_ws(".", path, m["key"]), m["value"]),
    )
    entries = F.transform(
        _entries(value), lambda entry: build_child(F.concat(path, F.lit("[]")), entry)
    )
    parent = F.array(
        F.struct(path, "json_type", F.lit(None).cast("variant").alias("value"))
    )
    children = F.when(
        value.isNotNull(), F.coalesce(members, bind_once(entries, deduplicate_scalars))
    )
    return nodes.select(
        *_RESPONSE_COLUMNS, F.inline(F.coalesce(F.concat(parent, children), parent))
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report the document count and the first and last seen times for each path and JSON type.

    Documents are parsed as variants and flattened several levels per pass until no nesting remains. Runs of numbers
    are collapsed first, so cost scales with the number of fields rather than prices. Only values nested deeper than
    a pass reaches are checkpointed, which excludes prices. Only paths and types are shuffled.
    """
    bodies = responses.select(
        *_RESPONSE_COLUMNS, _collapse_number_runs(F.col("body")).alias("body")
    )
    document = F.try_variant_get(
        parse_variant(F.col("body")), FIRST_RESULT_PATH, "variant"
    )
    parsed = with_expensive_column(spread(bodies), "value", document)
    root_columns = dict.fromkeys(("path", "json_type"), F.lit(None).cast("string"))
    nodes = parsed.filter(_get_object_members(F.col("value")).isNotNull()).withColumns(
        root_columns
    )
    passes = []
    with temporary_settings(
        responses.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        while not passes or not nodes.isEmpty():
            for _ in range(_LEVELS_PER_PASS):
                nodes = _expand_nodes(nodes)
            passes.append(checkpoint(nodes))
            nodes = passes[-1].filter(F.col("value").isNotNull())
    path_types = (
        reduce(DataFrame.union, [df.drop("value") for df in passes])
        .dropna(subset=["path"])
        .distinct()
    )
    return path_types.groupBy("path", "json_type").agg(
        F.count("*").alias("documents"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
