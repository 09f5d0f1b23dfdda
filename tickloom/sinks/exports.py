"""Snapshots as JSON Lines: one `{"snapshot_id": ..., "document": {...}}` per line, in UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.grouping import spread, with_expensive_column
from tickloom.operators.snapshots import document_struct
from tickloom.schemas import ARCHIVED_DOCUMENT_SCHEMA

_OPENING = '{"snapshot_id":'
_MIDDLE = ',"document":'
_CLOSING = "}"


def export_snapshots(snapshots: DataFrame, output_dir: str) -> None:
    """Write all snapshots, including invalid ones, to `output_dir`, which must not exist yet."""
    documents = spread(snapshots).select(
        "snapshot_id", document_struct().alias("document")
    )
    documents.write.json(output_dir, ignoreNullFields=False)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as `snapshot_id`, the raw JSON `document`, and a `parsed` struct with the archive schema."""
    # Extract substrings to preserve the original text; a JSON function would reserialize it.
    prefix = F.substring_index("value", _MIDDLE, 1)
    document_start = F.length(prefix) + len(_MIDDLE) + 1
    lines = spark.read.text(export_dir).select(
        F.substring(prefix, len(_OPENING) + 1, 20).cast("bigint").alias("snapshot_id"),
        F.substring(
            "value",
            document_start,
            F.length("value") - document_start + 1 - len(_CLOSING),
        ).alias("document"),
    )
    return with_expensive_column(
        lines, "parsed", F.from_json("document", ARCHIVED_DOCUMENT_SCHEMA)
    )
