"""Read externally produced CSV files of bars and validate every line.

Spark's CSV reader splits large files across tasks and maps the seven schema columns by position. It also silently
skips blank lines, so it can't identify a file's first line or report whitespace-only lines. To detect skipped
lines, the lengths of the parsed lines are summed and reconciled with each file's size. The few files that don't
match are re-read with the text reader, which is also splittable, and validated with the same rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import csv_text
from tickloom.functions.json_text import CORRUPT_RECORD
from tickloom.schemas import BAR_COLUMNS, WAREHOUSE_COLUMNS
from tickloom.scratch import materialize
from tickloom.sources import files

# File name suffix that marks a missing trailing newline, which line-based readers can't detect.
UNENDED = ".unended.csv"
# By default the CSV parser allocates a million-character buffer per file, although it only ever holds one line.
LINE_BUFFER = {"inputBufferSize": "32768"}

# Read fields as strings, because the reader's own type conversions accept formats that a database would reject.
_FIELDS = ", ".join(f"{name} string" for name in (*BAR_COLUMNS, CORRUPT_RECORD))
_AS_WRITTEN = {
    "lineSep": "\n",
    "quote": "",
    # A line with over 20,480 commas would fail the job. Skipping it makes its file fail the size check instead.
    "mapreduce.input.linerecordreader.line.maxlength": "20000",
}
_LISTED = "path string, modificationTime timestamp, length bigint, content binary"
_SPLIT = ["file", "block"]
_SMALL_FILE_BYTES = 256 * 1024
_SMALL_FILES_PER_TASK = 1_000


@dataclass(frozen=True)
class FileSet:
    """Input paths under `base`, their partition columns (`partitions`) and a function that adds the symbol (`name`).

    Spark's 4 MB file open cost would result in one task for every few symbols. If the symbol count (`symbols`) is
    given, small files are coalesced into far fewer tasks without a shuffle. Larger files are split as usual.
    """

    spark: SparkSession
    base: str
    paths: Sequence[str]
    partitions: Sequence[str]
    name: Callable[[DataFrame], DataFrame]
    symbols: int = 0

    def read(
        self, reader: DataFrameReader, columns: str, *scan_exprs: Column
    ) -> DataFrame:
        """Read the files with the schema `columns`, adding `scan_exprs` (evaluated at scan time) and `symbol`."""
        if not self.paths:
            null_partition_cols = [
                F.lit(None).cast("string").alias(name) for name in self.partitions
            ]
            return self.name(
                reader.schema(columns)
                .load([])
                .select("*", *null_partition_cols, *scan_exprs)
            )
        reader = reader.schema(
            ", ".join([columns, *(f"{name} string" for name in self.partitions)])
        )
        with files.batched_listing(self.spark):
            df = reader.option("basePath", self.base).load(list(self.paths))
        num_tasks = max(
            2 * self.spark.sparkContext.defaultParallelism,
            self.symbols // _SMALL_FILES_PER_TASK,
        )
        if self.symbols <= num_tasks:
            return self.name(df.select("*", *scan_exprs))
        is_small = F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
        small_files_df, large_files_df = (
            df.filter(predicate).select("*", *scan_exprs)
            for predicate in (is_small, ~is_small)
        )
        return self.name(large_files_df.union(small_files_df.coalesce(num_tasks)))


def _validate_lines(
    csv_files: FileSet,
    reader: DataFrameReader,
    columns: str,
    text: Column,
    values: list[Column],
) -> DataFrame:
    """Materialize one row per line with its location, validation result and parsed values.

    `characters` is the line length, `filled` marks non-empty lines and `fault` is the validation error, if any.
    `position` is consecutive within an input split, which is identified by `file` and `block`.
    """
    metadata_fields = {"file": "file_path", "block": "file_block_start"}
    metadata_cols = [
        F.col(f"_metadata.{field}").alias(name)
        for name, field in metadata_fields.items()
    ]
    lines = csv_files.read(
        reader,
        columns,
        *metadata_cols,
        F.monotonically_increasing_id().alias("position"),
    )
    lines = lines.withColumn("text", text).withColumn(
        "has_return", F.col("text").endswith("\r")
    )
    line = F.when(F.col("has_return"), F.left("text", F.length("text") - 1)).otherwise(
        F.col("text")
    )
    is_non_empty = F.col("line") != ""
    return materialize(
        lines.withColumn("line", line).select(
            "symbol",
            *metadata_fields,
            "position",
            (F.length("text") + 1).alias("characters"),
            "has_return",
            is_non_empty.alias("filled"),
            F.when(is_non_empty, csv_text.line_fault(F.col("line"))).alias("fault"),
            *values,
        )
    )


def _scan_as_csv(csv_files: FileSet) -> DataFrame:
    reader = csv_files.spark.read.format("csv").options(**_AS_WRITTEN, **LINE_BUFFER)
    text = F.coalesce(
        CORRUPT_RECORD,
        F.concat_ws(",", *[F.coalesce(name, F.lit("")) for name in BAR_COLUMNS]),
    )
    return _validate_lines(
        csv_files,
        reader,
        _FIELDS,
        text,
        csv_text.parse_bar_fields(list(map(F.col, BAR_COLUMNS))),
    )


def _as_plain_lines(csv_files: FileSet) -> DataFrame:
    reader = csv_files.spark.read.format("text").option("lineSep", "\n")
    text = F.col("value")
    fields = [F.get(F.split(text, ","), index) for index in range(len(BAR_COLUMNS))]
    lines = _validate_lines(
        csv_files, reader, "value string", text, csv_text.parse_bar_fields(fields)
    )
    unterminated_df = lines.filter(F.col("file").endswith(UNENDED))
    if unterminated_df.filter("has_return").isEmpty():
        return lines
    # A carriage return at the end of a file is not a line terminator, so it makes the last line invalid.
    line_position = F.struct("block", "position")
    last_positions = materialize(
        unterminated_df.groupBy("file").agg(F.max(line_position).alias("last"))
    )
    has_cr_at_eof = F.col("has_return") & line_position.eqNullSafe(F.col("last"))
    cr_error = F.when(
        has_cr_at_eof, F.when(F.col("filled"), BAR_COLUMNS[-1]).otherwise("field_count")
    )
    updates = {
        "fault": F.coalesce("fault", cr_error),
        "filled": F.col("filled") | has_cr_at_eof,
    }
    return (
        lines.join(last_positions, "file", "left")
        .withColumns(updates)
        .select(*lines.columns)
    )


def _is_valid_line() -> Column:
    return F.col("filled") & F.col("fault").isNull()


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Materialize one row per input split: totals, first/last line flags and its line offset in the file (`before`)."""
    splits = lines.groupBy("symbol", *_SPLIT).agg(
        F.min("position").alias("first"),
        F.count("*").alias("all"),
        F.count_if("filled").alias("lines"),
        F.sum("characters").alias("characters"),
        F.min_by("filled", "position").alias("starts_filled"),
        F.min_by(_is_valid_line(), "position").alias("starts_sound"),
        F.max_by("has_return", "position").alias("ends_in_return"),
    )
    line_offset = F.sum("all").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("all")
    return materialize(splits.withColumn("before", line_offset))


def _find_irregular_files(csv_files: FileSet, splits: DataFrame) -> DataFrame:
    """Return each `file` whose total line length differs from its size, or whose last byte is a carriage return."""
    # Take sizes from the listing, since a file may yield no lines. No file is opened, as `content` isn't selected.
    path = F.col("_metadata.file_path").alias("file")
    is_unterminated = F.col("file").endswith(UNENDED)
    listing = csv_files.read(csv_files.spark.read.format("binaryFile"), _LISTED, path)
    expected_sizes = listing.select(
        "file", (F.col("length") + is_unterminated.cast("int")).alias("amount")
    )
    parsed_sizes = splits.select(
        "file", (-F.col("characters")).alias("amount"), "block", "ends_in_return"
    )
    size_diffs = (
        expected_sizes.unionByName(parsed_sizes, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.sum("amount").alias("missing"),
            F.max_by("ends_in_return", "block").alias("ends_in_return"),
        )
    )
    return size_diffs.filter(
        (F.col("missing") != 0) | (is_unterminated & F.col("ends_in_return"))
    ).select("file")


class CsvScan:
    """Line-level validation results for `csv_files`. Files are read only at construction, and bars are never shuffled.

    The first line of each file is always skipped as a header, and empty lines are ignored. Lines end in LF or CRLF
    and are numbered from 1 within each file.
    """

    def __init__(self, csv_files: FileSet) -> None:
        self._lines = _scan_as_csv(csv_files)
        self._splits = _summarize_splits(self._lines)
        if irregular_files := _find_irregular_files(csv_files, self._splits).collect():
            lines = _as_plain_lines(
                replace(csv_files, paths=[unquote(row.file) for row in irregular_files])
            )
            splits = _summarize_splits(lines)
            self._lines = self._lines.join(splits, "file", "left_anti").unionByName(
                lines
            )
            self._splits = self._splits.join(splits, "file", "left_anti").unionByName(
                splits
            )

    def bars(self) -> DataFrame:
        """Return the valid data rows with their symbol."""
        # Typical headers already fail validation, so only the rare ones that parse as bars need to be removed.
        header_splits = self._splits.filter(
            (F.col("before") == 0) & F.col("starts_sound")
        )
        bars = self._lines.filter(_is_valid_line())
        headers = header_splits.select("file", F.col("first").alias("position"))
        if not headers.isEmpty():
            bars = bars.join(materialize(headers), ["file", "position"], "left_anti")
        return bars.select(*WAREHOUSE_COLUMNS)

    def bad_lines(self) -> DataFrame:
        """Return (symbol, file, line_number, fault) for each invalid data line, using `line_fault` error codes."""
        invalid_df = (
            self._lines.dropna(subset=["fault"])
            .select(*_SPLIT, "position", "fault")
            .join(self._splits, _SPLIT)
        )
        line_number = F.col("before") + F.col("position") - F.col("first") + 1
        return invalid_df.filter(line_number > 1).select(
            "symbol", "file", line_number.alias("line_number"), "fault"
        )

    def audit(self) -> DataFrame:
        """Return data `lines`, `bad_lines` and `first_bad_line` per symbol, omitting symbols with only empty files."""
        header_count = ((F.col("before") == 0) & F.col("starts_filled")).cast("int")
        counts = self._splits.select(
            "symbol", F.col("lines") - header_count, F.lit(None)
        )
        combined = counts.union(
            self.bad_lines().select("symbol", F.lit(0), "line_number")
        ).toDF("symbol", "lines", "bad")
        return combined.groupBy("symbol").agg(
            F.sum("lines").alias("lines"),
            F.count("bad").alias("bad_lines"),
            F.min("bad").alias("first_bad_line"),
        )
