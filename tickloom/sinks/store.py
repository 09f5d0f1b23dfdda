"""Per-symbol file store for raw JSON documents and their CSV output.

    <root>/raw/write=<name>/folder=<symbol>/         one document; fetched documents are single-line JSON
    <root>/formatted/write=<name>/folder=<symbol>/   CSV files, each with a header and seven columns
    <root>/journal/                                  each symbol's current write and processing status

Every write goes to a new directory, and tasks commit their own files into it. Adding one journal entry per symbol
then supersedes the previous files, atomically for all symbols in the write. The driver therefore does no
per-symbol work when writing, and an interrupted write has no visible effect. The journal also indexes the live
files, so reads open only those.

On mounted file systems, tasks write through Arrow. Without its native library, Hadoop spawns a process to set the
permissions of every file and directory, which takes far longer than writing a symbol's few kilobytes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import csv_text, documents, json_text, object_keys
from tickloom.operators.flatten import warehouse_rows
from tickloom.operators.grouping import spread, with_expensive_column
from tickloom.operators.responses import with_verdict
from tickloom.schemas import BAR_SCHEMA, BAR_COLUMNS
from tickloom.scratch import is_write_expired, materialize
from tickloom.sinks.journal import (
    CSV,
    FORMATTED,
    PART_PREFIX,
    RAW,
    REFUSED,
    STORED,
    WRITTEN,
    Journal,
)
from tickloom.sinks.objects import write_objects, write_text_files
from tickloom.sources import files
from tickloom.sources.bucket import scan_bucket
from tickloom.sources.csv_files import LINE_BUFFER, UNENDED, FileSet

_LONGEST_FOLDER_NAME = 120
_BY_DIGEST = "~~"
_REMOVALS_AT_ONCE = 16

# Tasks commit their own output files. Visibility is controlled by the journal, not by the job commit.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def encode_symbol_dir(symbol: Column) -> Column:
    """Encode a symbol as a portable directory name, escaping each unsafe byte as ~ and two hex digits.

    Names that are empty, too long or reserved by Spark fall back to a hash. The journal keeps the original symbol.
    """
    escaped = F.replace(
        F.translate(F.url_encode(symbol), "%", "~"), F.lit("*"), F.lit("~2A")
    )
    is_valid = F.length(escaped).between(1, _LONGEST_FOLDER_NAME) & (
        symbol != "__HIVE_DEFAULT_PARTITION__"
    )
    return F.when(is_valid, escaped).otherwise(
        F.concat(F.lit(_BY_DIGEST), F.sha2(symbol, 256))
    )


def _decode_symbol_dir(folder: Column) -> Column:
    """Decode a name produced by `encode_symbol_dir`. Return null for hashed names."""
    is_unescaped = ~folder.contains("~") & ~folder.contains("+")
    decoded = F.url_decode(F.replace(folder, F.lit("~"), F.lit("%")))
    return F.when(is_unescaped, folder).when(~folder.startswith(_BY_DIGEST), decoded)


def _relative_write_dir() -> Column:
    """Return a journal entry's write directory, relative to the root."""
    return F.concat("area", F.lit("/write="), "write")


def _relative_symbol_dir() -> Column:
    """Return a symbol's directory, relative to the write directory."""
    return F.concat(F.lit("folder="), encode_symbol_dir(F.col("symbol")), F.lit("/"))


def _into_folders(df: DataFrame) -> DataFrameWriter:
    output_df = df.withColumn("folder", encode_symbol_dir(F.col("symbol"))).drop(
        "symbol"
    )
    return (
        output_df.write.partitionBy("folder").mode("append").options(**_WRITE_OPTIONS)
    )


def _write_documents(df: DataFrame, write: str) -> None:
    """Write one newline-terminated file per (symbol, document) row."""
    if files.is_mounted(df.sparkSession, write):
        target = F.concat(_relative_symbol_dir(), F.lit("part-00000.txt"))
        text = F.concat_ws("", "document", F.lit("\n"))
        write_text_files(df.select(target.alias("target"), text.alias("text")), write)
    else:
        _into_folders(df.select("document", "symbol")).text(write)


def _write_bars(
    valid_documents: DataFrame, empty_documents: DataFrame, write: str
) -> None:
    """Write one CSV file per document. Symbols in `empty_documents` have no bars and get a header-only file."""
    if files.is_mounted(valid_documents.sparkSession, write):
        target = F.concat(_relative_symbol_dir(), F.lit("part-00000.csv"))
        # Carry the target path through flattening in the symbol column, so it is computed per document, not per bar.
        bars = warehouse_rows(valid_documents.withColumn("symbol", target))
        lines = bars.select(
            "symbol", F.concat(F.to_csv(F.struct(*BAR_COLUMNS)), F.lit("\n"))
        )
        write_text_files(
            lines.union(empty_documents.select(target, F.lit(""))).toDF(
                "target", "text"
            ),
            write,
            f"{csv_text.HEADER}\n",
        )
    else:
        _into_folders(warehouse_rows(valid_documents)).csv(write, header=True)
        if not empty_documents.isEmpty():
            _into_folders(
                empty_documents.select(
                    *[F.lit(name).alias(name) for name in BAR_COLUMNS], "symbol"
                )
            ).csv(write)


class PriceStore:
    """A price store under `root`, on any Hadoop file system. Supports concurrent writers.

    Read methods take an optional `symbols` DataFrame and scan only those symbols' directories. The journal entries
    returned by a write method can be passed as `symbols` to skip the journal lookup.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = Journal(spark, self.root)

    def exists(self) -> bool:
        return bool(self.journal.parts())

    def _new_write(self, area: str) -> str:
        return files.new_owned_path(f"{self.root}/{area}/write=")

    def live(self, area: str, symbols: DataFrame | None = None) -> DataFrame:
        """Return an area's live entries: the `write` holding each `symbol`'s files and the `event` that created them."""
        if symbols is not None and "write" in symbols.columns:
            event = F.lit(STORED if area == RAW else WRITTEN)
            return symbols.select(
                "symbol", "write", F.lit(area).alias("area"), event.alias("event")
            ).dropna()
        return materialize(self.journal.newest(symbols).filter(F.col("area") == area))

    def file_set(self, area: str, live_entries: DataFrame) -> FileSet:
        """Build a `FileSet` for `live_entries`. A fully selected write uses one path instead of one per symbol."""
        symbol_dir = encode_symbol_dir(F.col("symbol"))
        write_stats = (
            live_entries.groupBy(_relative_write_dir())
            .agg(F.count("*"), F.max(symbol_dir.startswith(_BY_DIGEST)))
            .collect()
        )
        recorded_counts = self.journal.recorded()
        paths = [
            write_dir
            for write_dir, symbol_count, _ in write_stats
            if symbol_count == recorded_counts.get(write_dir)
        ]
        if len(paths) < len(write_stats):
            remaining_dirs = live_entries.filter(
                ~_relative_write_dir().isin(paths)
            ).select(F.concat_ws("/", _relative_write_dir(), _relative_symbol_dir()))
            paths += remaining_dirs.toArrow().column(0).to_pylist()

        def with_symbol(df: DataFrame) -> DataFrame:
            symbol = _decode_symbol_dir(F.col("folder"))
            if any(has_hashed_dir for _, _, has_hashed_dir in write_stats):
                hash_lookup = live_entries.filter(
                    symbol_dir.startswith(_BY_DIGEST)
                ).select(symbol_dir.alias("folder"), "symbol")
                df = df.join(materialize(hash_lookup), "folder", "left")
                symbol = F.coalesce("symbol", symbol)
            return df.withColumn("symbol", symbol).drop("write", "folder")

        paths, dir_count = [f"{self.root}/{path}" for path in paths], sum(
            symbol_count for _, symbol_count, _ in write_stats
        )
        return FileSet(
            self.spark,
            f"{self.root}/{area}",
            paths,
            ("write", "folder"),
            with_symbol,
            dir_count,
        )

    def _listed(self, prefixes: DataFrame) -> DataFrame:
        """List the store's files with `scan_bucket`, parsing `area`, `write`, `folder` and `name` from each key."""
        files.make_dirs(self.spark, self.root)
        parts = F.split("object_key", "/")
        area, write, folder, name = (
            F.substring_index(F.get(parts, level), "=", -1) for level in range(4)
        )
        files_df = scan_bucket(self.spark, self.root, prefixes).filter(
            (F.size(parts) == 4) & ~name.rlike("^[._]")
        )
        return files_df.withColumns(
            {"area": area, "write": write, "folder": folder, "name": name}
        )

    def _files(self, live_entries: DataFrame) -> DataFrame:
        """Join `live_entries` to their files, listing only the directories they reference."""
        prefixes = live_entries.select(
            F.concat_ws("/", _relative_write_dir(), _relative_symbol_dir())
        )
        entries = live_entries.withColumn("folder", encode_symbol_dir(F.col("symbol")))
        return self._listed(prefixes).join(entries, ["area", "write", "folder"])

    def mark_formatted(self, versions: DataFrame) -> None:
        """Mark each `symbol` as formatted up to `version`, the time at which its document was stored."""
        self.journal.add(
            versions.select("symbol", "version", F.lit(FORMATTED).alias("event"))
        )

    def versions(
        self, with_bare_marks: bool = False, symbols: DataFrame | None = None
    ) -> DataFrame:
        """Return each symbol's document `version`, `response_id` and `write`, with `readable` and `finished` flags.

        `with_bare_marks` also includes symbols that are marked as finished but have no document.
        """
        is_formatted = F.col("event") == FORMATTED
        version = F.col("newest.version")
        latest_per_symbol = (
            self.journal.entries(symbols)
            .filter(F.col("event") != WRITTEN)
            .groupBy("symbol")
            .agg(
                F.max(
                    F.when(
                        ~is_formatted,
                        F.struct("origin", "write", "version", "event", "response_id"),
                    )
                ).alias("newest"),
                F.max(F.when(is_formatted, F.col("version"))).alias("formatted"),
            )
        )
        return latest_per_symbol.filter(
            version.isNotNull() | F.lit(with_bare_marks)
        ).select(
            "symbol",
            "newest.version",
            "newest.response_id",
            "newest.write",
            (F.col("newest.event") == STORED).alias("readable"),
            F.coalesce(F.col("formatted") >= version, version.isNull()).alias(
                "finished"
            ),
        )

    def put_documents(self, df: DataFrame) -> DataFrame:
        """Store (symbol, version, document[, response_id]), one row per symbol, and return the journal entries.

        Each document must be single-line JSON. `df` is evaluated twice.
        """
        write_dir = self._new_write(RAW)
        _write_documents(spread(df), write_dir)
        journal_columns = [
            name for name in ("symbol", "version", "response_id") if name in df.columns
        ]
        return self.journal.add(
            df.select(*journal_columns, F.lit(STORED).alias("event")), write_dir
        )

    def put_document_files(self, df: DataFrame) -> DataFrame:
        """Store existing (symbol, version, content) files byte for byte, and return the journal entries.

        A document that isn't a JSON object is stored but never parsed.
        """
        write_dir = self._new_write(RAW)
        event = F.when(documents.is_json_object(F.col("content")), STORED).otherwise(
            REFUSED
        )
        target = F.concat(_relative_symbol_dir(), F.lit("prices.json"))
        df = spread(df).select(
            "symbol", "version", "content", event.alias("event"), target.alias("target")
        )
        return self.journal.add(write_objects(df, write_dir), write_dir)

    def read_texts(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return (symbol, document) with each document's original text."""
        live_entries = self.live(RAW, symbols)
        reader = self.spark.read.format("text").option("wholetext", True)
        # Strip the trailing newline that `put_documents` adds to its .txt files.
        newline_length = F.col("_metadata.file_name").endswith(".txt").cast("int")
        document = F.left("value", F.length("value") - newline_length).alias("document")
        stored_entries, rejected_entries = (
            live_entries.filter(F.col("event") == event) for event in (STORED, REFUSED)
        )
        texts = (
            self.file_set(RAW, stored_entries)
            .read(reader, "value string", document)
            .select("symbol", "document")
        )
        # Rejected files may be empty, and Spark's readers skip empty files.
        return (
            texts
            if rejected_entries.isEmpty()
            else texts.union(self._files(rejected_entries).select("symbol", "content"))
        )

    def read_documents(self, symbols: DataFrame | None = None) -> DataFrame:
        """Parse and validate the readable documents, taking each symbol from its directory name."""
        # Each file is one record. Line mode would copy the entire Hadoop configuration for every file.
        reader = self.spark.read.format("json").options(
            **json_text.STRICT_OPTIONS, multiLine=True
        )
        schema = f"{documents.RAW_DOCUMENT_SCHEMA}, {json_text.CORRUPT_RECORD} string"
        readable_files = self.file_set(
            RAW, self.live(RAW, symbols).filter(F.col("event") == STORED)
        )
        df = readable_files.read(reader, schema).withColumnRenamed("symbol", "folder")
        corrupt_record = F.col(json_text.CORRUPT_RECORD)
        parsed = F.when(
            corrupt_record.isNull(),
            documents.document_from_struct(F.struct("meta", "timestamp", "indicators")),
        )
        df = with_expensive_column(
            df,
            "parsed",
            parsed.otherwise(
                documents.document_from_variant(json_text.parse_variant(corrupt_record))
            ),
        )
        validated_df = with_verdict(
            df, F.col("parsed"), F.when(F.col("parsed").isNull(), "not_json")
        )
        return validated_df.select(
            F.col("folder").alias("symbol"),
            "timestamp",
            "indicators",
            "verdict",
            "bar_count",
        )

    def put_bars(
        self, valid_documents: DataFrame, counts: DataFrame | None = None
    ) -> DataFrame:
        """Replace each symbol's CSV files with its single document's bars, and return the journal entries.

        Bars are not shuffled. Pass a materialized `counts` with the same symbols' `bar_count` to read documents only once.
        """
        write_dir = self._new_write(CSV)
        counts = valid_documents if counts is None else counts
        _write_bars(
            spread(valid_documents), counts.filter(F.col("bar_count") == 0), write_dir
        )
        return self.journal.add(
            counts.select("symbol", F.lit(WRITTEN).alias("event")), write_dir
        )

    def put_csv_files(
        self, csv_files: DataFrame, source: str | None = None
    ) -> DataFrame:
        """Replace symbols' CSV files with existing (symbol, object_key, content) files, and return the journal entries.

        Files are copied byte for byte. If a `source` bucket is given, they are streamed from it by object key.
        """
        write_dir = self._new_write(CSV)
        stem = F.concat(_relative_symbol_dir(), F.lit("part-"), F.md5("object_key"))
        targets = {
            "target": F.concat(stem, F.lit(".csv")),
            "target_if_unended": F.concat(stem, F.lit(UNENDED)),
        }
        df = spread(csv_files.select("symbol", "object_key", "content")).withColumns(
            targets
        )
        written_df = write_objects(df, write_dir, source).distinct()
        return self.journal.add(
            written_df.withColumn("event", F.lit(WRITTEN)), write_dir
        )

    def read_csv_files(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return (symbol, content) for every live CSV file. Intended for inspecting small files."""
        return self._files(self.live(CSV, symbols)).select("symbol", "content")

    def read_lines(self, symbols: DataFrame | None = None) -> DataFrame:
        """Read CSV rows written by `put_bars`, mapping columns by position. Malformed rows are flagged `damaged`."""
        reader = self.spark.read.format("csv").options(
            header=True, enforceSchema=True, dateFormat="yyyy-MM-dd"
        )
        schema = f"{BAR_SCHEMA}, {json_text.CORRUPT_RECORD} string"
        lines = self.file_set(CSV, self.live(CSV, symbols)).read(
            reader.options(**LINE_BUFFER), schema
        )
        return lines.select(
            *BAR_COLUMNS,
            "symbol",
            F.col(json_text.CORRUPT_RECORD).isNotNull().alias("damaged"),
        )

    def read_bars(self, symbols: DataFrame | None = None) -> DataFrame:
        """Read the bars written by `put_bars`. Use `plans.loading.audited_bars` for external CSV files."""
        return self.read_lines(symbols).drop("damaged")

    def objects(self, symbols: DataFrame | None = None) -> DataFrame:
        """List the live files in the `scan_bucket` schema, with the object keys they would have in a bucket.

        This lets bucket reports run against the store. A marker object is included for each finished symbol.
        """
        symbol = F.col("symbol")
        output_key = F.concat(object_keys.output_prefix(symbol), "name")
        key = (
            F.when(F.col("area") == RAW, object_keys.raw_key(symbol))
            .otherwise(output_key)
            .alias("object_key")
        )
        live_files = self._files(
            materialize(self.journal.newest(symbols).dropna(subset=["area"]))
        )
        finished_symbols = self.versions(with_bare_marks=True, symbols=symbols).filter(
            "finished"
        )
        markers = finished_symbols.select(
            object_keys.marker_key(symbol), F.current_timestamp(), F.lit(0), F.lit("")
        )
        return live_files.select(key, "modified_at", "size_bytes", "content").union(
            markers
        )

    def all_files(self) -> DataFrame:
        """Return (symbol, area, in_use, size_bytes, content) for every document and CSV file under the root."""
        entries = (
            self.journal.newest()
            .dropna(subset=["area"])
            .withColumn("folder", encode_symbol_dir(F.col("symbol")))
        )
        live_entries = materialize(
            entries.select("symbol", "area", "folder", F.col("write").alias("live"))
        )
        files_df = self._listed(
            self.spark.range(1).select(F.explode(F.lit([f"{RAW}/", f"{CSV}/"])))
        )
        return files_df.join(live_entries, ["area", "folder"], "left").select(
            F.coalesce("symbol", _decode_symbol_dir(F.col("folder"))).alias("symbol"),
            "area",
            F.col("write").eqNullSafe(F.col("live")).alias("in_use"),
            "size_bytes",
            "content",
        )

    def _folders(self) -> list[str]:
        """List the existing write directories and journal parts, relative to the root."""
        patterns = (f"{RAW}/write=*", f"{CSV}/write=*", f"{PART_PREFIX}*")
        paths = [
            path
            for pattern in patterns
            for path in files.matching(self.spark, f"{self.root}/{pattern}")
        ]
        return ["/".join(path.rsplit("/", 2)[1:]) for path in paths]

    def _forget_removed(self) -> None:
        self.journal.forget(self.journal.recorded().keys() - self._folders())

    def compact(self, live_share: float = 0.5) -> None:
        """Copy the live files out of every write whose fraction of live symbols is below `live_share`.

        Those writes become `superseded`, so a symbol that is never updated doesn't block cleanup of the files
        written with it. The journal is compacted too. Reads return the same results before, during and after.
        """
        recorded_counts = self.journal.recorded()
        live_entries = materialize(self.journal.newest().dropna(subset=["area"]))
        live_counts = (
            live_entries.groupBy("area", _relative_write_dir()).count().collect()
        )
        for area in (RAW, CSV):
            if sparse_dirs := [
                path
                for write_area, path, count in live_counts
                if write_area == area
                and count < live_share * recorded_counts.get(path, 0)
            ]:
                write_dir = self._new_write(area)
                live_files = self._files(
                    live_entries.filter(_relative_write_dir().isin(sparse_dirs))
                )
                target = F.concat(_relative_symbol_dir(), "name").alias("target")
                files_to_copy = live_files.select(
                    "symbol",
                    "event",
                    "version",
                    "response_id",
                    "origin",
                    "object_key",
                    target,
                )
                # The rows hold keys, not content, and are so small that Spark would copy everything in a few tasks.
                files_to_copy = files_to_copy.repartition(
                    self.spark.sparkContext.defaultParallelism, "object_key"
                )
                self.journal.add(
                    write_objects(files_to_copy, write_dir, self.root).distinct(),
                    write_dir,
                )
        self.journal.fold()
        self._forget_removed()

    def superseded(self) -> list[str]:
        """List the unreferenced write directories and journal parts, for cleanup by a retention policy.

        An uncommitted write may still be in progress, so it is listed only after two days.
        """
        dirs = self._folders()
        recorded_counts = self.journal.recorded()
        in_use = {
            row[0]
            for row in self.journal.newest()
            .select(_relative_write_dir())
            .distinct()
            .collect()
        }
        in_use.update(self.journal.parts())
        candidate_dirs = [
            name
            for name in dirs
            if name in recorded_counts or is_write_expired(name.rpartition("=")[2])
        ]
        return [f"{self.root}/{name}" for name in candidate_dirs if name not in in_use]

    def reclaim(self, live_share: float = 1.0) -> list[str]:
        """Run `compact`, delete the superseded directories this run created, and return those of other runs.

        By default all replaced files are eligible for deletion. In-flight reads may encounter missing files.
        """
        self.compact(live_share)
        superseded_dirs = self.superseded()
        with ThreadPoolExecutor(_REMOVALS_AT_ONCE) as pool:
            results = list(
                pool.map(partial(files.remove_own, self.spark), superseded_dirs)
            )
        self._forget_removed()
        return [
            path
            for path, was_removed in zip(superseded_dirs, results)
            if not was_removed
        ]
