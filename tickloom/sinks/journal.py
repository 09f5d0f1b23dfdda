"""The file store's journal, which tracks the write containing each symbol's files and what has been formatted.

    <root>/journal/part=<name>/   Parquet entries, one row per symbol and event
    <root>/journal/commits/       commit log of the active parts and the symbol count of each write

When too many parts accumulate, they are compacted into one that retains only each symbol's latest entries. This
keeps the cost of looking up live files roughly constant regardless of the number of writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.grouping import max_row_per_key
from tickloom.scratch import materialize_to_parquet
from tickloom.sinks.commits import CommitLog, ConcurrentWriteError, State
from tickloom.sources import files

STORED = "stored"
REFUSED = "refused"
WRITTEN = "written"
FORMATTED = "formatted"
RAW, CSV = "raw", "formatted"
PART_PREFIX = "journal/part="

# `origin` is the write that first stored the files. It determines which entry is the latest, so a copy made by
# compaction never supersedes a document written concurrently.
_ENTRY_SCHEMA = "symbol string, event string, version timestamp, response_id bigint, origin string, write string"
_ENTRY_ORDER = ("origin", "write", "version")
_STORAGE_AREA_BY_EVENT = {STORED: RAW, REFUSED: RAW, WRITTEN: CSV}


def _storage_area() -> Column:
    """Return the storage area of an entry's files, or null for a `FORMATTED` marker."""
    return F.coalesce(
        *[
            F.when(F.col("event") == event, area)
            for event, area in _STORAGE_AREA_BY_EVENT.items()
        ]
    )


class Journal:
    """The journal of the store under `root`, compacted whenever it has more than `max_parts` parts."""

    def __init__(self, spark: SparkSession, root: str, max_parts: int = 24) -> None:
        self.spark = spark
        self.root = root
        self.max_parts = max_parts
        self._commits = CommitLog(spark, f"{root}/journal/commits")

    def parts(self) -> list[str]:
        """Return the directories of the active parts, relative to the root."""
        return self._commits.state().get("parts", [])

    def recorded(self) -> dict[str, int]:
        """Map each committed directory, relative to the root, to the number of symbols with files in it."""
        return self._commits.state().get("recorded", {})

    def _entries(self, parts: Sequence[str]) -> DataFrame:
        entries = self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *[f"{self.root}/{part}" for part in parts]
        )
        return entries.withColumn("area", _storage_area())

    def entries(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return the entries with their storage `area`, optionally filtered to `symbols`."""
        entries = self._entries(self.parts())
        return (
            entries if symbols is None else entries.join(symbols, "symbol", "left_semi")
        )

    def newest(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return each symbol's latest entry per area and its latest marker, optionally filtered to `symbols`."""
        return max_row_per_key(self.entries(symbols), ["symbol", "area"], _ENTRY_ORDER)

    def _new_part(self, entries: DataFrame) -> tuple[str, DataFrame]:
        part_dir = files.new_owned_path(f"{self.root}/{PART_PREFIX}")
        schema = StructType.fromDDL(_ENTRY_SCHEMA)
        part_df = entries.select(
            *[name for name in schema.names if name in entries.columns]
        ).to(schema)
        return part_dir.removeprefix(f"{self.root}/"), materialize_to_parquet(
            part_df.hint("rebalance"), part_dir
        )

    def add(self, entries: DataFrame, write: str | None = None) -> DataFrame:
        """Commit `entries` atomically and return them. `write` is the directory containing their files."""
        if write:
            write_id = F.lit(write.rpartition("=")[2])
            entries = entries.withColumns(
                {"write": write_id}
                | ({} if "origin" in entries.columns else {"origin": write_id})
            )
        part, part_df = self._new_part(entries)
        counts = (
            {part: 0, write.removeprefix(f"{self.root}/"): part_df.count()}
            if write
            else {part: 0}
        )
        state = self._commits.commit(
            lambda state: {"parts": [*state.get("parts", []), part], "recorded": counts}
        )
        if len(state["parts"]) > self.max_parts:
            self.fold()
        return part_df

    def fold(self) -> None:
        """Compact all parts into one containing their latest entries. Parts added concurrently are preserved."""
        if len(old_parts := self.parts()) < 2:
            return
        part, _ = self._new_part(
            max_row_per_key(self._entries(old_parts), ["symbol", "area"], _ENTRY_ORDER)
        )

        def replace_parts(state: State) -> State:
            if state["parts"][: len(old_parts)] != old_parts:
                raise ConcurrentWriteError("Another writer has folded the journal")
            return {
                "parts": [part, *state["parts"][len(old_parts) :]],
                "recorded": {part: 0},
            }

        with suppress(ConcurrentWriteError):
            self._commits.commit(replace_parts)

    def forget(self, deleted_dirs: set[str]) -> None:
        """Remove the symbol counts recorded for deleted directories."""
        if deleted_dirs:
            self._commits.commit(lambda _: {"recorded": dict.fromkeys(deleted_dirs)})
