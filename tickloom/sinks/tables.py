"""Parquet tables in Spark's catalog that can be refreshed without risking data loss.

A plain `INSERT OVERWRITE` truncates a table before its first task runs, so a failed load would leave it
empty. These tables stage new rows in a new directory first. A single commit to the table's `CommitLog` then
publishes the whole load, and the catalog is updated atomically. Concurrent writers are supported, including across
applications, but each needs its own instance. Readers use `spark.table`.
"""

from __future__ import annotations

import itertools
import logging
import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.dates import floor_div
from tickloom.operators.grouping import max_row_per_key
from tickloom.scratch import is_write_expired, generate_unique_name
from tickloom.sinks.catalog import CatalogPartitions
from tickloom.sinks.commits import CommitLog, ConcurrentWriteError, State
from tickloom.sources import files

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_TABLE_NAME_PATTERN = re.compile(r"(\w+)\.(\w+)", re.ASCII)
_SHARD_COLUMN_PREFIX = "shard_of_"
_NULL_DATE_PARTITION = -(2**31)
# Marker file that distinguishes a committed load from one that another writer still has in progress.
_COMPLETE = "_COMPLETE"
# Prevents a thread from reverting the catalog to an older commit after another has applied a newer one.
_CATALOG_LOCK = threading.RLock()


def parse_table_name(name: str) -> tuple[str, str]:
    """Split a qualified name into (schema, table), validating that both are safe to use in SQL."""
    match = _TABLE_NAME_PATTERN.fullmatch(name)
    if not match:
        raise ValueError(f"A table name must look like schema.table, not {name!r}")
    return match[1], match[2]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame that a write evaluates more than once. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class CatalogTable(ABC):
    """Base class for a table `<schema>.<table>` stored under `<root>/<schema>/<table>`.

    The schema and the table are created if absent. All columns are nullable.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, columns: str) -> None:
        schema, table = parse_table_name(name)
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(columns)
        self.columns = self.schema.names
        schema_location = files.qualify_path(spark, f"{root}/{schema}")
        self.location = f"{schema_location}/{table}"
        self._commits = CommitLog(spark, f"{self.location}/_commits")
        self._shown = 0
        if spark.catalog.tableExists(name):
            self._check()
        else:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(schema_location)}"
            )
            self._create(columns)
        self.catch_up()

    @abstractmethod
    def _create(self, columns: str) -> None:
        """Register the table in the catalog, including any data already at its location."""

    @abstractmethod
    def _check(self) -> None:
        """Raise if this class can't safely write to the existing table."""

    @abstractmethod
    def _show(self, state: State) -> None:
        """Point the catalog at a commit's directories."""

    def _expect_columns(self, expected: list[str]) -> None:
        if (actual := self.spark.table(self.name).columns) != expected:
            raise ValueError(f"{self.name} has the columns {actual}, not {expected}")

    def catch_up(self) -> State:
        """Sync the catalog to the latest commit, and return that commit's state.

        The catalog is stale if a writer failed right after committing, or if that writer uses a separate catalog.
        """
        with _CATALOG_LOCK:
            while (head := self._commits.head())[0] != self._shown:
                self._show(head[1])
                self._shown = head[0]
        return head[1]

    def read(self) -> DataFrame:
        self.catch_up()
        return self.spark.table(self.name).select(*self.columns)

    def _stopped_loads(self, in_use: Collection[str | None]) -> list[str]:
        """List the load directories orphaned by interrupted writers, excluding those named in `in_use`.

        A load without a completion marker may still be in progress, so it is listed only after two days.
        """
        load_dirs = set(files.matching(self.spark, f"{self.location}/load_*_*"))
        incomplete_loads = {
            load_dir.rpartition("/")[2]
            for load_dir in load_dirs.difference(
                _list_committed_loads(self.spark, self.location)
            )
        }
        unused_loads = sorted(incomplete_loads.difference(in_use))
        return [
            f"{self.location}/{name}"
            for name in unused_loads
            if is_write_expired(name.removeprefix("load_"))
        ]


class SnapshotTable(CatalogTable):
    """A table that is always overwritten in full, atomically. With concurrent loads, the last commit wins.

    Old snapshots are retained for in-flight reads and rollback; `superseded` lists them for a retention policy.
    """

    def _create(self, columns: str) -> None:
        empty_location = _quote_sql_string(f"{self.location}/load_0")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet LOCATION {empty_location}"
        )

    def _check(self) -> None:
        self._expect_columns(self.columns)

    def _show(self, state: State) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(self._folder(state))}"
        )

    def _folder(self, state: State) -> str:
        return f"{self.location}/{state.get('load')}"

    def superseded(self) -> list[str]:
        """List the directories of previous snapshots and orphaned loads."""
        committed_dirs = _list_committed_loads(self.spark, self.location)
        state = self.catch_up()
        return [
            load_dir for load_dir in committed_dirs if load_dir != self._folder(state)
        ] + self._stopped_loads([state.get("load")])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be empty."""
        load_dir = files.new_owned_path(f"{self.location}/load_")
        rows.select(*self.columns).to(self.schema).write.parquet(load_dir)
        self._commits.commit(lambda _: {"load": load_dir.rpartition("/")[2]})
        files.touch(self.spark, f"{load_dir}/{_COMPLETE}")
        self.catch_up()


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: an integer column, the expression that computes it, and the sort order within files.

    The column name encodes the scheme, so opening a table with a different scheme raises an error. `gather`
    controls whether rows are shuffled by partition before a write, to avoid many small files.
    """

    column: str
    value: Column
    sort_by: tuple[str, ...] = ()
    gather: bool = True


def _list_committed_loads(spark: SparkSession, location: str) -> list[str]:
    return [
        marker.rpartition("/")[0]
        for marker in files.matching(spark, f"{location}/load_*/{_COMPLETE}")
    ]


def list_partition_dirs(spark: SparkSession, location: str) -> list[str]:
    """List a table's `<column>=<number>` directories, oldest first: from appends, then from each committed load."""
    committed_dirs = set(_list_committed_loads(spark, location))
    appended_dirs, rewritten_dirs = (
        files.matching(spark, f"{location}/{pattern}")
        for pattern in ("*=*", "load_*/*=*")
    )
    return [
        *appended_dirs,
        *(path for path in rewritten_dirs if path.rpartition("/")[0] in committed_dirs),
    ]


def _index_by_partition(partition_dirs: list[str]) -> dict[int, str]:
    return {int(path.rpartition("=")[2]): path for path in partition_dirs}


def hash_partitioning(column: str, num_shards: int) -> Partitioning:
    return Partitioning(
        column, F.pmod(F.xxhash64("symbol"), F.lit(num_shards)), ("symbol",)
    )


def parse_shard_count(names: Collection[str]) -> int | None:
    """Parse the shard count from column or directory names. Return None if no name encodes it."""
    match = re.search(rf"{_SHARD_COLUMN_PREFIX}(\d+)", " ".join(names))
    return match and int(match[1])


def partition_by_symbol(
    spark: SparkSession, name: str, root: str, num_shards: int | None = None
) -> Partitioning:
    """Hash-partition by symbol. More shards reduce write amplification when only a few symbols change.

    If `num_shards` is omitted, an existing table keeps its shard count. A new table uses the session's
    shuffle partition count, since that setting is tuned to the data volume.
    """
    if num_shards is None:
        if spark.catalog.tableExists(name):
            names = spark.table(name).columns
        else:
            partition_dirs = list_partition_dirs(
                spark, "/".join([root, *parse_table_name(name)])
            )
            names = [path.rpartition("/")[2] for path in partition_dirs]
        num_shards = parse_shard_count(names) or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
    return hash_partitioning(f"{_SHARD_COLUMN_PREFIX}{num_shards}", num_shards)


def partition_by_month(date_col: Column, sort_by: tuple[str, ...] = ()) -> Partitioning:
    """Partition by year and month, e.g. 202503. Rows with a null date go to partition 0."""
    return Partitioning(
        "year_month",
        F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0)),
        sort_by,
    )


def partition_by_days(
    date_col: Column, days: int, sort_by: tuple[str, ...] = ()
) -> Partitioning:
    """Partition into periods of a fixed number of days, counted from the Unix epoch."""
    period = F.coalesce(
        floor_div(F.unix_date(date_col), days), F.lit(_NULL_DATE_PARTITION)
    )
    return Partitioning(f"period_of_{days}_days", period, sort_by)


def partition_by_batch() -> Partitioning:
    """Partition by `batch_id`, so that a replayed micro-batch overwrites its earlier output."""
    return Partitioning("batch", F.col("batch_id"), gather=False)


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, using a null-safe anti join on all columns of `keys`."""
    excluded_keys = keys.select(
        *[F.col(name).alias(f"_{name}") for name in keys.columns]
    ).distinct()
    return rows.join(
        excluded_keys,
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns],
        "left_anti",
    )


class PartitionedTable(CatalogTable):
    """A table that is updated by rewriting only the affected partitions.

    Rewrites are atomic and use optimistic concurrency control. A commit is rejected if another writer has changed
    a partition that the rewrite read, and the rewrite retries against the new data. Every conflict means another
    writer has committed, so retries are unlimited by default; if `attempts` is set, `ConcurrentWriteError` is
    raised after that many attempts. Every operation except `append` is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        columns: str,
        partitioning: Partitioning,
        attempts: int | None = None,
    ) -> None:
        self.partitioning = partitioning
        self.attempts = attempts
        self._partitions = CatalogPartitions(
            spark, ".".join(parse_table_name(name)), partitioning.column
        )
        self._pointed = {}
        super().__init__(spark, name, root, columns)

    def _create(self, columns: str) -> None:
        column = self.partitioning.column
        partition_dirs = list_partition_dirs(self.spark, self.location)
        if not all(
            path.rpartition("/")[2].startswith(f"{column}=") for path in partition_dirs
        ):
            raise ValueError(
                f"The files in {self.location} are not partitioned by {column}"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {column} int) USING parquet"
            f" PARTITIONED BY ({column}) LOCATION {_quote_sql_string(self.location)}"
        )
        if partition_dirs:
            self._point_at(
                _index_by_partition(partition_dirs)
                | self._loaded(self._commits.state()),
                {},
            )

    def _check(self) -> None:
        self._expect_columns([*self.columns, self.partitioning.column])

    def _loaded(self, state: State) -> dict[int, str]:
        """Map each rewritten partition to its directory. Other partitions use the location assigned by the catalog."""
        loads = state.get("loads", {})
        column = self.partitioning.column
        return {
            int(partition): f"{self.location}/{load_name}/{column}={partition}"
            for partition, load_name in loads.items()
        }

    def _show(self, state: State) -> None:
        appended_dirs = (
            files.matching(self.spark, f"{self.location}/*=*")
            if state.get("appends")
            else []
        )
        rewritten_dirs = self._loaded(state)
        self._point_at(
            dict(rewritten_dirs.items() - self._pointed.items()),
            _index_by_partition(appended_dirs),
        )
        self._pointed = rewritten_dirs

    def _point_at(
        self, target_dirs: Mapping[int, str], default_dirs: Mapping[int, str]
    ) -> None:
        registered = self._partitions.numbers()
        current_dirs = self._partitions.folders(registered & target_dirs.keys())
        changed_dirs = {
            partition: default_dirs[partition]
            for partition in default_dirs.keys() - registered
        }
        changed_dirs |= {
            partition: path
            for partition, path in target_dirs.items()
            if current_dirs.get(partition) != path
        }
        # If existing partitions also change, add the new ones empty so that all locations switch atomically.
        to_update = changed_dirs.keys() & registered
        if to_add := changed_dirs.keys() - to_update:
            location_clauses = {
                partition: (
                    ""
                    if to_update
                    else f"LOCATION {_quote_sql_string(changed_dirs[partition])}"
                )
                for partition in to_add
            }
            partition_clauses = [
                f"PARTITION ({self.partitioning.column} = {partition}) {clause}"
                for partition, clause in location_clauses.items()
            ]
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        if to_update:
            self._partitions.switch(changed_dirs)
        self.spark.catalog.refreshTable(self.name)

    def partitions(self) -> set[int]:
        self.catch_up()
        return self._partitions.numbers()

    def superseded(self) -> list[str]:
        """List the replaced partition directories and orphaned loads, for cleanup by a retention policy."""
        partition_dirs = list_partition_dirs(self.spark, self.location)
        state = self.catch_up()
        current_dirs = self._folders(state)
        replaced_dirs = [
            path
            for path in partition_dirs
            if current_dirs.get(int(path.rpartition("=")[2]), path) != path
        ]
        return replaced_dirs + self._stopped_loads(state.get("loads", {}).values())

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of `rows`. The result is bounded by the number of shards or periods."""
        return {
            row[0] for row in rows.select(self.partitioning.value).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read a snapshot of the given partitions. Later writes don't change the result."""
        return self._stored(self.catch_up(), partitions)

    def _folders(self, state: State) -> dict[int, str]:
        rewritten_dirs = self._loaded(state)
        return (
            self._partitions.folders(self._partitions.numbers() - rewritten_dirs.keys())
            | rewritten_dirs
        )

    def _stored(self, state: State, partitions: Collection[int]) -> DataFrame:
        partition_dirs = [
            path
            for partition, path in self._folders(state).items()
            if partition in partitions
        ]
        return self.spark.read.schema(self.schema).parquet(*partition_dirs)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to their partitions as new files. This is not atomic.

        If a rewrite runs concurrently, whichever finishes last raises `ConcurrentWriteError`. The append is not
        retried, because some of its rows may already be in the table.
        """
        base_state = self.catch_up()
        self._placed(rows, self.partitioning).write.insertInto(self.name)

        def record_append(state: State) -> State:
            if state.get("loads") != base_state.get("loads"):
                raise ConcurrentWriteError(
                    f"{self.name} was rewritten during an append, which may have lost rows"
                )
            return {"appends": state.get("appends", 0) + 1}

        self._commits.commit(record_append)
        self.catch_up()

    def overwrite_partitions(
        self, rows: DataFrame, extra_partitions: Collection[int] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any other partitions in `extra_partitions`.

        Use `rewrite` instead if `rows` is derived from this table.
        """
        self._until_landed(
            lambda base_state: self._land(
                base_state, self._stage(base_state, rows, extra_partitions), ()
            )
        )

    def rewrite(self, select_affected: Transform, transform: Transform) -> None:
        """Rewrite the partitions of `select_affected(all rows)` with `transform`, whose output must stay within them."""

        def try_rewrite(base_state: State) -> None:
            if affected_partitions := self.partitions_of(select_affected(self.read())):
                self._land(
                    base_state,
                    self._stage(
                        base_state,
                        transform(self._stored(base_state, affected_partitions)),
                        affected_partitions,
                    ),
                    affected_partitions,
                )

        self._until_landed(try_rewrite)

    def merge(self, rows: DataFrame, combine: Transform) -> None:
        """Rewrite the partitions of `rows` as `combine(existing rows + rows)`. Keys must not change partition."""
        with cached(rows):
            self.rewrite(
                lambda _: rows,
                lambda existing_df: combine(existing_df.unionByName(rows)),
            )

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert `rows`, replacing all existing rows with the same key in their partitions. Matching is null-safe."""
        with cached(rows):
            self.rewrite(
                lambda _: rows,
                lambda existing_df: anti_join_keys(
                    existing_df, rows.select(*key_columns)
                ).unionByName(rows),
            )

    def remove(self, condition: Column) -> None:
        """Delete the rows for which `condition` is true."""
        should_keep = ~F.coalesce(condition, F.lit(False))
        self.rewrite(
            lambda rows: rows.filter(condition),
            lambda existing_df: existing_df.filter(should_keep),
        )

    def move_out(
        self,
        archive: PartitionedTable,
        select_affected: Transform,
        split: Callable[[DataFrame], Sequence[DataFrame]],
    ) -> None:
        """Move rows to `archive`. Works like `rewrite`, but `split` returns the rows to retain and the rows to archive.

        The move is first recorded as pending. Its rows are then appended to the archive with its ID in the `move`
        column, and the commit that deletes them from this table completes it. Any earlier pending move is aborted: its
        rows are still here, so they are deleted from the archive. No rows are lost or duplicated, even with interleaved writes.
        """

        def begin_move(state: State) -> State:
            return {
                "move": generate_unique_name(),
                "given_up": [
                    *state.get("given_up", []),
                    *filter(None, [state.get("move")]),
                ],
            }

        def try_move(_: State) -> None:
            base_state = self._commits.commit(begin_move)
            if base_state["given_up"]:
                archive.remove(F.col("move").isin(base_state["given_up"]))
            if not (
                affected_partitions := self.partitions_of(select_affected(self.read()))
            ):
                self._commits.commit(
                    lambda state: (
                        {"move": None}
                        if state.get("move") == base_state["move"]
                        else {}
                    )
                )
                return
            retained_df, archived_df = split(
                self._stored(base_state, affected_partitions)
            )
            archive.append(archived_df.withColumn("move", F.lit(base_state["move"])))
            self._land(
                base_state,
                self._stage(base_state, retained_df, affected_partitions),
                affected_partitions,
                move=None,
            )

        self._until_landed(try_move)

    def _until_landed(self, operation: Callable[[State], None]) -> None:
        for attempt in itertools.count(1):
            try:
                return operation(self.catch_up())
            except ConcurrentWriteError as conflict:
                if attempt == self.attempts:
                    raise
                log.warning("%s; starting over", conflict)

    def _stage(
        self, base_state: State, rows: DataFrame, partitions: Collection[int]
    ) -> str:
        """Stage a load on top of `base_state`, and return its directory."""
        return self._write(rows, partitions, self.partitioning)

    def _write(
        self, rows: DataFrame, partitions: Collection[int], partitioning: Partitioning
    ) -> str:
        load_dir = files.new_owned_path(f"{self.location}/load_")
        self._placed(rows, partitioning).write.partitionBy(partitioning.column).parquet(
            load_dir
        )
        for partition in partitions:
            files.make_dirs(self.spark, f"{load_dir}/{partitioning.column}={partition}")
        return load_dir

    def _land(
        self,
        base_state: State,
        load_dir: str,
        input_partitions: Collection[int],
        **state_updates: object,
    ) -> None:
        """Commit a load and `state_updates`. Raise if those keys or `input_partitions` changed since `base_state`."""
        staged_partitions = _index_by_partition(
            files.matching(self.spark, f"{load_dir}/*=*")
        )

        def get_preconditions(state: State) -> list:
            loads = state.get("loads", {})
            return [
                *map(state.get, ["appends", "shards", *state_updates]),
                *(loads.get(str(partition)) for partition in input_partitions),
            ]

        def record_load(state: State) -> State:
            if get_preconditions(state) != get_preconditions(base_state):
                files.remove_own(self.spark, load_dir)
                raise ConcurrentWriteError(
                    f"Another writer changed {self.name} during this load"
                )
            loads = dict.fromkeys(
                map(str, staged_partitions), load_dir.rpartition("/")[2]
            )
            return {"loads": loads, **state_updates}

        self._commits.commit(record_load)
        files.touch(self.spark, f"{load_dir}/{_COMPLETE}")
        self.catch_up()

    def _placed(self, rows: DataFrame, partitioning: Partitioning) -> DataFrame:
        column = partitioning.column
        output_df = rows.select(
            *self.columns, partitioning.value.cast("int").alias(column)
        )
        output_df = output_df.to(self.spark.table(self.name).schema)
        if partitioning.gather:
            # Rebalancing coalesces small partitions and splits skewed ones, so none is limited to a single task.
            output_df = output_df.hint("rebalance", column)
        return (
            output_df.sortWithinPartitions(column, *partitioning.sort_by)
            if partitioning.sort_by
            else output_df
        )


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: updates append new row versions, so only the changed rows are written.

    Reads return the greatest row by `order` for each `key`, so appending a version twice is harmless. A key must
    stay in one partition. `compact` drops superseded versions; run it whenever reads become slow.
    """

    stored: PartitionedTable
    key: Sequence[str]
    order: Sequence[str]

    def put(self, rows: DataFrame) -> None:
        self.stored.append(rows)

    def newest(self, versions: DataFrame) -> DataFrame:
        return max_row_per_key(versions, self.key, self.order)

    def read(self) -> DataFrame:
        return self.newest(self.stored.read())

    def compact(self) -> None:
        """Rewrite the partitions that contain superseded versions, keeping the latest row per key."""

        def find_duplicate_keys(versions: DataFrame) -> DataFrame:
            version_counts = max_row_per_key(
                versions, self.key, self.order, F.count("*").alias("_versions")
            )
            return version_counts.filter(F.col("_versions") > 1)

        self.stored.rewrite(find_duplicate_keys, self.newest)
