"""The warehouse table of bars, loaded by replacing all rows of a symbol at once.

    <table>/load_<name>/shard=<n>/           bars for the symbols that hash to the shard
    <table>/load_<name>/symbols/shard=<n>/   symbol stats (the ledger): row count and loaded version per symbol
    <table>/_commits/                        commit log: the shard count and the current load for each shard

A shard's bars and symbol stats are written together and published in one commit, so they are always consistent.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import WAREHOUSE_BAR_SCHEMA
from tickloom.scratch import materialize
from tickloom.sinks.commits import State
from tickloom.sinks.tables import (
    PartitionedTable,
    Partitioning,
    hash_partitioning,
    parse_shard_count,
    anti_join_keys,
)
from tickloom.sources import files

VERSION_COLUMNS = ("fetched_at", "source_id")

_SYMBOL_STATS_SCHEMA = (
    "symbol string, rows bigint, fetched_at timestamp, source_id bigint"
)


def _symbol_stats_dir(shard_folder: str) -> str:
    load_dir, _, shard = shard_folder.rpartition("/")
    return f"{load_dir}/symbols/{shard}"


class Warehouse(PartitionedTable):
    """The table `name` under `root`, hash-partitioned by symbol and created if it does not exist.

    A new table has `shards` shards, defaulting to the session's shuffle partition count. An existing table keeps
    its shard count until it is split. `columns` may extend the bar schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        shards: int | None = None,
        columns: str = WAREHOUSE_BAR_SCHEMA,
        attempts: int | None = None,
    ) -> None:
        # An externally created table has no commit log; its shard count is encoded in its last column's name.
        last_column = (
            spark.table(name).columns[-1:] if spark.catalog.tableExists(name) else []
        )
        parsed_shards = parse_shard_count(last_column)
        self.shards = (
            parsed_shards
            or shards
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        super().__init__(
            spark,
            name,
            root,
            columns,
            hash_partitioning(
                last_column[0] if parsed_shards else "shard", self.shards
            ),
            attempts,
        )
        if "shards" not in self.catch_up():
            self._commits.commit(
                lambda state: {"shards": state.get("shards", self.shards)}
            )
            self.catch_up()
        if shards not in (None, self.shards):
            raise ValueError(f"{name} has {self.shards} shards, not {shards}")

    def _show(self, state: State) -> None:
        self.shards = state["shards"]
        self.partitioning = hash_partitioning(self.partitioning.column, self.shards)
        super()._show(state)

    def _ledger(self, state: State, shards: Collection[int]) -> DataFrame:
        shard_dirs = self._loaded(state)
        stats_dirs = [
            _symbol_stats_dir(shard_dirs[shard])
            for shard in shards
            if shard in shard_dirs
        ]
        return self.spark.read.schema(_SYMBOL_STATS_SCHEMA).parquet(*stats_dirs)

    def _stage(
        self,
        snapshot: State,
        df: DataFrame,
        partitions: Collection[int],
        versions: DataFrame | None = None,
        partitioning: Partitioning | None = None,
    ) -> str:
        """Stage the bars, with stats computed from the written files. Symbols not in `versions` keep their version."""
        partitioning = partitioning or self.partitioning
        load_dir = self._write(df, partitions, partitioning)
        entries = (
            self.spark.read.schema("symbol string")
            .parquet(load_dir)
            .select("symbol", F.lit(1).alias("rows"))
        )
        for rank, version_df in enumerate(
            [self._ledger(snapshot, partitions).drop("rows"), versions]
        ):
            if version_df is not None:
                entries = entries.unionByName(
                    version_df.withColumn("rank", F.lit(rank)), allowMissingColumns=True
                )
        stats = entries.groupBy("symbol").agg(
            F.count("rows").alias("rows"),
            *[F.max_by(name, "rank").alias(name) for name in VERSION_COLUMNS],
        )
        stats = stats.filter((F.col("rows") > 0) | F.col("fetched_at").isNotNull())
        sharded_stats = stats.withColumn(partitioning.column, partitioning.value).hint(
            "rebalance", partitioning.column
        )
        shard_dirs = files.matching(self.spark, f"{load_dir}/*=*")
        sharded_stats.write.partitionBy(partitioning.column).parquet(
            f"{load_dir}/symbols"
        )
        for shard_dir in shard_dirs:
            files.make_dirs(self.spark, _symbol_stats_dir(shard_dir))
        return load_dir

    def append(self, df: DataFrame) -> None:
        """Append rows atomically by rewriting the affected shards. Intended for the initial load of a new table."""
        df = df.select(*self.columns)

        def try_commit(snapshot: State) -> None:
            affected_shards = (
                self.partitions_of(df)
                if self._folders(snapshot)
                else range(self.shards)
            )
            self._land(
                snapshot,
                self._stage(
                    snapshot,
                    self._stored(snapshot, affected_shards).union(df),
                    affected_shards,
                ),
                affected_shards,
            )

        self._until_landed(try_commit)

    def _replace(
        self,
        snapshot: State,
        shards: Collection[int],
        versions: DataFrame,
        df: DataFrame,
    ) -> None:
        if shards:
            retained_df = anti_join_keys(
                self._stored(snapshot, shards), versions.select("symbol")
            )
            self._land(
                snapshot,
                self._stage(
                    snapshot,
                    retained_df.union(df.select(*self.columns)),
                    shards,
                    versions,
                ),
                shards,
            )

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows for the symbols in `keys` with `df`, deleting symbols that have no new rows.

        For concurrent loads of the same symbol, the last commit wins. The symbols' versions are cleared.
        """
        self._until_landed(
            lambda snapshot: self._replace(
                snapshot, self.partitions_of(keys), keys.select("symbol"), df
            )
        )

    def _outdated(
        self, versions: DataFrame, shards: Collection[int], since: State, current: State
    ) -> DataFrame | None:
        """Return the symbols in `versions` that had a newer version loaded between the two states, or None."""
        old_dirs = self._loaded(since)
        new_dirs = self._loaded(current)
        if not (
            changed_shards := [
                shard for shard in shards if new_dirs.get(shard) != old_dirs.get(shard)
            ]
        ):
            return None
        recent_versions = self._ledger(current, changed_shards).drop("rows")
        if old_dirs:
            recent_versions = recent_versions.subtract(
                self._ledger(
                    since, {shard % since["shards"] for shard in changed_shards}
                ).drop("rows")
            )
        joined = versions.join(
            recent_versions.select(
                "symbol", F.struct(*VERSION_COLUMNS).alias("loaded")
            ),
            "symbol",
        )
        outdated = materialize(
            joined.filter(F.struct(*VERSION_COLUMNS) < F.col("loaded")).select("symbol")
        )
        return None if outdated.isEmpty() else outdated

    def load_unless_outdated(
        self, versions: DataFrame, df: DataFrame, since: State | None = None
    ) -> None:
        """Like `replace_keys`, but skip symbols that already have a newer version loaded.

        `versions` has one (symbol, fetched_at, source_id) row per symbol. A version is recorded even if it has no
        bars, so loads are idempotent and order-independent. If `since` (an earlier result of `catch_up`) is given,
        data committed by then is always replaced, and only newer versions committed after it are preserved.
        """

        def try_commit(snapshot: State) -> None:
            pending, bars, affected_shards = (
                versions.select("symbol", *VERSION_COLUMNS),
                df,
                self.partitions_of(versions),
            )
            if (
                outdated := self._outdated(
                    pending, affected_shards, since or {}, snapshot
                )
            ) is not None:
                pending, bars = (
                    input_df.join(outdated, "symbol", "left_anti")
                    for input_df in (pending, bars)
                )
                affected_shards = self.partitions_of(pending)
            self._replace(snapshot, affected_shards, pending, bars)

        self._until_landed(try_commit)

    def row_counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return (symbol, rows) for non-empty symbols, optionally limited to `keys`. Reads only their shards' stats."""
        state = self.catch_up()
        shards = set(range(self.shards)) if keys is None else self.partitions_of(keys)
        counts = (
            self._ledger(state, shards)
            .filter(F.col("rows") > 0)
            .select("symbol", "rows")
        )
        if external_shards := shards & (
            self._folders(state).keys() - self._loaded(state).keys()
        ):
            counts = counts.union(
                self._stored(state, external_shards).groupBy("symbol").count()
            )
        return counts if keys is None else counts.join(keys, "symbol", "left_semi")

    def split_shards(self, factor: int = 2) -> None:
        """Split each shard into `factor` shards, reducing the data rewritten when a symbol is loaded.

        With n existing shards, rows in shard s move to s, s + n and so on, so no shuffle is needed. All shards switch
        in one commit and one catalog update, so readers see the same rows throughout. In-flight loads retry against
        the new shards.
        """
        if factor < 2:
            raise ValueError("A shard is split into two parts or more")

        def try_commit(snapshot: State) -> None:
            old_shards = range(snapshot["shards"])
            new_shards = range(snapshot["shards"] * factor)
            partitioning = replace(
                hash_partitioning(self.partitioning.column, len(new_shards)),
                gather=False,
            )
            self._land(
                snapshot,
                self._stage(
                    snapshot,
                    self._stored(snapshot, old_shards),
                    new_shards,
                    partitioning=partitioning,
                ),
                old_shards,
                shards=len(new_shards),
            )

        self._until_landed(try_commit)

    def grow(self, rows_per_shard: int) -> int:
        """Double the shard count until shards average at most `rows_per_shard` rows, and return the count."""
        (total_rows,) = self.row_counts().agg(F.sum("rows")).first()
        if doublings := (
            ((total_rows or 1) - 1) // (rows_per_shard * self.shards)
        ).bit_length():
            self.split_shards(2**doublings)
        return self.shards

    def superseded(self) -> list[str]:
        shard_dirs = super().superseded()
        return [
            *shard_dirs,
            *(
                path
                for path in map(_symbol_stats_dir, shard_dirs)
                if files.exists(self.spark, path)
            ),
        ]
