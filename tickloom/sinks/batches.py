"""A table for streaming micro-batches that uses tiered compaction to limit its partition count.

Each batch is first written to its own partition, so a replay overwrites it. Only the latest batch is ever replayed,
so earlier ones can be compacted into ranges, each identified by its first batch ID. The ranges follow the digits of
the latest batch ID in base `fan_in`: with a fan-in of 32, batch 1,091 leaves 0-1,023, 1,024-1,055, 1,056-1,087 and
four single batches. So n batches need at most 31 partitions per digit, and a row is rewritten once per digit.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sinks.commits import State
from tickloom.sinks.tables import (
    PartitionedTable,
    partition_by_batch,
    list_partition_dirs,
)


class BatchTable(PartitionedTable):
    """The batch-partitioned table `name` under `root`, created if absent. The first compaction fixes its `fan_in`.

    Commits record the compaction high-water mark as `settled`. That value alone determines each batch's partition.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, columns: str, fan_in: int = 32
    ) -> None:
        if fan_in < 2:
            raise ValueError("A range is made of two or more smaller ones")
        self.fan_in, self.settled = fan_in, 0
        super().__init__(spark, name, root, columns, partition_by_batch())

    def _levels(self, high_water_mark: int) -> list[tuple[int, int]]:
        """Return (range size, exclusive end) for each compaction level below `high_water_mark`, largest first."""
        sizes = [
            self.fan_in**level for level in range(high_water_mark.bit_length(), 0, -1)
        ]
        return [
            (size, high_water_mark - high_water_mark % size)
            for size in sizes
            if size <= high_water_mark
        ]

    def _range_of(self, batch_id: int, high_water_mark: int) -> range:
        size = next(
            (size for size, end in self._levels(high_water_mark) if batch_id < end), 1
        )
        return range(batch_id - batch_id % size, batch_id - batch_id % size + size)

    def _is_folded(self, batch_id: int) -> bool:
        return self._range_of(batch_id, self.settled).start != batch_id

    def _follow(self, state: State) -> None:
        self.fan_in, self.settled, batch_col = (
            state.get("fan_in", self.fan_in),
            state.get("settled", 0),
            partition_by_batch().value,
        )
        starts = [
            F.when(batch_col < end, batch_col - batch_col % size)
            for size, end in self._levels(self.settled)
        ]
        self.partitioning = replace(
            self.partitioning, value=F.coalesce(*starts, batch_col)
        )

    def _create(self, columns: str) -> None:
        self._follow(self._commits.state())
        super()._create(columns)

    def _show(self, state: State) -> None:
        self._follow(state)
        super()._show(state)

    def _point_at(
        self, locations: Mapping[int, str], if_absent: Mapping[int, str]
    ) -> None:
        # Empty the compacted partitions in the same update that publishes their range, and only then drop them.
        column = self.partitioning.column
        stale_ids = list(filter(self._is_folded, self._partitions.numbers()))
        active = {
            batch_id: path
            for batch_id, path in locations.items()
            if not self._is_folded(batch_id)
        }
        super()._point_at(
            active
            | {
                batch_id: f"{self.location}/_folded/{column}={batch_id}"
                for batch_id in stale_ids
            },
            if_absent,
        )
        if stale_ids:
            partition_specs = ", ".join(
                f"PARTITION ({column} = {batch_id})" for batch_id in stale_ids
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write or overwrite a batch. Reject a compacted batch, since the write would replace its whole range."""

        def try_commit(state: State) -> None:
            if batch_id < state.get("settled", 0):
                raise ValueError(
                    f"Batch {batch_id} of {self.name} is folded already; was the stream's progress lost?"
                )
            existing_ids = {batch_id} & self._loaded(state).keys()
            load_dir = self._stage(
                state, df.withColumn("batch_id", F.lit(batch_id)), existing_ids
            )
            self._land(state, load_dir, (), settled=state.get("settled"))

        self._until_landed(try_commit)

    def _fold_into(self, batch_range: range) -> None:
        def try_commit(state: State) -> None:
            if batch_range.stop > state.get("settled", 0):
                batch_ids = [
                    batch_id
                    for batch_id in self._folders(state)
                    if batch_id in batch_range
                ]
                range_partitioning = replace(
                    self.partitioning, value=F.lit(batch_range.start), gather=True
                )
                load_dir = self._write(
                    self._stored(state, batch_ids), batch_ids, range_partitioning
                )
                self._land(
                    state,
                    load_dir,
                    batch_ids,
                    settled=batch_range.stop,
                    fan_in=self.fan_in,
                )

        self._until_landed(try_commit)

    def fold(self) -> None:
        """Compact every complete range before the latest batch. Safe to run while the stream is writing.

        Each range is one commit, so readers see the same rows throughout and an interrupted compaction can resume.
        """
        batch_ids = self.partitions()
        latest_id = max(batch_ids, default=0)
        for batch_range in sorted(
            {self._range_of(batch_id, latest_id) for batch_id in batch_ids},
            key=lambda r: r.start,
        ):
            if len(batch_range) > 1:
                self._fold_into(batch_range)
        if stale_ids := list(filter(self._is_folded, self._loaded(self.catch_up()))):
            self._commits.commit(
                lambda _: {"loads": dict.fromkeys(map(str, stale_ids))}
            )

    def superseded(self) -> list[str]:
        replaced_dirs = super().superseded()
        all_dirs = list_partition_dirs(self.spark, self.location)
        return sorted(
            {
                *replaced_dirs,
                *(
                    path
                    for path in all_dirs
                    if self._is_folded(int(path.rpartition("=")[2]))
                ),
            }
        )
