"""An incremental aggregate table that includes each input exactly once, even if it is replayed.

    <table>/load_<name>/batch=<n>/   the rows of one merge or, after compaction, of all preceding merges
    <table>/load_<name>/inputs/      the ledger of input IDs aggregated into those rows
    <table>/_commits/                commit log of the merge count and the load containing each merge

The rows and ledger are committed atomically, so they stay consistent across failures and concurrent writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sinks.commits import State
from tickloom.sinks.tables import PartitionedTable, Transform, partition_by_batch
from tickloom.sources import files


def _get_merge_ids(state: State) -> range:
    return range(state.get("merges", 0))


class MergedTable(PartitionedTable):
    """The aggregate table `name` under `root`, whose inputs are identified by the integer column `input_id`.

    Each merge writes only its own partial aggregates. `combine` reduces them and must be associative and commutative.
    Once it has `max_merges` merges, the table is compacted before the next, so it never exceeds that many partitions.
    Concurrent writers are supported: on a commit conflict, a writer retries with the inputs still unprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        columns: str,
        input_id: str,
        combine: Transform,
        max_merges: int = 64,
    ) -> None:
        if max_merges < 2:
            raise ValueError(
                "There must be room for the compacted rows and one more merge"
            )
        self.input_id = input_id
        self.combine = combine
        self.max_merges = max_merges
        super().__init__(spark, name, root, columns, partition_by_batch())

    def _ledger_folders(self, state: State) -> list[str]:
        return [
            f"{self.location}/{state['loads'][str(merge_id)]}/inputs"
            for merge_id in _get_merge_ids(state)
        ]

    def _ledger(self, state: State) -> DataFrame:
        return self.spark.read.schema(f"{self.input_id} bigint").parquet(
            *self._ledger_folders(state)
        )

    def _total(self, state: State) -> DataFrame:
        partial_aggregates = self._stored(state, _get_merge_ids(state))
        return (
            self.combine(partial_aggregates)
            if len(_get_merge_ids(state)) > 1
            else partial_aggregates
        )

    def _put_last(
        self, state: State, merge_id: int, df: DataFrame, inputs: DataFrame
    ) -> None:
        """Commit `df` and the IDs of its `inputs` as merge `merge_id`, and truncate all later partitions."""
        load_dir = self._stage(
            state,
            df.withColumn("batch_id", F.lit(merge_id)),
            {merge_id, *_get_merge_ids(state)[merge_id:]},
        )
        inputs.select(self.input_id).write.parquet(f"{load_dir}/inputs")
        self._land(state, load_dir, _get_merge_ids(state), merges=merge_id + 1)

    def add(self, inputs: DataFrame, aggregate: Transform) -> None:
        """Apply `aggregate` to the unprocessed inputs and merge the result. `inputs` must have one row per ID."""

        def try_commit(state: State) -> None:
            while len(_get_merge_ids(state)) >= self.max_merges:
                self.compact()
                state = self.catch_up()
            new_inputs = (
                inputs.join(self._ledger(state), self.input_id, "left_anti")
                if _get_merge_ids(state)
                else inputs
            )
            self._put_last(
                state, len(_get_merge_ids(state)), aggregate(new_inputs), new_inputs
            )

        self._until_landed(try_commit)

    def read(self) -> DataFrame:
        """Return the combined aggregates of all merges. Later writes don't affect the result."""
        return self._total(self.catch_up())

    def compact(self) -> None:
        """Compact all merges into one, which can then be read without a shuffle."""

        def try_commit(state: State) -> None:
            if len(_get_merge_ids(state)) > 1:
                self._put_last(
                    state, 0, self._total(state), self._ledger(state).hint("rebalance")
                )

        self._until_landed(try_commit)

    def superseded(self) -> list[str]:
        replaced_dirs = super().superseded()
        ledger_dirs = {f"{path.rpartition('/')[0]}/inputs" for path in replaced_dirs}
        unused_ledger_dirs = sorted(
            ledger_dirs.difference(self._ledger_folders(self.catch_up()))
        )
        return [
            *replaced_dirs,
            *(path for path in unused_ledger_dirs if files.exists(self.spark, path)),
        ]
