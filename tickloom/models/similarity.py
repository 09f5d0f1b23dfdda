"""Approximate nearest neighbour search over symbols by the cosine similarity of their daily returns.

Each pass sorts the symbols, splits them into fixed-size cells and compares symbols only within a cell. Odd passes
sort by each symbol's most similar random pivots (a permutation prefix, after Esuli 2009). Even passes group symbols
with overlapping two-hop neighbourhoods, because a neighbour's neighbour is likely to be a neighbour
(Dong et al. 2011). The passes alternate until the results for an audit sample are nearly as good as those of an
exact search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import matrices
from tickloom.operators import series
from tickloom.operators.grouping import salted_join
from tickloom.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "symbol string, neighbour string, similarity double"
_KEYED_VECTOR_SCHEMA = (
    "symbol string, days array<int>, values array<double>, prefix bigint"
)
_NUM_PIVOTS = 128
_PREFIX_LENGTH = 4
_AUDIT_SAMPLE_SIZE = 256
_CELLS_PER_TASK = 16


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> list[pa.RecordBatch]:
    """Return pairs that include each query's `k` most similar candidates, excluding self-matches."""
    similarity = matrices.cosine_similarities(queries, candidates)
    num_selected = min(k + 1, candidates.num_rows)
    candidate_indices = np.argpartition(similarity, -num_selected, axis=1)[
        :, -num_selected:
    ].ravel()
    query_indices = np.repeat(np.arange(queries.num_rows), num_selected)
    pairs = pa.table(
        {
            "symbol": queries["symbol"].take(query_indices),
            "neighbour": candidates["symbol"].take(candidate_indices),
            "similarity": similarity[query_indices, candidate_indices],
        }
    )
    return pairs.filter(pc.not_equal(pairs["symbol"], pairs["neighbour"])).to_batches()


def _select_top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs and keep the top `k` neighbours per symbol. Expects few candidates per symbol."""
    partitioned = pairs.repartition("symbol")
    deduplicated = partitioned.groupBy("symbol", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbour")
    )
    return deduplicated.select(
        "symbol", rank.alias("rank"), "neighbour", "similarity"
    ).filter(F.col("rank") <= k)


def _broadcast_sample(vectors: DataFrame, sample_size: int, seed: int) -> Broadcast:
    sample = vectors.orderBy(F.xxhash64("symbol", F.lit(seed))).limit(sample_size)
    return vectors.sparkSession.sparkContext.broadcast(sample.toArrow())


def _partition_by_prefix(
    vectors: DataFrame, pivots: Broadcast, num_partitions: int, cell_size: int
) -> DataFrame:
    def add_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in matrices.iter_row_chunks(batches, cell_size):
            nearest_pivots = np.argsort(
                -matrices.cosine_similarities(chunk, pivots.value), axis=1
            )[:, :_PREFIX_LENGTH]
            place_values = _NUM_PIVOTS ** np.arange(nearest_pivots.shape[1])[::-1]
            yield from chunk.append_column(
                "prefix", pa.array(nearest_pivots @ place_values)
            ).to_batches()

    sort_keys = ["prefix", "symbol"]
    return (
        vectors.mapInArrow(add_prefix, _KEYED_VECTOR_SCHEMA)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _partition_by_neighbourhood(
    vectors: DataFrame, neighbours: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Range-partition and sort by two-hop, then one-hop MinHash. Only hashes, not vectors, propagate along edges."""
    hashes = [F.xxhash64(name, F.lit(seed)) for name in ("symbol", "neighbour")]
    one_hop_hashes = materialize(
        neighbours.groupBy("symbol").agg(F.min(F.least(*hashes)).alias("near"))
    )
    two_hop_hashes = salted_join(
        neighbours.select("symbol", "neighbour"),
        one_hop_hashes.toDF("neighbour", "far"),
        "neighbour",
    )
    min_hashes = (
        two_hop_hashes.groupBy("symbol")
        .agg(F.min("far").alias("far"))
        .join(one_hop_hashes, "symbol")
    )
    sort_keys = ["far", "near", hashes[0]]
    keyed_vectors = vectors.join(materialize(min_hashes), "symbol", "left")
    return keyed_vectors.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _search_cells(vectors: DataFrame, k: int, cell_size: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in matrices.iter_row_chunks(batches, cell_size):
            yield from _find_nearest_neighbours(cell, cell, k)

    return vectors.mapInArrow(search_partition, _PAIR_SCHEMA)


def _compute_exact_similarity_sum(
    vectors: DataFrame, queries: Broadcast, k: int, cell_size: int
) -> float:
    """Return the total similarity between the queries and their exact `k` nearest neighbours."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in matrices.iter_row_chunks(batches, cell_size):
            yield from _find_nearest_neighbours(queries.value, candidates, k)

    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"))
    )
    ranked = vectors.mapInArrow(search_partition, _PAIR_SCHEMA).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).agg(F.sum("similarity")).first()[0] or 0.0


def find_similar_symbols(
    bars: DataFrame,
    k: int = 5,
    tolerance: float = 0.04,
    cell_size: int = 1_024,
    max_passes: int = 40,
) -> DataFrame:
    """Return `k` approximate nearest neighbours per symbol, ranked by their exact similarity.

    Stops once the audit sample's total similarity is within a relative `tolerance` of the exact result. Each pass
    shuffles the vectors. If `max_passes` is not enough, logs a warning and returns the best neighbours found.
    """
    vectors = checkpoint(
        series.build_return_vectors(series.get_daily_closes(bars)).filter(
            series.has_nonzero_entry()
        )
    )
    num_cells = max(1, vectors.count() // cell_size)
    num_partitions = max(
        min(num_cells, bars.sparkSession.sparkContext.defaultParallelism),
        num_cells // _CELLS_PER_TASK,
    )
    audit_sample = _broadcast_sample(vectors, _AUDIT_SAMPLE_SIZE, seed=0)
    is_audited = F.col("symbol").isin(audit_sample.value["symbol"].to_pylist())
    exact_sum = _compute_exact_similarity_sum(vectors, audit_sample, k, cell_size)
    neighbours = None
    for pass_number in range(1, max_passes + 1):
        if pass_number % 2:
            sorted_vectors = _partition_by_prefix(
                vectors,
                _broadcast_sample(vectors, _NUM_PIVOTS, seed=pass_number),
                num_partitions,
                cell_size,
            )
        else:
            sorted_vectors = _partition_by_neighbourhood(
                vectors, neighbours, num_partitions, seed=pass_number
            )
        pairs = _search_cells(sorted_vectors, k, cell_size)
        neighbours = checkpoint(
            _select_top_neighbours(
                (
                    pairs
                    if neighbours is None
                    else pairs.unionByName(neighbours.drop("rank"))
                ),
                k,
            )
        )
        approx_sum = (
            neighbours.filter(is_audited).agg(F.sum("similarity")).first()[0] or 0.0
        )
        log.info(
            "Pass %d reached a similarity of %.2f out of %.2f on the audited symbols",
            pass_number,
            approx_sum,
            exact_sum,
        )
        if exact_sum - approx_sum <= tolerance * abs(exact_sum):
            return neighbours
    log.warning(
        "After %d passes the audited similarity is only %.2f out of %.2f",
        max_passes,
        approx_sum,
        exact_sum,
    )
    return neighbours
