"""Exact top-k search by inner product, with MaxScore pruning in each shard of an inverted index.

MaxScore is described in Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Weights are
signed integers, so scores and ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    get_column_array,
    sizes_to_offsets,
    parent_indices,
    chunk_by_size,
)
from tickloom.llm.frames import is_finite_vector
from tickloom.llm.linking import assign_block
from tickloom.scratch import materialize, new_scratch_path

_NO_THRESHOLD = np.iinfo(np.int64).min
_SCORE_LIMIT = 2**62
_SEEDS_PER_RESULT = 4
_RESULT_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize_vector(vector: Column, scale: float) -> Column:
    """Quantize a dense vector to (term=index, weight=floor(scale * x)) pairs. Null unless all values are finite."""
    pairs = F.transform(
        vector,
        lambda x, i: F.struct(
            i.cast("bigint").alias("term"),
            F.floor(x.cast("double") * scale).alias("weight"),
        ),
    )
    return F.when(is_finite_vector(vector), pairs)


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of pairs per vector, and the flattened terms and weights."""
    pairs = vectors.flatten()
    return (
        pc.list_value_length(vectors).to_numpy(),
        pairs.field("term").to_numpy(),
        pairs.field("weight").to_numpy(),
    )


class IndexShard:
    """An inverted index shard: postings sorted by term and document, plus each term's min and max weight."""

    def __init__(self, ids: np.ndarray, vectors: pa.Array) -> None:
        sizes, terms, weights = _entries(vectors)
        self.ids = ids
        self.vocabulary, codes = np.unique(terms, return_inverse=True)
        self.keys, posting_indices = np.unique(
            codes * len(ids) + parent_indices(sizes), return_inverse=True
        )
        self.weights = np.zeros(len(self.keys), np.int64)
        np.add.at(self.weights, posting_indices, weights)
        self.documents = self.keys % len(ids)
        self.starts = np.searchsorted(
            self.keys, np.arange(len(self.vocabulary) + 1) * len(ids)
        )
        self.highest = np.maximum.reduceat(self.weights, self.starts[:-1])
        self.lowest = np.minimum.reduceat(self.weights, self.starts[:-1])

    def _postings(self, code: int) -> tuple[np.ndarray | slice, np.ndarray]:
        span = slice(self.starts[code], self.starts[code + 1])
        return (
            slice(None)
            if span.stop - span.start == len(self.ids)
            else self.documents[span]
        ), self.weights[span]

    def _probe(self, codes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Look up each term's weight in each document by binary search over the postings."""
        lookup_keys = codes[:, None] * len(self.ids) + documents
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(self.keys[positions] == lookup_keys, self.weights[positions], 0)

    def _threshold(
        self, codes, weights, documents: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the k-th best score by fully scoring the documents with the best partial scores."""
        if len(documents) < k:
            return _NO_THRESHOLD
        num_seeds = min(len(documents), _SEEDS_PER_RESULT * k)
        return np.sort(
            weights
            @ self._probe(
                codes,
                documents[np.argpartition(-partial_scores, num_seeds - 1)[:num_seeds]],
            )
        )[-k]

    def _search_unbounded(
        self, codes: np.ndarray, weights: np.ndarray, documents: np.ndarray, k: int
    ):
        """Search using Python integers when int64 sums could overflow. Scores are clipped to +/-`_SCORE_LIMIT`."""
        scores = np.zeros(len(documents), object)
        for code, weight in zip(codes, weights.tolist()):
            scores += weight * self._probe(np.array([code]), documents)[0].astype(
                object
            )
        ids = self.ids[documents]
        scores = np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT).astype(np.int64)
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, eligible: np.ndarray, k: int
    ):
        """Return the ids and scores of the top k eligible documents, breaking ties by ascending id."""
        codes = np.searchsorted(self.vocabulary, terms)
        present = (np.searchsorted(self.vocabulary, terms, "right") > codes) & (
            weights != 0
        )
        codes, weights = codes[present], weights[present]
        weight_ranges = np.stack([self.highest[codes], self.lowest[codes]])
        if (
            np.abs(weights.astype(float))
            @ np.abs(weight_ranges.astype(float)).max(axis=0)
            >= _SCORE_LIMIT
        ):
            return self._search_unbounded(codes, weights, np.flatnonzero(eligible), k)
        upper_bounds = np.maximum(0, (weight_ranges * weights).max(axis=0))
        order = np.argsort(-upper_bounds)
        codes, weights = codes[order], weights[order]
        # max_remaining[i] is an upper bound on the combined score contribution of terms i and later.
        max_remaining = sizes_to_offsets(upper_bounds[order][::-1])[::-1]

        scores = np.zeros(len(self.ids), np.int64)
        threshold = _NO_THRESHOLD
        term_index = 0
        # A term is essential if a document with none of the earlier terms could still reach the threshold.
        while term_index < len(codes) and max_remaining[term_index] >= threshold:
            documents, posting_weights = self._postings(codes[term_index])
            scores[documents] += weights[term_index] * posting_weights
            if term_index == 0:
                threshold = self._threshold(
                    codes, weights, np.flatnonzero(eligible), scores[eligible], k
                )
            term_index += 1

        candidates = np.flatnonzero(
            eligible & (scores + max_remaining[term_index] >= threshold)
        )
        scores = scores[candidates]
        threshold = max(
            threshold, self._threshold(codes, weights, candidates, scores, k)
        )
        for i in range(term_index, len(codes)):
            competitive = scores + max_remaining[i] >= threshold
            candidates = candidates[competitive]
            scores = scores[competitive]
            scores += weights[i] * self._probe(codes[i : i + 1], candidates)[0]
        ids = self.ids[candidates[scores >= threshold]]
        scores = scores[scores >= threshold]
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_postings: int
) -> Iterator[IndexShard]:
    """Split a partition's documents into index shards of about `shard_postings` postings each."""
    buffered_batches, buffered_size = [], 0

    def build_shard() -> IndexShard:
        documents = pa.concat_batches(buffered_batches)
        return IndexShard(documents["id"].to_numpy(), documents["terms"])

    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).to_numpy() + 1
        for start, stop in chunk_by_size(sizes, shard_postings):
            if (
                buffered_batches
                and buffered_size + sizes[start:stop].sum() > shard_postings
            ):
                yield build_shard()
                buffered_batches, buffered_size = [], 0
            buffered_batches.append(batch.slice(start, stop - start))
            buffered_size += sizes[start:stop].sum()
    if buffered_batches:
        yield build_shard()


def _search_block(
    queries: pa.Table, shard: IndexShard, k: int, exclude_self: bool
) -> pa.RecordBatch:
    results = [np.zeros((3, 0), np.int64)]
    sizes, terms, weights = _entries(get_column_array(queries, "terms"))
    offsets = sizes_to_offsets(sizes)
    for query_id, start, stop in zip(queries["id"].to_numpy(), offsets, offsets[1:]):
        eligible = (shard.ids != query_id) | (not exclude_self)
        ids, scores = shard.search(terms[start:stop], weights[start:stop], eligible, k)
        results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.record_batch(dict(zip(("query_id", "id", "score"), np.hstack(results))))


def _materialize_vectors(
    df: DataFrame, id_column: str, terms_column: str
) -> tuple[DataFrame, int]:
    """Materialize one vector per id and return the result with its total size (vector count plus pair count)."""
    pairs = F.col(terms_column).cast("array<struct<term: bigint, weight: bigint>>")
    valid_pairs = F.filter(
        pairs, lambda pair: pair["term"].isNotNull() & pair["weight"].isNotNull()
    )
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"), valid_pairs.alias("terms")
    ).dropna()
    deduplicated = materialize(vectors.groupBy("id").agg(F.min("terms").alias("terms")))
    return deduplicated, deduplicated.agg(F.sum(F.size("terms") + 1)).first()[0] or 1


def search_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    id_column: str = "id",
    terms_column: str = "terms",
    *,
    exclude_self: bool = True,
    shard_postings: int = 1 << 20,
    block_terms: int = 1 << 21,
) -> DataFrame:
    """Return up to `k` top-scoring documents per query as query_id, rank (1-based), id and score.

    Both inputs need an integer id and an array of (term, weight) pairs. Every document is a candidate, scoring 0
    if it shares no term with the query; `exclude_self` skips the document with the query's id. Ties are broken by
    ascending id. Documents are indexed within their partitions, in shards of about `shard_postings` postings.
    Queries are broadcast sequentially in blocks of about `block_terms` terms, so only each shard's top results
    are shuffled.

    Rows with a null id or vector are dropped, as are pairs containing a null. Weights of duplicate terms are
    summed. Duplicate ids keep the minimum vector. Other columns are ignored, and the result is empty if either
    input is. A score with an absolute value of 2^62 or more raises an error, but only if it would be returned.
    """
    queries, query_size = _materialize_vectors(queries, id_column, terms_column)
    documents, _ = _materialize_vectors(documents, id_column, terms_column)
    spark = documents.sparkSession
    num_blocks = math.ceil(query_size / block_terms)
    output_path = new_scratch_path(spark, "matches")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    score = F.when(F.abs("score") < _SCORE_LIMIT, F.col("score")).otherwise(
        F.raise_error("A score is too large")
    )
    for block_id in range(num_blocks):
        query_block = spark.sparkContext.broadcast(
            queries.filter(assign_block("id", F.lit(num_blocks)) == block_id).toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _search_block(query_block.value, shard, k, exclude_self)
                for shard in _build_shards(batches, shard_postings)
            )

        ranked = documents.mapInArrow(search_partition, _RESULT_SCHEMA).select(
            "query_id", rank.alias("rank"), "id", "score"
        )
        ranked.filter(F.col("rank") <= k).withColumn("score", score).write.mode(
            "append"
        ).parquet(output_path)
        query_block.unpersist()
    return spark.read.schema(ranked.schema).parquet(output_path)
