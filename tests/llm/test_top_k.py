import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.top_k import IndexShard, quantize_vector, search_top_k

SPARSE_VECTOR_TYPE = pa.list_(pa.struct([("term", pa.int64()), ("weight", pa.int64())]))
sparse_vectors = st.lists(st.tuples(st.integers(0, 8), st.integers(-3, 6)), max_size=7)


def best(query, documents, k):
    scores = {
        i: sum(a * b for s, a in query for t, b in pairs if s == t)
        for i, pairs in documents.items()
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


@settings(max_examples=400, deadline=None, database=None)
@given(
    sparse_vectors, st.lists(sparse_vectors, min_size=1, max_size=40), st.integers(1, 4)
)
def test_pruned_search_matches_brute_force(query, documents, k):
    ids = np.arange(len(documents))[::-1]
    terms, weights = np.array(query, np.int64).reshape(-1, 2).T
    hits = IndexShard(ids, pa.array(documents, SPARSE_VECTOR_TYPE)).search(
        terms, weights, ids != 0, k
    )
    assert list(zip(*hits)) == best(
        query, {i: pairs for i, pairs in zip(ids, documents) if i}, k
    )


def test_frequent_low_weight_term_is_probed_without_scanning_its_postings():
    scan_counts = Counter()

    class SpyIndexShard(IndexShard):
        def _postings(self, code):
            scan_counts[code] += 1
            return super()._postings(code)

    documents = [[(0, 1), (1, 50 + i)] if i < 10 else [(0, 1)] for i in range(1_000)]
    shard = SpyIndexShard(np.arange(1_000), pa.array(documents, SPARSE_VECTOR_TYPE))
    hits = shard.search(np.arange(2), np.ones(2, int), np.ones(1_000, bool), 2)
    assert list(zip(*hits)) == [(9, 60), (8, 59)]
    assert scan_counts == {1: 1}


def test_sharded_search_matches_brute_force_with_edge_case_rows(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (60, 4)).tolist())
    ) | {60: [], 61: [9]}
    rows = [(i, [x / 256 for x in vector]) for i, vector in vectors.items()]
    rows += [
        rows[3],
        (70, None),
        (71, [1.0, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    vectors_df = with_conflicting_columns(
        vectors_df.withColumn("terms", quantize_vector(F.col("vector"), 256))
    )
    hits_df = search_top_k(
        vectors_df, vectors_df, 3, shard_postings=60, block_terms=100
    )
    terms_by_id = {i: list(enumerate(vector)) for i, vector in vectors.items()}
    assert sorted(map(tuple, hits_df.collect())) == [
        (query_id, rank, *hit)
        for query_id in terms_by_id
        for rank, hit in enumerate(
            best(
                terms_by_id[query_id],
                {i: terms for i, terms in terms_by_id.items() if i != query_id},
                3,
            ),
            1,
        )
    ]
    assert (
        search_top_k(vectors_df, vectors_df.filter("id = 1"), 3)
        .filter("query_id < 3")
        .count()
        == 2
    )


def test_best_matches_agree_with_dense_matrix_product(spark, sample_dir):
    rows = sorted(queries.read_table(spark, sample_dir, "embeddings").collect())
    ids = np.array([row[0] for row in rows])
    vectors = np.floor(256 * np.array([row[1] for row in rows])).astype(int)
    expected = []
    for query_id, scores in zip(ids[ids % 50 == 0], vectors[ids % 50 == 0] @ vectors.T):
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:5]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    assert (
        sorted(map(tuple, queries.best_matches(spark, sample_dir).collect()))
        == expected
    )


def test_oversized_weight_raises_only_when_it_affects_a_returned_score(spark):
    rows = [
        (1, [1.0, 1.0]),
        (2, [2.0, 0.0]),
        (3, [-1e30, 9.0]),
        (4, [0.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    vectors_df = vectors_df.withColumn("terms", quantize_vector(F.col("vector"), 1))
    assert sorted(
        search_top_k(vectors_df.filter("id IN (1, 4)"), vectors_df, 1).collect()
    ) == [(1, 1, 2, 2), (4, 1, 3, 9)]
    with pytest.raises(Exception, match="too large"):
        search_top_k(vectors_df.filter("id = 5"), vectors_df, 1)
