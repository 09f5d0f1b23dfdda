import numpy as np
import pytest

from tests.llm.support import reference_components, with_conflicting_columns
from tickloom.llm.vector_dedup import (
    CrossPolytopeHash,
    _find_collision_bucket,
    hadamard_transform,
    find_near_duplicate_vectors,
    normalize_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_similar_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run(spark, vectors, **options):
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    return sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df, **options).collect())
    )


def test_hadamard_transform_matches_sylvester_matrix():
    sylvester = np.kron(
        np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]]
    )
    assert hadamard_transform(np.eye(8)) == pytest.approx(sylvester / np.sqrt(8))


def test_high_recall_at_the_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(1_000, 64)))
    actual = run(
        spark,
        np.vstack(
            [
                base,
                make_similar_vectors(base[:500], 0.9001, rng),
                make_similar_vectors(base[500:], 0.8999, rng),
            ]
        ),
    )
    assert sum(row[1] for row in actual[:500]) >= 0.97 * 500
    assert all(
        row[1:3] in ((1, row[0] - 1_000), (0, row[0])) for row in actual[1_000:1_500]
    )
    assert not any(row[1] for row in actual[500:1_000])


def test_lsh_tables_sized_for_a_billion_vectors_maintain_recall():
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeHash(64, bits=24, probes=4).with_recall(0.9, 0.95)
    base = normalize_rows(rng.normal(size=(1_000, 64)))
    similar = make_similar_vectors(base, 0.9, rng)
    collisions = [
        _find_collision_bucket(lsh.buckets(base, t), lsh.buckets(similar, t)) >= 0
        for t in range(lsh.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.92


def test_hot_bucket_counts_each_edge_once(spark):
    rng = np.random.default_rng(3)
    cluster = make_similar_vectors(
        np.repeat(normalize_rows(rng.normal(size=(1, 48))), 120, axis=0), 0.995, rng
    )
    vectors = np.vstack(
        [rng.normal(size=(60, 48)), cluster, cluster[:30], cluster[:5] * 1e200]
    )
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T - np.eye(len(vectors))
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(cosines >= 0.9).tolist()
    )
    assert run(spark, vectors, block_rows=40) == [
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate((cosines >= 0.9).sum(axis=1))
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3.0, 0.1]),
        (22, [1.0]),
        (None, [1.0, 0.0]),
    ]
    groups_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    singletons = [(i, 0, i, True) for i in range(12)]
    assert sorted(map(tuple, groups_df.collect())) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
