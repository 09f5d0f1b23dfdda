"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH and exact pair verification.

The hash follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015): a vector is rotated by
three rounds of sign flips and fast Hadamard transforms, then bucketed by the index and sign of its largest
coordinate. The first pass shuffles only ids and short sketches, the sign bits of additional rotations. Full vectors
are then shuffled only to the buckets where they have a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    get_column_array,
    lists_to_matrix,
    pack_bytes,
    unpack_bytes,
)
from tickloom.llm.frames import (
    broadcast_if_small,
    is_finite_vector,
    broadcast_or_skew_join,
)
from tickloom.llm.linking import (
    assign_block,
    components,
    replicate_to_tiles,
    label_components,
)
from tickloom.scratch import materialize

_TRIAL_PAIRS = 2_000
_MAX_TABLES = 256
_MIN_WIDTH = 16
_SKETCH_BITS = 128
# Maximum false-negative rate of the sketch filter for pairs exactly at the threshold.
_SKETCH_MISS_RATE = 0.002


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, 1 << level, count).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, count) / math.sqrt(width)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH for vectors of a fixed dimension, with `tables` hash tables of 2^`bits` buckets each."""

    dimension: int
    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    @property
    def width(self) -> int:
        return max(_MIN_WIDTH, 1 << (self.dimension - 1).bit_length())

    def _rotated(
        self, unit_vectors: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Transpose rows to columns, zero-pad them to `width` and apply the next random rotation from `rng`."""
        columns = np.zeros((self.width, len(unit_vectors)), np.float32)
        columns[: self.dimension] = unit_vectors.T
        for signs in rng.choice(np.float32([-1, 1]), (3, self.width, 1)):
            columns = hadamard_transform(columns * signs)
        return columns

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a bit-packed sketch per row. Each bit differs between two vectors with probability angle / pi."""
        rng = np.random.default_rng([self.seed, _MAX_TABLES])
        signs = np.vstack(
            [
                self._rotated(unit_vectors, rng) > 0
                for _ in range(0, _SKETCH_BITS, self.width)
            ]
        )
        return np.ascontiguousarray(np.packbits(signs[:_SKETCH_BITS].T, axis=1))

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each row's `probes` most likely buckets in one table, starting with its primary bucket."""
        width = self.width
        rng = np.random.default_rng([self.seed, table])
        keys = np.zeros((len(unit_vectors), 1), np.int64)
        costs = np.zeros((len(unit_vectors), 1), np.float32)
        for used_bits in range(0, self.bits, width.bit_length()):
            # The last polytope may span fewer axes, so that the number of buckets can be any power of two.
            bits = min(width.bit_length(), self.bits - used_bits)
            projections = self._rotated(unit_vectors, rng)[: 1 << (bits - 1)].T
            vertex_scores = np.hstack([projections, -projections])
            vertices = np.argsort(-vertex_scores, axis=1, kind="stable")[
                :, : self.probes
            ]
            top_scores = np.take_along_axis(vertex_scores, vertices, axis=1)
            keys = ((keys[:, :, None] << bits) + vertices[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            costs = (
                costs[:, :, None] + (top_scores[:, :1] - top_scores)[:, None, :] ** 2
            ).reshape(len(unit_vectors), -1)
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, top_indices, axis=1)
            costs = np.take_along_axis(costs, top_indices, axis=1)
        return keys

    def with_recall(self, threshold: float, recall: float) -> CrossPolytopeHash:
        """Return this hash with the fewest tables that achieve `recall` on random pairs at the cosine threshold."""
        if self.dimension == 1:
            return self
        left, noise = np.random.default_rng(self.seed).normal(
            size=(2, _TRIAL_PAIRS, self.dimension)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        for table in range(_MAX_TABLES):
            missed = (
                _find_collision_bucket(
                    self.buckets(left, table), self.buckets(right, table)
                )
                < 0
            )
            left, right = left[missed], right[missed]
            if len(left) <= (1 - recall) * _TRIAL_PAIRS:
                return replace(self, tables=table + 1)
        raise ValueError(
            f"{_MAX_TABLES} tables don't reach a recall of {recall} at a cosine of {threshold}"
        )


def _find_collision_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of probe lists, return the highest primary bucket that the other side also probes, or -1."""
    left_collision = np.where((right == left[:, :1]).any(axis=1), left[:, 0], -1)
    right_collision = np.where((left == right[:, :1]).any(axis=1), right[:, 0], -1)
    return np.maximum(left_collision, right_collision)


def _add_hash_columns(
    df: DataFrame, hashers: Mapping[int, CrossPolytopeHash]
) -> DataFrame:
    """Add an exact-match `digest`, a `sketch` and the `buckets` of all tables. All are null for a null vector."""
    hash_column_types = {
        "digest": pa.binary(),
        "sketch": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }

    def compute_hash_columns(
        vectors: np.ndarray, hasher: CrossPolytopeHash
    ) -> list[pa.Array]:
        unit_vectors = normalize_rows(vectors)
        keys = np.hstack(
            [hasher.buckets(unit_vectors, table) for table in range(hasher.tables)]
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32)
        # Adding zero normalizes -0.0 to 0.0, so equal vectors get the same digest.
        return [
            pa.array(
                [xxhash.xxh3_128_digest(vector) for vector in vectors + 0], pa.binary()
            ),
            pack_bytes(
                hasher.sketches(unit_vectors).ravel(), offsets * (_SKETCH_BITS // 8)
            ),
            pa.ListArray.from_arrays(offsets * keys.shape[1], keys.ravel()),
        ]

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
            for dimension in np.unique(dimensions):
                subset = batch.filter(dimensions == dimension)
                nulls = [
                    pa.nulls(len(subset), data_type)
                    for data_type in hash_column_types.values()
                ]
                hash_columns = (
                    compute_hash_columns(
                        lists_to_matrix(subset["vector"]), hashers[dimension]
                    )
                    if dimension
                    else nulls
                )
                yield pa.record_batch(
                    [*subset.columns, *hash_columns],
                    names=[*subset.column_names, *hash_column_types],
                )

    return df.mapInArrow(
        hash_partition,
        f"{df.schema.toDDL()}, digest binary, sketch binary, buckets array<bigint>",
    )


def _max_sketch_distance(threshold: float) -> int:
    """Return the Hamming distance that a pair at the threshold exceeds with probability at most `_SKETCH_MISS_RATE`."""
    flip_prob = math.acos(threshold) / math.pi
    cdf = 0.0
    for bits in range(_SKETCH_BITS):
        cdf += (
            math.comb(_SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (_SKETCH_BITS - bits)
        )
        if cdf >= 1 - _SKETCH_MISS_RATE:
            return bits
    return _SKETCH_BITS


def _filter_by_sketch_distance(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Keep rows whose sketch is within `max_distance` of another's, if this is the primary bucket of either row."""
    sketches = (
        unpack_bytes(get_column_array(bucket, "sketch"))[0]
        .view(np.uint64)
        .reshape(len(bucket), -1)
    )
    primary_rows = np.flatnonzero(bucket["is_resident"].to_numpy())
    is_close = (
        sum(np.bitwise_count(words[primary_rows, None] ^ words) for words in sketches.T)
        <= max_distance
    )
    is_close[np.arange(len(primary_rows)), primary_rows] = False
    is_candidate = is_close.any(axis=0)
    is_candidate[primary_rows] |= is_close.any(axis=1)
    return bucket.filter(is_candidate).drop_columns(["sketch", "is_resident"])


def _verify_tile_pairs(tile: pa.Table, threshold: float, probes: int) -> pa.Table:
    """Verify a tile's pairs and return each linked node's link count and the minimum node in its local component.

    A pair may collide in several buckets. Its links are counted only in the first table where it collides.
    """
    table, bucket, first_block, second_block = (
        tile[name][0].as_py() for name in ("table", "bucket", "first", "second")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    keys = lists_to_matrix(get_column_array(tile, "buckets")).reshape(
        len(tile), -1, probes
    )
    unit_vectors = normalize_rows(lists_to_matrix(get_column_array(tile, "vector")))
    primary_rows = np.flatnonzero(keys[:, table, 0] == bucket)
    primary_indices, right = np.nonzero(
        unit_vectors[primary_rows] @ unit_vectors.T >= threshold
    )
    left = primary_rows[primary_indices]
    is_canonical_pair = (keys[right, table, 0] != bucket) | (left < right)
    is_canonical_pair &= (first_block == second_block) | (blocks[left] != blocks[right])
    left = left[is_canonical_pair]
    right = right[is_canonical_pair]
    for i in range(table + 1):
        keep_mask = _find_collision_bucket(keys[left, i], keys[right, i]) == (
            bucket if i == table else -1
        )
        left, right = left[keep_mask], right[keep_mask]
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    columns = {
        "node": nodes,
        "links": link_counts.astype(np.int64),
        "least": label_components(nodes, left, right),
    }
    return pa.table(columns).filter(link_counts > 0)


def _find_edges(
    nodes: DataFrame, threshold: float, probes: int, block_rows: int
) -> DataFrame:
    bucket_keys = ["dimension", "table", "bucket"]
    max_distance = _max_sketch_distance(threshold)
    entries = nodes.select(
        "node", "dimension", "sketch", F.posexplode("buckets").alias("probe", "bucket")
    )
    probe = F.col("probe")
    entries = entries.withColumns(
        {"table": F.floor(probe / probes), "is_resident": probe % probes == 0}
    )
    block_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    entries = broadcast_or_skew_join(
        entries, materialize(block_counts.filter(F.col("blocks") > 1)), bucket_keys
    )
    small_buckets = entries.filter(F.col("blocks").isNull()).select(
        *bucket_keys, "node", "sketch", "is_resident"
    )
    sketch_matches = small_buckets.groupBy(*bucket_keys).applyInArrow(
        lambda bucket: _filter_by_sketch_distance(bucket, max_distance),
        small_buckets.select(*bucket_keys, "node").schema,
    )
    # Oversized buckets skip the sketch filter: they hold mostly near-duplicates, which it wouldn't prune.
    oversized_buckets = entries.dropna(subset=["blocks"]).select(
        *bucket_keys, "node", "blocks"
    )
    candidates = materialize(
        sketch_matches.withColumn("blocks", F.lit(1)).union(oversized_buckets)
    )

    candidate_vectors = nodes.select("node", "copies", "vector", "buckets").join(
        broadcast_if_small(candidates), "node"
    )
    tiles = replicate_to_tiles(
        candidate_vectors.withColumn("block", assign_block("node", F.col("blocks"))),
        F.col("blocks"),
    )
    return tiles.groupBy(*bucket_keys, "first", "second").applyInArrow(
        lambda tile: _verify_tile_pairs(tile, threshold, probes),
        "node bigint, links bigint, least bigint",
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    recall: float = 0.99,
    probes: int = 4,
    bucket_rows: int = 64,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id (minimum id in the connected component) and kept (true for that id).

    A link is a pair with a cosine similarity of at least `threshold`, verified in double precision, so there are
    no false positives. Hash tables are sized for about `bucket_rows` vectors per bucket, and enough tables are
    used to achieve `recall` for pairs at the threshold; recall is higher for more similar pairs. Exact duplicates
    are collapsed into one node. Buckets with more than `block_rows` vectors are compared exhaustively in tiles.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Rows with a null id are dropped, and duplicate ids keep the minimum vector.
    Other columns are ignored. Empty input returns no rows.
    """
    vector = F.col(vector_column)
    valid_vector = F.when(
        is_finite_vector(vector) & F.exists(vector, lambda x: x != 0), vector
    )
    df = vectors.select(
        F.col(id_column).cast("bigint").alias("vec_id"), valid_vector.alias("vector")
    )
    df = df.dropna(subset=["vec_id"])

    hashers = {}
    dimension_counts = (
        df.dropna()
        .groupBy(F.size("vector"))
        .agg(F.count_distinct(F.xxhash64("vector")))
    )
    for dimension, count in dimension_counts.collect():
        bits = max(
            math.ceil(math.log2(count / bucket_rows)), (8 * probes - 1).bit_length()
        )
        hashers[dimension] = CrossPolytopeHash(
            dimension, bits, probes, seed=seed
        ).with_recall(threshold, recall)
    df = _add_hash_columns(
        df.groupBy("vec_id").agg(F.min("vector").alias("vector")), hashers
    )
    df = materialize(df.withColumn("dimension", F.size("vector")))
    digest_groups = df.dropna(subset=["digest"]).groupBy("digest")
    duplicates = digest_groups.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    df = broadcast_or_skew_join(df, materialize(duplicates), ["digest"])
    df = df.withColumns(
        {"node": F.coalesce("node", "vec_id"), "copies": F.coalesce("copies", F.lit(1))}
    )
    nodes = df.filter(F.col("digest").isNotNull() & (F.col("node") == F.col("vec_id")))
    matches = materialize(_find_edges(nodes, threshold, probes, block_rows))

    edges = matches.filter(F.col("least") < F.col("node")).select(
        F.col("least").alias("low"), F.col("node").alias("high")
    )
    labels = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components(edges), "node", "left")
    )
    component = F.coalesce("component", "node")
    return broadcast_or_skew_join(
        df.select("vec_id", "node", "copies"), materialize(labels), ["node"]
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
