"""Near-duplicate text detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

SuperMinHash is described in Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation" (2017). Texts are scanned twice, but only those with a candidate match are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack_bytes,
    concat_ranges,
    chunk_by_size,
    splitmix64,
    split_batches,
    split_words,
    unpack_bytes,
)
from tickloom.llm.frames import (
    broadcast_if_small,
    skew_join,
    broadcast_or_skew_join,
    materialize_in_small_batches,
    sanitize_text,
    with_lookup,
)
from tickloom.llm.linking import components, cluster_within_groups
from tickloom.operators.grouping import find_hot_keys, is_hot_key
from tickloom.scratch import materialize

# Signature length. Each slot stores one byte of its minimum hash.
SLOTS = 256

_PERMUTATIONS = 1024
_SIGNED_AT_ONCE = 1 << 16
_MATRIX_CELLS = 1 << 22
_GOLDEN = 0x9E3779B97F4A7C15
# A bucket is hot if it exceeds this many members in a sample of this fraction of the sets. Results are unaffected.
_HOT_MEMBERS, _PROBED_SHARE = 20, 0.01
# The prefix filter ranks shingles found in at most this many sets of a cluster and collapses the rest into one.
_RARE_HOLDERS = 16
# The prefix filter lowers its threshold by this tolerance so that rounding errors cannot drop a pair.
_ROUNDING = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. The LSH bands and the signature filter are each sized so that the false negative rate for a pair at
    the threshold is below `miss_rate`. `block_rows` and `block_shingles` limit how much a task compares at once and
    do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_rows: int = 512
    block_shingles: int = 500_000

    @property
    def band_slots(self) -> int:
        """The largest, and therefore most selective, band width that satisfies `miss_rate`."""
        widths = range(1, SLOTS + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (SLOTS // w) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def least_agreement(self) -> int:
        """The required number of matching slots. A pair at the threshold has fewer with probability <= `miss_rate`."""
        cdf, p = 0.0, self.threshold
        for matches in range(SLOTS):
            cdf += math.comb(SLOTS, matches) * p**matches * (1 - p) ** (SLOTS - matches)
            if cdf > self.miss_rate:
                return matches
        return SLOTS


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under `width` words is a single shingle."""
    words = split_words(texts)
    vocab = words.vocabulary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.codes
    ]
    # Zero-pad each text so that shingles do not span into the next one.
    padded = np.insert(hashes, np.repeat(np.cumsum(words.counts), width - 1), 0)
    shingles = np.zeros(max(0, len(padded) - width + 1), np.uint64)
    for shift in range(width):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])
    starts = sizes_to_offsets(words.counts + width - 1)[:-1]
    sizes = np.minimum(words.counts, np.maximum(1, words.counts - width + 1))
    sorted_shingles = (
        np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in sorted_shingles
    ]


def build_permutation_bank() -> np.ndarray:
    """Build fixed pseudorandom permutations of the slots. Row j holds the slot each permutation visits at step j."""
    keys = splitmix64(np.arange(1, _PERMUTATIONS * SLOTS + 1, dtype=np.uint64)).reshape(
        SLOTS, _PERMUTATIONS
    )
    return np.argsort(keys, axis=0).astype(np.uint8)


def compute_signatures(sets: list[np.ndarray], bank: np.ndarray) -> np.ndarray:
    """Compute the SuperMinHash signature of each set as a row of bytes.

    Each element visits the slots in its own permutation and hashes to j + r for its j-th slot, with r uniform in
    [0, 1). A slot filled at step j cannot get a lower value later, so a set exits early once all its slots are
    filled. Each permutation is a rotation of one from `bank`, which avoids keeping shuffle state per element.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements, set_ids = np.concatenate(sets), parent_indices(sizes)
    perm_ids = (elements >> np.uint64(8)).astype(np.uint16) % _PERMUTATIONS
    rotation = elements.astype(np.uint8)
    min_hashes = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max)
    is_empty = np.ones((len(sets), SLOTS), bool)
    offsets, active = set_ids * SLOTS, sizes > 0
    for step in range(SLOTS):
        cells = offsets + (bank[step].take(perm_ids) + rotation)
        candidates = np.flatnonzero(is_empty.ravel().take(cells))
        cells = cells[candidates]
        np.minimum.at(
            min_hashes,
            cells,
            splitmix64(elements[candidates] + np.uint64((step + 1) * _GOLDEN % 2**64)),
        )
        is_empty.ravel()[cells] = False
        unfinished = active & is_empty.any(axis=1)
        if not unfinished.any():
            break
        if sizes[unfinished].sum() < 0.8 * len(elements):
            active = unfinished
            mask = unfinished[offsets // SLOTS]
            elements, perm_ids, rotation, offsets = (
                elements[mask],
                perm_ids[mask],
                rotation[mask],
                offsets[mask],
            )
    return min_hashes.astype(np.uint8).reshape(len(sets), SLOTS)


def _compute_doc_signatures(docs: DataFrame, width: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bank = build_permutation_bank()
        for batch in split_batches(batches, "text"):
            sets = compute_shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            chunks = chunk_by_size(sizes + 32, _SIGNED_AT_ONCE)
            signatures = np.concatenate(
                [compute_signatures(sets[start:stop], bank) for start, stop in chunks]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                        pa.binary(),
                    ),
                    "signature": pack_bytes(
                        signatures.ravel(), np.arange(len(sets) + 1) * SLOTS
                    ),
                }
            )

    return docs.mapInArrow(
        hash_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _find_candidate_pairs(
    payloads: pa.Array, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    signatures = unpack_bytes(payloads)[0].reshape(-1, SLOTS)
    is_candidate = np.zeros((len(signatures), len(signatures)), bool)
    for row in range(0, len(signatures), 16):
        matches = signatures[row : row + 16, None] == signatures[None, row:]
        is_candidate[row : row + 16, row:] = (
            np.bitwise_count(matches.view(np.uint64)).sum(axis=2) >= min_matches
        )
    return np.nonzero(is_candidate)


def _find_verified_pairs(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the Jaccard threshold, using the incidence matrix multiplied by its transpose."""
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    _, starts, doc_freqs = np.unique(
        elements[order], return_index=True, return_counts=True
    )
    set_ids = parent_indices(sizes)[order]
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    block_width = max(1, _MATRIX_CELLS // len(sets))
    for offset in range(0, len(starts), block_width):
        counts = doc_freqs[offset : offset + block_width]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[offset : offset + block_width], counts)],
            parent_indices(counts),
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    union = sizes[:, None] + sizes[None, :] - overlap
    return np.nonzero(
        np.triu(
            (overlap * threshold.denominator >= union * threshold.numerator)
            & (overlap > 0),
            1,
        )
    )


def _explode_bands(sets: DataFrame, width: int) -> DataFrame:
    """Return one row per set and band, with the LSH bucket key `group` and the set's `node`."""
    bands = sets.select(
        "node",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(SLOTS // width - 1))).alias("band"),
    )
    slots = F.substring("signature", F.col("band") * width + 1, width)
    return bands.select(F.xxhash64("band", slots).alias("group"), "node")


def _find_band_collisions(sets: DataFrame, width: int) -> DataFrame:
    """Return the `_explode_bands` rows whose bucket has more than one member.

    Most buckets are singletons, so map-side aggregation would only widen the shuffled rows. Rows in hot buckets are
    already known to collide and skip the shuffle.
    """
    entries = _explode_bands(sets, width)
    hot_keys = find_hot_keys(
        _explode_bands(sets.sample(_PROBED_SHARE, seed=0), width),
        ["group"],
        _HOT_MEMBERS,
    )
    is_hot = is_hot_key(["group"], hot_keys) if hot_keys else F.lit(False)
    with_sizes = entries.filter(~is_hot).withColumn(
        "size", F.count("*").over(Window.partitionBy("group"))
    )
    return (
        with_sizes.filter(F.col("size") > 1).drop("size").union(entries.filter(is_hot))
    )


def _find_candidate_clusters(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of sets that share an LSH bucket and pass the signature filter."""
    min_matches = similarity.least_agreement
    entries = materialize(_find_band_collisions(sets, similarity.band_slots))
    buckets = entries.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("anchor"),
        F.bit_xor(F.xxhash64("node")).alias("roll"),
    )
    # Similar texts collide in many bands, so deduplicate buckets that have the same members.
    deduped = (
        buckets.filter(F.col("size") > 1)
        .groupBy("size", "anchor", "roll")
        .agg(F.min("group").alias("group"))
    )
    groups = deduped.select(
        "group", "anchor", F.ceil(F.col("size") / similarity.block_rows).alias("blocks")
    )
    members = materialize(
        broadcast_or_skew_join(entries, materialize(groups), ["group"], "inner")
    )
    payloads = sets.select("node", F.col("signature").alias("payload"))
    return cluster_within_groups(
        members,
        payloads,
        lambda signatures: _find_candidate_pairs(signatures, min_matches),
    )


def _build_shingle_index(texts: DataFrame, width: int) -> DataFrame:
    """Build an inverted index from (cluster, node, payload): one row per set and shingle, keyed by shingle and cluster.

    A shingle that is already common within a batch is pre-aggregated into one row with a null node and its document
    frequency in `holders`. Each set also gets one row keyed by its cluster alone, representing all its common shingles.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            sets = compute_shingle_sets(batch["payload"], width)
            cluster_keys = splitmix64(batch["cluster"].to_numpy().view(np.uint64))
            sizes = np.array([len(shingles) for shingles in sets])
            keys = np.concatenate(sets) ^ cluster_keys[parent_indices(sizes)]
            unique_keys, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            is_rare = counts[inverse] <= _RARE_HOLDERS
            is_common = counts > _RARE_HOLDERS
            rows = np.concatenate(
                [
                    parent_indices(sizes)[is_rare],
                    np.arange(len(sets)),
                    np.full(is_common.sum(), -1),
                ]
            )
            freqs = (
                np.ones(is_rare.sum(), int),
                np.full(len(sets), _RARE_HOLDERS + 1),
                counts[is_common],
            )
            digests = np.array(
                [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
            ).view(np.int64)
            metadata = pa.record_batch(
                {"node": batch["node"], "name": digests, "size": sizes}
            )
            entries = metadata.take(pa.array(rows, mask=rows < 0)).append_column(
                "holders", pa.array(np.hstack(freqs))
            )
            keys = np.concatenate([keys[is_rare], cluster_keys, unique_keys[is_common]])
            yield entries.append_column("key", pa.array(keys.view(np.int64)))

    return texts.mapInArrow(
        index_batches,
        "node bigint, name bigint, size bigint, holders bigint, key bigint",
    )


def _find_prefix_filter_edges(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all texts in a cluster that could meet the threshold, using an exact prefix filter.

    Each set's shingles are sorted rarest first. The overlap of two sets is bounded by the shingles remaining in each
    at their first shared one (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    Texts that share only boilerplate have no match within their prefixes, so they get no edges.
    """
    entries = materialize_in_small_batches(
        _build_shingle_index(texts, similarity.shingle_words)
    )
    shingle_rows = entries.filter(F.col("node").isNull() | (F.col("holders") == 1))
    with_freqs = shingle_rows.withColumn(
        "holders", F.sum("holders").over(Window.partitionBy("key"))
    )
    postings = with_freqs.filter(F.col("holders") <= _RARE_HOLDERS).union(
        entries.filter(F.col("holders") > 1).dropna()
    )
    size = F.col("size")
    threshold = similarity.threshold - _ROUNDING
    remaining = (
        size
        + 1
        - F.row_number().over(
            Window.partitionBy("node", "name").orderBy("holders", "key")
        )
    )
    # `reach` is the size of the largest set that could still match.
    with_reach = postings.withColumn(
        "reach", remaining * (1 + threshold) / threshold - size
    )
    prefixes = materialize(
        with_reach.filter((F.col("holders") > 1) & (F.col("reach") >= threshold * size))
    )
    # The smaller set of a matching pair always has a `reach` of at least its own size.
    smaller_sets = prefixes.filter(F.col("reach") >= size).groupBy("key")
    bounds = smaller_sets.agg(
        F.min("node").alias("anchor"),
        F.min(size).alias("least"),
        F.max("reach").alias("most"),
    )
    pairs = broadcast_or_skew_join(
        prefixes, materialize(bounds), ["key"], "inner"
    ).filter(F.col("node") != F.col("anchor"))
    candidates = pairs.filter(
        (size <= F.col("most")) & (F.col("reach") >= F.col("least"))
    )
    return candidates.select(
        F.least("node", "anchor").alias("low"),
        F.greatest("node", "anchor").alias("high"),
    )


def _get_cluster_members(
    clusters: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes of each cluster in the schema that `cluster_within_groups` expects."""
    members = clusters.select(
        F.col("component").alias("group"),
        F.explode(F.array("node", "component")).alias("node"),
    )
    nodes = materialize(
        members.distinct().join(sets.select("node", "n_shingles"), "node")
    )
    blocks = F.greatest(
        F.count("*") / similarity.block_rows,
        F.sum("n_shingles") / similarity.block_shingles,
    )
    with_blocks = broadcast_or_skew_join(
        nodes,
        materialize(nodes.groupBy("group").agg(F.ceil(blocks).alias("blocks"))),
        ["group"],
    )
    return materialize(
        with_blocks.select("group", "node", "blocks", F.col("group").alias("anchor"))
    )


def _verify_clusters(
    docs: DataFrame, sets: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split candidate clusters into connected components verified by exact Jaccard similarity."""
    members = _get_cluster_members(clusters, sets, similarity)
    member_docs = materialize(
        docs.toDF("node", "payload").join(broadcast_if_small(members), "node")
    )
    # The join only fans out on duplicate ids. Deduplicate so that the copies do not inflate a tile.
    if member_docs.count() > members.count():
        member_docs = materialize(member_docs.distinct())
    texts = member_docs.select("node", "payload")

    def regroup(unresolved: DataFrame) -> DataFrame:
        nodes = materialize(
            unresolved.select("node", F.col("group").alias("cluster")).distinct()
        )
        edges = _find_prefix_filter_edges(
            broadcast_or_skew_join(texts, nodes, ["node"], "inner"), similarity
        )
        return _get_cluster_members(components(edges), sets, similarity)

    return cluster_within_groups(
        members,
        texts,
        lambda tile: _find_verified_pairs(tile, similarity),
        regroup,
        member_docs,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning doc_id, n_shingles, component_id and kept.

    `component_id` is the lowest id in the row's connected component, and `kept` is true for rows with that id.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. Identical shingle sets are collapsed
    into one node up front. Every other edge is verified against the full sets.
    A null or blank text has no shingles and no edges. A row with a null id has no edges and is kept.
    Rows with the same id form one node, but each gets an output row. Other columns are ignored, and empty input
    returns no rows.
    """
    docs = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    signatures = materialize_in_small_batches(
        _compute_doc_signatures(docs, similarity.shingle_words)
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_digest = signatures.filter(is_eligible).groupBy(
        "digest", "n_shingles", "signature"
    )
    sets = materialize(by_digest.agg(F.min("doc_id").alias("node")))
    clusters = _verify_clusters(
        docs, sets, _find_candidate_clusters(sets, similarity), similarity
    )

    labels = sets.join(clusters, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("label")
    )
    component = F.when(is_eligible, F.col("label")).otherwise(F.col("doc_id"))
    return skew_join(signatures, labels, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    For duplicate ids, keep the row whose text sorts first, breaking ties by the whole row cast to a string.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, id_column, text_column
    ).dropna(subset=["doc_id"])
    id_stats = groups.groupBy(F.col("doc_id").alias("key")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = materialize(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1)).select("key", "kept")
    )
    # Longer than every existing column name, so it cannot collide with one.
    flag_column = "_" + max(docs.columns, key=len).lower()
    key = F.col(id_column).cast("bigint")
    with_flag = with_lookup(
        docs, key, flagged_ids, lambda match: {flag_column: match["kept"]}
    )
    unique_rows = with_flag.filter(with_flag[-1].isNull())
    if flagged_ids.filter("kept").isEmpty():
        return unique_rows.drop(flag_column)
    duplicates = (
        with_flag.filter(with_flag[-1])
        .select(key, sanitize_text(text_column), F.struct("*"))
        .toDF("key", "text", "row")
    )
    deduped = duplicates.groupBy("key").agg(
        F.min_by("row", F.struct("text", F.col("row").cast("string"))).alias("row")
    )
    return unique_rows.union(deduped.select("row.*")).drop(flag_column)
