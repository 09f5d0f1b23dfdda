"""Merkle manifests: a single root digest for a whole dataset, plus an inclusion proof for each row.

The rows of each group (e.g. a source) are the leaves of one tree, and the groups' subroots are the leaves of a
top-level tree. Each level is a table. A self-join on computed sibling positions gives each node its proof step, and
the first node in each run of siblings then emits the parent. Only digests are shuffled, always partitioned by these
small runs, so a dominant group causes no skew. All processing stays in the JVM.

    <folder>/rows/level=<n>/     nodes of the per-group trees, with row ids at level 0
    <folder>/groups/level=<n>/   nodes of the top-level tree
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    skew_join,
    broadcast_or_skew_join,
    materialize_in_small_batches,
)
from tickloom.operators.ordered import with_rank
from tickloom.scratch import materialize, new_scratch_path, materialize_to_parquet
from tickloom.session import temporary_settings
from tickloom.sources import files

# `position` is a node's index among the `width` nodes of its tree at that level. `before` and `after` are the
# concatenated digests of its left and right siblings.
_LEVEL_SCHEMA = "tree string, position bigint, width bigint, digest binary, before binary, after binary"
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: binary, after: binary>>)"
# Siblings share a `run` key, so all joins for a level can reuse a single shuffle on that key.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _to_hex(digests: str | Column) -> Column:
    return F.lower(F.hex(digests))


def _encode_nullable_key(column: str) -> Column:
    """Encode a column as a non-null key that sorts like its string value, with nulls first."""
    return F.coalesce(F.concat(F.lit("+"), F.col(column).cast("string")), F.lit(""))


def _decode_group_key(key_column: str) -> Column:
    """Recover the group from its tree key, inverting `_encode_nullable_key`."""
    return F.when(F.col(key_column) != "", F.substr(key_column, F.lit(2))).alias(
        "group"
    )


def _parent_position(position: Column, arity: int) -> Column:
    return F.call_function("div", position, F.lit(arity))


def compute_leaves(
    df: DataFrame,
    fields: Sequence[str],
    id_column: str,
    group_column: str | None = None,
) -> DataFrame:
    """Return (id, group, leaf) for each row. The leaf is the SHA-256 of `fields`; all other columns are ignored.

    Each field is serialized as its UTF-8 byte length, a colon and its text, or as a dash if it is null. This
    distinguishes null from the empty string and ensures that moving text between adjacent fields changes the leaf.
    """
    texts = [F.col(name).cast("string") for name in fields]
    serialized = [
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in texts
    ]
    return df.select(
        F.col(id_column).alias("id"),
        (F.col(group_column) if group_column else F.lit(None))
        .cast("string")
        .alias("group"),
        F.sha2(F.concat(*serialized), 256).alias("leaf"),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Comparing it with a trusted root is enough to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    position = F.col("position")
    child_index = position % arity
    joined = partitioned = nodes.withColumn(
        "run", _parent_position(position, arity)
    ).repartition("tree", "run")
    before, after = [], []
    for shift in range(1, arity):
        sibling_position = (
            position.bitwiseXOR(1)
            if arity == 2
            else position - child_index + (child_index + shift) % arity
        )
        siblings = partitioned.select(
            "tree",
            "run",
            position.alias("wanted"),
            F.col("digest").alias(f"sibling_{shift}"),
        )
        joined = joined.withColumn("wanted", sibling_position).join(
            siblings.hint("merge"), ["tree", "run", "wanted"], "left"
        )
        sibling_digest = F.coalesce(f"sibling_{shift}", F.lit(b""))
        wraps_around = child_index + shift >= arity
        before.append(F.when(wraps_around, sibling_digest).otherwise(b""))
        after.append(F.when(~wraps_around, sibling_digest).otherwise(b""))
    return joined.select(
        *nodes.columns,
        F.concat(*before).alias("before"),
        F.concat(*after).alias("after"),
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    first_children = level.filter(
        (F.col("position") % arity == 0) & (F.col("width") > 1)
    )
    return first_children.select(
        "tree",
        _parent_position(F.col("position"), arity).alias("position"),
        _parent_position(F.col("width") + arity - 1, arity).alias("width"),
        F.unhex(F.sha2(_to_hex(F.concat("before", "digest", "after")), 256)).alias(
            "digest"
        ),
    )


def _build_levels(leaves: DataFrame, arity: int, folder: str) -> list[DataFrame]:
    """Build and write each level, from the leaves (tree, id, digest, ...) up to the root of every tree."""
    ranked = with_rank(leaves, ["tree"], ["id", "digest"])
    nodes = ranked.select(
        *leaves.columns,
        (F.col("rank") - 1).alias("position"),
        F.col("group_size").alias("width"),
    )
    with temporary_settings(leaves.sparkSession, _CO_PARTITION_CONF):
        levels = [
            materialize_to_parquet(_with_siblings(nodes, arity), f"{folder}/level=0")
        ]
        (max_width,) = levels[0].agg(F.max("width")).first()
        while arity ** (len(levels) - 1) < (max_width or 0):
            nodes = _with_siblings(_build_parent_level(levels[-1], arity), arity)
            levels.append(
                materialize_to_parquet(nodes, f"{folder}/level={len(levels)}")
            )
    return levels


def _propagate_proofs(
    levels: list[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Return the leaf level with a `proof` for each node: its own step followed by its parent's proof.

    `roots` has the initial `proof` for the root of each (tree, height), plus any columns to propagate to the leaves.
    """
    inherited_columns = [
        name for name in roots.columns if name not in ("tree", "height")
    ]
    proof_step = F.when(
        F.col("width") > 1, F.array(F.struct("before", "after"))
    ).otherwise(F.expr(_EMPTY_PROOF_SQL))
    with_proofs = None
    for height, level in reversed(list(enumerate(levels))):
        parents = roots.filter(F.col("height") == height).select(
            "tree", F.lit(0).cast("bigint").alias("run"), *inherited_columns
        )
        if with_proofs is not None:
            parents = parents.union(
                with_proofs.select("tree", "position", *inherited_columns)
            )
        joined = level.withColumn(
            "run", _parent_position(F.col("position"), arity)
        ).join(parents.hint("merge"), ["tree", "run"])
        with_proofs = joined.withColumn("proof", F.concat(proof_step, "proof"))
    return with_proofs


class Manifest:
    """A manifest written to `folder` by `build_manifest`. Digests are lowercase hex strings.

    A proof is an array with one step per level, from the leaf through the subroot to the root. Each step holds the
    digests of the siblings `before` and `after` the node, concatenated from left to right.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def read_levels(subfolder: str) -> list[DataFrame]:
            heights = range(
                1, len(files.matching(spark, f"{folder}/{subfolder}/level=*/_SUCCESS"))
            )
            upper_levels = [
                spark.read.schema(_LEVEL_SCHEMA).parquet(
                    f"{folder}/{subfolder}/level={height}"
                )
                for height in heights
            ]
            return [spark.read.parquet(f"{folder}/{subfolder}/level=0"), *upper_levels]

        marker_files = files.matching(spark, f"{folder}/arity=*")
        if not marker_files:
            raise FileNotFoundError(f"There is no finished manifest in {folder}")
        self.folder = folder
        self.arity = int(marker_files[0].rpartition("=")[2])
        self._rows = read_levels("rows")
        self._groups = read_levels("groups")

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it has no rows."""
        return self._groups[-1].agg(F.min(_to_hex("digest"))).first()[0]

    def subroots(self) -> DataFrame:
        """Return (group, rows, subroot). Compare these to find the groups in which two datasets differ."""
        return self._groups[0].select(
            _decode_group_key("id"), "rows", _to_hex("digest").alias("subroot")
        )

    def _proofs(self, leaves: DataFrame, *extra_columns: Column) -> DataFrame:
        height = F.lit(len(self._groups) - 1).alias("height")
        root_node = self._groups[-1].select(
            "tree", height, F.expr(_EMPTY_PROOF_SQL).alias("proof")
        )
        group_proofs = _propagate_proofs(self._groups, root_node, self.arity)
        subroots = group_proofs.select(
            F.col("id").alias("tree"),
            "height",
            "proof",
            F.col("digest").alias("subroot"),
        )
        hex_proof = F.transform(
            "proof",
            lambda step: F.struct(
                *[_to_hex(step[s]).alias(s) for s in ("before", "after")]
            ),
        )
        return _propagate_proofs(
            [leaves, *self._rows[1:]], materialize(subroots), self.arity
        ).select(
            "id",
            _to_hex("digest").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            F.lit(self.root()).cast("string").alias("root"),
            hex_proof.alias("proof"),
            *extra_columns,
        )

    def proofs(self) -> DataFrame:
        """Return (id, leaf, subroot, root, proof) for every row of the dataset."""
        return self._proofs(self._rows[0])

    def verify(
        self, copy_leaves: DataFrame, published_root: str | None = None
    ) -> DataFrame:
        """Verify a copy of the dataset, given its `compute_leaves` output. Returns `proofs` plus three columns.

        `found` is the copy's leaf with the same id (null-safe). If there are several, it is the one matching the
        manifest, or else the smallest. `folded_root` is the root recomputed from that leaf and the proof, and
        `verified` is whether it equals the expected root. For a row missing from the copy, `found` and
        `folded_root` are null and `verified` is false.

        Anyone who can tamper with the data may also have rebuilt the manifest stored with it. If `published_root`
        is given, rows are verified against it instead, so proofs from a different tree never pass.
        """
        keyed = copy_leaves.select(
            _encode_nullable_key("id").alias("key"), F.unhex("leaf").alias("digest")
        )
        candidates = materialize_in_small_batches(keyed.distinct())
        min_digests = candidates.groupBy("key").agg(F.min("digest").alias("least"))
        leaves = self._rows[0].withColumn("key", _encode_nullable_key("id"))
        leaves = materialize(
            skew_join(
                leaves,
                candidates.withColumn("same", F.col("digest")),
                ["key", "digest"],
            )
        )
        with_proofs = self._proofs(
            skew_join(leaves, min_digests, ["key"]),
            _to_hex(F.coalesce("same", "least")).alias("found"),
        )
        with_roots = with_proofs.withColumn(
            "folded_root", fold(F.col("found"), F.col("proof"))
        )
        expected_root = (
            F.col("root") if published_root is None else F.lit(published_root.lower())
        )
        return with_roots.withColumn(
            "verified", F.col("folded_root").eqNullSafe(expected_root)
        )

    def unlisted(self, copy_leaves: DataFrame) -> DataFrame:
        """Return the copy's distinct (id, leaf) pairs that are not in the manifest, i.e. added or modified rows."""
        return (
            copy_leaves.select("id", "leaf")
            .distinct()
            .subtract(self._rows[0].select("id", _to_hex("digest")).distinct())
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff two releases as (group, id, added, removed), without reading the underlying data of either.

        Both counts are leaf counts: a modified row gives (1, 1), and an extra duplicate of a row gives (1, 0).
        A row that changed groups is removed from one and added to the other. Comparisons are null-safe.
        Groups with equal subroots are skipped without comparing their leaves.
        """
        subroots = (
            self._groups[0]
            .select("id", "digest")
            .union(previous._groups[0].select("id", "digest"))
        )
        unmatched = subroots.groupBy("id", "digest").count().filter(F.col("count") == 1)
        changed_trees = materialize(
            unmatched.select(F.col("id").alias("tree")).distinct()
        )
        new_leaves, old_leaves = (
            manifest._rows[0].select("tree", "id", "digest")
            for manifest in (self, previous)
        )
        deltas = new_leaves.withColumn("sign", F.lit(1)).union(
            old_leaves.withColumn("sign", F.lit(-1))
        )
        by_leaf = broadcast_or_skew_join(
            deltas, changed_trees, ["tree"], "inner"
        ).groupBy("tree", "id", "digest")
        net_change = F.col("gain")
        by_row = (
            by_leaf.agg(F.sum("sign").alias("gain"))
            .filter(net_change != 0)
            .groupBy(_decode_group_key("tree"), "id")
        )
        added, removed = (
            F.sum(F.greatest(delta, F.lit(0))) for delta in (net_change, -net_change)
        )
        return by_row.agg(added.alias("added"), removed.alias("removed"))


def build_manifest(
    leaves: DataFrame, arity: int = 2, folder: str | None = None
) -> Manifest:
    """Build a manifest from `compute_leaves` output in a new `folder`, by default under the shared scratch folder.

    Each group's leaves are sorted by id (nulls first), then by leaf. Duplicate rows remain separate leaves. At each
    level, every run of `arity` nodes is replaced by the SHA-256 of its concatenated hex digests; the last run may be
    shorter, even a single node. The final node is the subroot, so a single leaf is its own subroot. The root is
    built the same way from the subroots, sorted by the UTF-8 bytes of their groups (nulls first). Empty input
    produces an empty manifest.
    """
    if arity < 2:
        raise ValueError("A parent must have room for at least two children")
    spark = leaves.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")
    digests = leaves.select(
        _encode_nullable_key("group").alias("tree"),
        "id",
        F.unhex("leaf").alias("digest"),
    )
    levels = _build_levels(digests, arity, f"{folder}/rows")
    subroots_by_level = [
        level.filter(F.col("width") == 1).select(
            "tree", "digest", F.lit(height).alias("height")
        )
        for height, level in enumerate(levels)
    ]
    group_sizes = (
        levels[0]
        .filter(F.col("position") == 0)
        .select("tree", F.col("width").alias("rows"))
    )
    groups = (
        reduce(DataFrame.union, subroots_by_level)
        .join(group_sizes, "tree")
        .withColumnRenamed("tree", "id")
    )
    _build_levels(groups.withColumn("tree", F.lit("")), arity, f"{folder}/groups")
    files.touch(spark, f"{folder}/arity={arity}")
    return Manifest(spark, folder)
