"""Find connected components of similar rows without materializing all pairs in a group.

Each group is partitioned into blocks of bounded size. A task receives one tile (one or two blocks), compares its
rows in memory and returns a spanning forest of the matches, so a tile's output is never larger than its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import get_column_array
from tickloom.llm.frames import broadcast_or_skew_join
from tickloom.operators.graphs import connected_components
from tickloom.scratch import materialize

EDGES = "low bigint, high bigint"

# A group counts as fragmented if more than this many blocks' worth of rows lie outside its largest component.
_LOOSE_BLOCKS = 3

# Takes a tile's payloads and returns the row indices of the similar pairs.
PairFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in the component of each of `size` items, given the edges (`left`, `right`)."""
    parent = np.arange(size)
    while len(left):
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := parent[parent], parent):
            parent = compressed
    return parent


def label_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each row with the smallest node in its component, given edges as pairs of row indices."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    return unique_nodes[union_find(len(unique_nodes), inverse[left], inverse[right])][
        inverse
    ]


def _build_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    labels = label_components(nodes, left, right)
    return pa.table({"low": labels[labels != nodes], "high": nodes[labels != nodes]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, inverse = np.unique(
            np.concatenate([batch["low"], batch["high"]]), return_inverse=True
        )
        yield from _build_star_edges(nodes, *np.split(inverse, 2)).to_batches()


def components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the edges (low, high), omitting the smallest node of each component.

    Union-find first contracts the edges of each batch, so the star algorithm needs few iterations. Contraction runs
    in its own stage because two Python operators in one stage would double an executor's Python workers.
    """
    contracted = (
        edges.select("low", "high").distinct().mapInArrow(_contract_edges, EDGES)
    )
    return materialize(connected_components(materialize(contracted)))


def assign_block(node: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(node), num_blocks)


def replicate_to_tiles(df: DataFrame, num_partners: Column) -> DataFrame:
    """Replicate each row to the tiles (`first`, `second`) pairing its `block` with blocks 0 to `num_partners` - 1."""
    paired = df.select(
        "*", F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner")
    )
    return paired.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )


def _link_tiles(
    tiles: DataFrame, payloads: DataFrame, find_pairs: PairFinder
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return _build_star_edges(
            tile["node"].to_numpy(), *find_pairs(get_column_array(tile, "payload"))
        )

    with_payloads = (
        tiles if "payload" in tiles.columns else tiles.join(payloads, "node")
    )
    with_payloads = with_payloads.select("group", "first", "second", "node", "payload")
    return with_payloads.groupBy("group", "first", "second").applyInArrow(
        link_tile, EDGES
    )


def _build_anchored_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the group's anchor to each to connect near-duplicates across blocks."""
    anchor_blocks = F.when(
        F.col("node") == F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    assigned = members.withColumn(
        "first",
        F.explode(
            anchor_blocks.otherwise(F.array(assign_block("node", F.col("blocks"))))
        ),
    )
    return assigned.withColumn("second", F.col("first"))


def _find_unresolved_members(
    members: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Return the members of multi-block groups that still span more than one component.

    Each row has its component as `label`, the group's largest component as `main`, and the fraction of the group's
    members in that component as `share`.
    """
    labelled = members.filter(F.col("blocks") > 1).join(node_components, "node", "left")
    labelled = labelled.select(
        "group", "node", "blocks", F.coalesce("component", "node").alias("label")
    )
    component_sizes = labelled.groupBy("group", "label").count()
    group_stats = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    return materialize(
        broadcast_or_skew_join(
            labelled,
            materialize(group_stats.filter(F.col("share") < 1)),
            ["group"],
            "inner",
        )
    )


def _build_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in each group, except pairs within its largest component."""
    in_main = F.col("label") == F.col("main")
    main_blocks, other_blocks = (
        F.ceil(F.col("blocks") * share)
        for share in (F.col("share"), 1 - F.col("share"))
    )
    block = F.when(in_main, other_blocks + assign_block("node", main_blocks)).otherwise(
        assign_block("node", other_blocks)
    )
    num_partners = F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks)
    return replicate_to_tiles(unresolved.withColumn("block", block), num_partners)


def cluster_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    find_pairs: PairFinder,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
    filled: DataFrame | None = None,
) -> DataFrame:
    """Return the exact `components` of the similar pairs among nodes in the same group.

    `members` has (group, node), the group's number of `blocks`, and one of its nodes as `anchor`;
    `payloads` has (node, payload). Both are read more than once. The first pass links rows within blocks. The second
    compares the unresolved rows across blocks, so the cost for a group of near-duplicates is linear in its size.
    If the join of the two inputs is already materialized, pass it as `filled` to avoid a shuffle of the payloads.

    A group that remains fragmented has quadratic cost. If `regroup` is given, it receives the members of such
    groups instead and must split them into smaller groups that still contain all their similar pairs.
    """
    node_components = components(
        _link_tiles(
            _build_anchored_tiles(members if filled is None else filled),
            payloads,
            find_pairs,
        )
    )
    if (
        members.filter(F.col("blocks") > 1).isEmpty()
        or (unresolved := _find_unresolved_members(members, node_components)).isEmpty()
    ):
        return node_components
    is_fragmented = F.col("blocks") * (1 - F.col("share")) > _LOOSE_BLOCKS
    if regroup and not unresolved.filter(is_fragmented).isEmpty():
        node_components = node_components.union(
            cluster_within_groups(
                regroup(unresolved.filter(is_fragmented)), payloads, find_pairs
            )
        )
        unresolved = unresolved.filter(~is_fragmented)
    tiles = materialize(
        _build_remaining_tiles(unresolved).select("group", "first", "second", "node")
    )
    known_edges = node_components.select(
        F.col("component").alias("low"), F.col("node").alias("high")
    )
    return components(known_edges.unionByName(_link_tiles(tiles, payloads, find_pairs)))
