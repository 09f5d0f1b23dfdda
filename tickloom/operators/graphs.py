"""Graph algorithms that resolve transitive links between symbols in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.grouping import max_row_per_key
from tickloom.operators.responses import NEWEST, with_response_symbol
from tickloom.scratch import checkpoint, materialize


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Add the terminal node `end` and path length `hops` to each (node, target), both null if the path cycles.

    A path ends at a node that points to itself or has no pointer. Uses pointer jumping: each iteration joins
    every unresolved path to the path starting at its current end, doubling its length. Once an iteration
    resolves no new paths, only cyclic paths remain.
    """
    is_hop = F.col("node") != F.col("target")
    paths = pointers.select(
        "node",
        "target",
        F.col("target").alias("end"),
        is_hop.cast("bigint").alias("hops"),
        (~is_hop).alias("closed"),
    )
    unresolved_count = None
    while True:
        next_paths = paths.select(
            F.col("node").alias("end"),
            F.struct("end", "hops", "closed").alias("onward"),
        )
        extended = (
            paths.filter(~F.col("closed"))
            .join(next_paths, "end", "left")
            .select(
                "node",
                "target",
                F.coalesce("onward.end", "end").alias("end"),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.coalesce("onward.closed", F.lit(True)).alias("closed"),
            )
        )
        paths = checkpoint(paths.filter("closed").unionByName(extended))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("closed")).count()
        if unresolved_count in (0, previous_count):
            break
    is_resolved = F.col("closed")
    return paths.select(
        "node",
        "target",
        F.when(is_resolved, F.col("end")).alias("end"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def resolve_aliases(responses: DataFrame) -> DataFrame:
    """Map each requested symbol to the symbol in its latest response and its current symbol after all renames."""
    with_symbol = (
        with_response_symbol(responses.select("requested_symbol", *NEWEST, "body"))
        .dropna(subset=["symbol"])
        .drop("body")
    )
    latest = max_row_per_key(with_symbol, ["requested_symbol"], NEWEST)
    pointers = checkpoint(
        latest.select(
            F.col("requested_symbol").alias("node"), F.col("symbol").alias("target")
        )
    )
    return resolve_pointers(pointers).toDF(
        "requested_symbol", "answered_symbol", "current_symbol", "hops"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    # Materialize because Spark won't split a skewed join that reuses an aggregate's partitioning, and a
    # component's minimum node may have all of its edges.
    min_neighbours = materialize(
        edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("up")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("up")),
    )
    degrees = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("up").alias("up"), F.count("*").alias("all"))
    )
    return (
        degrees.filter((F.col("up") > 0) & (F.col("all") > 1))
        .agg(F.count("*"))
        .first()[0]
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for distinct edges (low, high) with low < high.

    Each component is identified by its minimum node, which has no output row of its own. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with aggregations and
    joins in place of adjacency lists.
    """
    edges = edges.select("high", "low")
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
