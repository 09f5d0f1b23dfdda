"""Conversion of versions of a series to common units, given scale factors between some pairs of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.grouping import max_row_per_key
from tickloom.scratch import checkpoint


def _advance_one_step(units: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each (node, unit, factor) one hop if its unit has a parent in `pointers`, flagging it as `moved`."""
    next_hops = pointers.select(
        F.col("node").alias("unit"), F.struct("unit", "factor").alias("step")
    )
    return units.join(next_hops, "unit", "left").select(
        "node",
        F.coalesce("step.unit", "unit").alias("unit"),
        (F.col("factor") * F.coalesce("step.factor", F.lit(1.0))).alias("factor"),
        F.col("step").isNotNull().alias("moved"),
    )


def _resolve_paths(pointers: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, doubling the distance covered in each pass."""
    while (
        not (pointers := checkpoint(_advance_one_step(pointers, pointers)))
        .filter("moved")
        .isEmpty()
    ):
        pass
    return pointers


def _get_cross_unit_edges(edges: DataFrame, units: DataFrame) -> DataFrame:
    """Return the edges that connect different units, directed from the lesser unit to the greater one."""
    for endpoint in ("older", "newer"):
        edges = edges.join(
            units.select(
                F.col("node").alias(endpoint),
                F.struct("unit", "factor").alias(f"{endpoint}_in"),
            ),
            endpoint,
        )
    older = F.col("older_in.unit")
    newer = F.col("newer_in.unit")
    factor = F.col("factor") * F.col("newer_in.factor") / F.col("older_in.factor")
    return edges.filter(older != newer).select(
        F.least(older, newer).alias("node"),
        F.greatest(older, newer).alias("unit"),
        F.when(older < newer, factor).otherwise(1 / factor).alias("factor"),
        "support",
    )


def resolve_common_units(nodes: DataFrame, *edge_tiers: DataFrame) -> DataFrame:
    """Map each `node` to the greatest node in its connected component (`unit`), with the `factor` between the two.

    An edge (older, newer, factor, support) means that the values of `older` are `factor` times those of `newer`.
    Components merge along their highest-support edge until none remains, as in Boruvka's algorithm. Later
    edge tiers only connect components that earlier tiers leave disconnected.
    """
    units = nodes.select(
        "node", F.col("node").alias("unit"), F.lit(1.0).alias("factor")
    )
    for edges in map(checkpoint, edge_tiers):
        while True:
            best_edges = checkpoint(
                max_row_per_key(
                    _get_cross_unit_edges(edges, units), ["node"], ["support", "unit"]
                )
            )
            if best_edges.isEmpty():
                break
            units = checkpoint(_advance_one_step(units, _resolve_paths(best_edges)))
    return units.select("node", "unit", "factor")
