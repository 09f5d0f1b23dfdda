"""Risk parity weights, under which every member of a watchlist contributes equally to the basket's risk.

The risk matrix is C = 0.9 XX^T + 0.1 diag(XX^T) for the members' return vectors X, so it never has to be
materialized. Given the basket's return vector y = X^T w, each weight solves an independent quadratic
equation. Newton's method therefore solves for y, which has one entry per date regardless of watchlist
size, and needs only sums over the members.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import matrices
from tickloom.operators import baskets, series
from tickloom.operators.grouping import salted_join
from tickloom.scratch import checkpoint

SHRINKAGE = 0.9

_WEIGHT_SCHEMA = "list_id bigint, symbol string, weight double"
_SOLVER_STATE_SCHEMA = "list_id bigint, blocks bigint, basket array<double>, step array<double>, best double, decrement double"
_MAX_STEPS = 200
# Below this Newton decrement, full steps are safe and rounding error would hide their improvement from a line search.
_NEAR_MINIMUM_THRESHOLD = 0.01
_CONVERGENCE_TOLERANCE = 1e-14


def _solve_unit_weights(
    unit_returns: np.ndarray, basket_returns: np.ndarray
) -> np.ndarray:
    """Return the positive root of w * (0.1 w + 0.9 x @ y) = 1 for each unit row x, avoiding catastrophic cancellation."""
    exposure = SHRINKAGE * unit_returns @ basket_returns
    stable_term = np.abs(exposure) + np.sqrt(exposure**2 + 4 * (1 - SHRINKAGE))
    return np.where(exposure > 0, 2 / stable_term, stable_term / (2 * (1 - SHRINKAGE)))


def _compute_objective_terms(
    unit_returns: np.ndarray, basket_returns: np.ndarray
) -> np.ndarray:
    """Return these members' contributions to the objective, gradient and Hessian as one flat array."""
    weights = _solve_unit_weights(unit_returns, basket_returns)
    objective = np.sum(np.log(weights) + (1 - SHRINKAGE) / 2 * weights**2) / SHRINKAGE
    curvature = SHRINKAGE / (1 - SHRINKAGE + weights**-2)
    return np.concatenate(
        [
            [objective],
            unit_returns.T @ weights,
            ((unit_returns.T * curvature) @ unit_returns).ravel(),
        ]
    )


class _NewtonSolver(NamedTuple):
    """State for minimising one watchlist's convex dual objective: the best iterate so far and the next step."""

    basket: np.ndarray
    step: np.ndarray
    best: float = np.inf
    decrement: float = np.inf

    @classmethod
    def from_row(cls, row: dict) -> _NewtonSolver:
        return cls(
            np.array(row["basket"]),
            np.array(row["step"]),
            row["best"],
            row["decrement"],
        )

    @property
    def trial(self) -> np.ndarray:
        return self.basket + self.step

    def advance(self, term_sums: np.ndarray) -> _NewtonSolver:
        """Given the summed terms at `trial`, halve the step if it overshot, or accept it and compute the next."""
        trial, size = self.trial, len(self.basket)
        objective = trial @ trial / 2 + term_sums[0]
        if objective >= self.best and self.decrement > _NEAR_MINIMUM_THRESHOLD:
            return self._replace(step=self.step / 2)
        gradient = trial - term_sums[1 : size + 1]
        step = -np.linalg.solve(
            np.eye(size) + term_sums[size + 1 :].reshape(size, size), gradient
        )
        return _NewtonSolver(trial, step, objective, -gradient @ step)


def _with_weights(members: pa.Table, weights: np.ndarray) -> pa.Table:
    return members.select(["list_id", "symbol"]).append_column(
        "weight", pa.array(weights, pa.float64())
    )


def _solve_small_list(members: pa.Table) -> pa.Table:
    returns = matrices.to_dense_matrix(members)
    # Only the rows' inner products matter, so QR can reduce them to at most one dimension per member.
    unit_returns = np.linalg.qr(matrices.normalize_rows(returns).T, mode="r").T
    solver = _NewtonSolver(
        np.zeros(unit_returns.shape[1]), np.zeros(unit_returns.shape[1])
    )
    for _ in range(_MAX_STEPS):
        solver = solver.advance(_compute_objective_terms(unit_returns, solver.trial))
        if solver.decrement < _CONVERGENCE_TOLERANCE:
            weights = _solve_unit_weights(unit_returns, solver.trial) / np.linalg.norm(
                returns, axis=1
            )
            return _with_weights(members, weights / weights.sum())
    raise RuntimeError(f"The weights did not settle within {_MAX_STEPS} steps")


def _solve_large_lists(members: DataFrame) -> DataFrame:
    """Solve all watchlists together. Each iteration computes partial sums per block of members, then aggregates them."""
    calendar = series.collect_calendar(members)

    def apply_per_block(states: DataFrame, func, schema: str) -> DataFrame:
        replicated_states = states.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        return (
            members.groupBy("list_id", "block")
            .cogroup(replicated_states.groupBy("list_id", "block"))
            .applyInArrow(func, schema)
        )

    def compute_block_sums(block: pa.Table, state: pa.Table) -> pa.Table:
        block_sums = np.zeros(0)
        if state.num_rows:
            block_sums = _compute_objective_terms(
                matrices.normalize_rows(matrices.to_dense_matrix(block, calendar)),
                _NewtonSolver.from_row(state.to_pylist()[0]).trial,
            )
        list_ids = state["list_id"].take(np.zeros(block_sums.size, int))
        return pa.table(
            {
                "list_id": list_ids,
                "cell": np.arange(block_sums.size),
                "part": block_sums,
            }
        )

    def advance_state(state: pa.Table, term_sums: pa.Table) -> pa.Table:
        (row,) = state.to_pylist()
        if term_sums.num_rows:
            row |= (
                _NewtonSolver.from_row(row)
                .advance(term_sums.sort_by("cell")["total"].to_numpy())
                ._asdict()
            )
        return pa.Table.from_pylist([row], state.schema)

    def compute_block_weights(block: pa.Table, state: pa.Table) -> pa.Table:
        returns = matrices.to_dense_matrix(block, calendar)
        basket_returns = _NewtonSolver.from_row(state.to_pylist()[0]).trial
        return _with_weights(
            block,
            _solve_unit_weights(matrices.normalize_rows(returns), basket_returns)
            / np.linalg.norm(returns, axis=1),
        )

    zero_vector = F.array_repeat(F.lit(0.0), len(calendar)).cast("array<double>")
    initial_state = {
        "basket": zero_vector,
        "step": zero_vector,
        "best": F.lit(np.inf),
        "decrement": F.lit(np.inf),
    }
    states = members.select("list_id", "blocks").distinct().withColumns(initial_state)
    for _ in range(_MAX_STEPS):
        unconverged = states.filter(F.col("decrement") >= _CONVERGENCE_TOLERANCE)
        if unconverged.isEmpty():
            weights = checkpoint(
                apply_per_block(states, compute_block_weights, _WEIGHT_SCHEMA)
            )
            totals = weights.groupBy("list_id").agg(F.sum("weight").alias("total"))
            return weights.join(totals, "list_id").select(
                "list_id", "symbol", (F.col("weight") / F.col("total")).alias("weight")
            )
        partial_sums = apply_per_block(
            unconverged, compute_block_sums, "list_id bigint, cell bigint, part double"
        )
        term_sums = partial_sums.groupBy("list_id", "cell").agg(
            F.sum("part").alias("total")
        )
        states = checkpoint(
            states.groupBy("list_id")
            .cogroup(term_sums.groupBy("list_id"))
            .applyInArrow(advance_state, _SOLVER_STATE_SCHEMA)
        )
    raise RuntimeError(f"The weights did not settle within {_MAX_STEPS} steps")


def compute_risk_parity_weights(
    bars: DataFrame, watchlists: DataFrame, block_size: int = 2_000
) -> DataFrame:
    """Return a weight for each watchlist member with enough returns; each watchlist's weights sum to 1.

    A watchlist of up to `block_size` members is solved in a single task. Larger ones are distributed
    in blocks of about that size and take one pass per Newton step.
    """
    member_blocks = baskets.assign_blocks(baskets.members(watchlists), block_size)
    vectors = series.build_return_vectors(series.get_daily_closes(bars)).filter(
        series.has_nonzero_entry()
    )
    members = salted_join(member_blocks, vectors, "symbol")
    is_large_list = F.col("blocks") > 1
    if member_blocks.filter(is_large_list).isEmpty():
        return members.groupBy("list_id").applyInArrow(
            _solve_small_list, _WEIGHT_SCHEMA
        )
    members = checkpoint(members)
    small_list_weights = (
        members.filter(~is_large_list)
        .groupBy("list_id")
        .applyInArrow(_solve_small_list, _WEIGHT_SCHEMA)
    )
    return small_list_weights.unionByName(
        _solve_large_lists(members.filter(is_large_list))
    )
