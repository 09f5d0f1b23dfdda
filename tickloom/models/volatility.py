"""Per-symbol GARCH(1,1) models with variance targeting: the long-run variance is fixed at the mean squared return."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators import series

MIN_RETURNS = 100

# Alpha and beta are grid-searched in steps of 0.01, subject to alpha + beta <= 0.99.
_PARAMETER_GRID = np.arange(100) / 100
_MAX_PERSISTENCE = 0.99
_TASKS_PER_CORE = 2
_FIT_COLUMNS = ("base_variance", "alpha", "beta", "loss", "next_volatility")


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float, float]:
    """Return the `_FIT_COLUMNS` of the best model, using an exhaustive grid search to avoid local minima.

    Relative to the base variance, each variance is 1 + alpha * shock, where the shock depends only on
    beta. The recurrence therefore runs once per beta, and the loss is vectorised over all alphas.
    """
    base_variance = np.mean(returns**2)
    scaled_squares = returns**2 / base_variance
    shocks = np.zeros((len(scaled_squares) + 1, len(_PARAMETER_GRID)))
    for day, scaled_square in enumerate(scaled_squares):
        shocks[day + 1] = scaled_square - 1 + _PARAMETER_GRID * shocks[day]

    # Single precision is enough for model selection; the selected model is re-evaluated in double precision below.
    past_shocks = np.ascontiguousarray(shocks[:-1].T, np.float32)
    observed = scaled_squares.astype(np.float32)
    losses = np.full((len(_PARAMETER_GRID), len(_PARAMETER_GRID)), np.inf)
    for beta in range(len(_PARAMETER_GRID)):
        alphas = _PARAMETER_GRID[: len(_PARAMETER_GRID) - beta, None].astype(np.float32)
        variances = 1 + alphas * past_shocks[beta]
        losses[beta, : len(alphas)] = (np.log(variances) + observed / variances).sum(
            axis=1
        )
    beta, alpha = np.unravel_index(losses.argmin(), losses.shape)

    variances = 1 + _PARAMETER_GRID[alpha] * shocks[:, beta]
    loss = np.mean(np.log(variances[:-1]) + scaled_squares / variances[:-1])
    alpha = _PARAMETER_GRID[alpha]
    beta = _PARAMETER_GRID[beta]
    while alpha + beta > _MAX_PERSISTENCE:
        beta = np.nextafter(beta, 0)
    return base_variance, alpha, beta, loss, np.sqrt(base_variance * variances[-1])


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.array(
            [fit_garch(returns.values.to_numpy()) for returns in batch["values"]]
        ).reshape(-1, len(_FIT_COLUMNS))
        yield pa.record_batch(
            [batch["symbol"], *fits.T], names=["symbol", *_FIT_COLUMNS]
        )


def fit_volatility(bars: DataFrame) -> DataFrame:
    """Return the fitted parameters, loss and next-day volatility for each symbol with enough clipped returns."""
    vectors = series.build_return_vectors(
        series.get_daily_closes(bars), MIN_RETURNS
    ).filter(series.has_nonzero_entry())
    # Fitting is CPU-heavy relative to its input size, so adaptive query execution must not coalesce these partitions.
    num_partitions = _TASKS_PER_CORE * bars.sparkSession.sparkContext.defaultParallelism
    return (
        vectors.select("symbol", "values")
        .repartition(num_partitions, "symbol")
        .mapInArrow(
            _fit_batches,
            ", ".join(["symbol string", *[f"{name} double" for name in _FIT_COLUMNS]]),
        )
    )
