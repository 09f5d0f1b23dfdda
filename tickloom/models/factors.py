"""Leading common factors of daily returns across all symbols, computed by truncated SVD."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import matrices
from tickloom.operators import series
from tickloom.scratch import checkpoint

_FACTOR_SCHEMA = "factor int, date date, weight double, explained_share double"
_SYMBOLS_PER_BATCH = 512
_SUBSPACE_WIDTH = 48
_TOLERANCE = 1e-6
_MAX_PASSES = 300


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute `X.T @ X @ basis` and the sum of squares of X by aggregating per-partition partial sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        sum_of_squares = 0.0
        for chunk in matrices.iter_row_chunks(batches, _SYMBOLS_PER_BATCH):
            returns = matrices.to_dense_matrix(chunk)
            day_indices = np.searchsorted(calendar, matrices.distinct_days(chunk))
            product[day_indices] += returns.T @ (returns @ basis[day_indices])
            sum_of_squares += np.square(returns).sum()
        yield pa.record_batch(
            {
                "cell": np.arange(basis.size + 1),
                "part": np.append(product, sum_of_squares),
            }
        )

    partial_sums = vectors.select("days", "values").mapInArrow(
        compute_partial_sums, "cell bigint, part double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    return sums[:-1].reshape(basis.shape), sums[-1]


def compute_return_factors(bars: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the leading right singular vectors of the symbols-by-dates matrix X of clipped returns.

    Neither X nor `X.T @ X` is ever built in full: subspace iteration multiplies them by a narrow basis, with one
    pass over the symbols per iteration, until the factors converge.
    """
    spark = bars.sparkSession
    vectors = checkpoint(series.build_return_vectors(series.get_daily_closes(bars)))
    calendar = series.collect_calendar(vectors)
    if not calendar.size:
        return spark.createDataFrame([], _FACTOR_SCHEMA)
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(
            size=(calendar.size, num_factors + _SUBSPACE_WIDTH)
        )
    )[0]
    for _ in range(_MAX_PASSES):
        product, sum_of_squares = _multiply_gram_matrix(vectors, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:num_factors]
        eigenvectors = eigenvectors[:, ::-1][:, :num_factors]
        weights = basis @ eigenvectors
        residuals = np.linalg.norm(
            product @ eigenvectors - weights * eigenvalues, axis=0
        )
        if np.all(
            residuals
            <= _TOLERANCE * np.maximum(eigenvalues, _TOLERANCE * eigenvalues[0])
        ):
            break
        basis = np.linalg.qr(product)[0]
    else:
        raise RuntimeError(f"The factors did not settle within {_MAX_PASSES} passes")
    weights = weights * np.where(weights.sum(axis=0) < 0, -1, 1)
    explained_shares = (
        np.maximum(eigenvalues, 0) / sum_of_squares
        if sum_of_squares
        else np.zeros(num_factors)
    )
    columns = {
        "factor": np.repeat(
            np.arange(1, num_factors + 1, dtype=np.int32), calendar.size
        ),
        "date": pa.array(np.tile(calendar, num_factors)).cast(pa.date32()),
        "weight": weights.T.ravel(),
        "explained_share": np.repeat(explained_shares, calendar.size),
    }
    return spark.createDataFrame(pa.table(columns), _FACTOR_SCHEMA)
