"""NumPy operations on Arrow tables that store one sparse vector per row in the array columns `days` and `values`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_row_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield a task's rows in consecutive chunks of `size`, merging any remainder into the last chunk."""
    buffered = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffered = (
            batch_table
            if buffered is None
            else pa.concat_tables([buffered, batch_table])
        )
        while buffered.num_rows >= 2 * size:
            yield buffered.slice(0, size)
            buffered = buffered.slice(size)
    if buffered is not None and buffered.num_rows:
        yield buffered


def _entries(vectors: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(vectors[column]).to_numpy()


def distinct_days(vectors: pa.Table) -> np.ndarray:
    """Return the sorted distinct days on which any vector has an entry."""
    return np.sort(pc.unique(pc.list_flatten(vectors["days"])).to_numpy())


def to_dense_matrix(
    vectors: pa.Table, calendar: np.ndarray | None = None, absent: float = 0.0
) -> np.ndarray:
    """Build a matrix with one row per vector and one column per day of `calendar`, filling gaps with `absent`.

    `calendar` must include every day that occurs in `vectors`.
    """
    calendar = distinct_days(vectors) if calendar is None else calendar
    row_indices = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["days"]).to_numpy()
    )
    matrix = np.full((vectors.num_rows, len(calendar)), absent)
    matrix[row_indices, np.searchsorted(calendar, _entries(vectors, "days"))] = (
        _entries(vectors, "values")
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise cosine similarities between left and right vectors, treating missing days as 0."""
    calendar = np.union1d(distinct_days(left), distinct_days(right))
    return np.clip(
        normalize_rows(to_dense_matrix(left, calendar))
        @ normalize_rows(to_dense_matrix(right, calendar)).T,
        -1,
        1,
    )


def _exact_correlation(left: np.ndarray, right: np.ndarray) -> float:
    both_present = ~np.isnan(left) & ~np.isnan(right)
    left = left[both_present]
    right = right[both_present]
    return (
        np.corrcoef(left, right)[0, 1]
        if np.ptp(left) > 0 and np.ptp(right) > 0
        else np.nan
    )


def correlations(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise overlap counts and Pearson correlations between the rows of two matrices.

    NaN marks a missing value, and each pair uses only the columns present in both rows. The correlation is NaN
    if either side is constant, and unreliable for pairs that share fewer than `min_overlap` columns.
    """
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    x = np.where(np.isnan(left), 0, left)
    y = np.where(np.isnan(right), 0, right)
    overlap = left_mask @ right_mask.T
    with np.errstate(all="ignore"):
        sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
        sum_sq_x = (x * x) @ right_mask.T
        sum_sq_y = left_mask @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    # A nearly constant side causes catastrophic cancellation, so recompute those few pairs with a slower, stable method.
    is_all_zero = (sum_sq_x == 0) | (sum_sq_y == 0)
    is_unstable = (sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y)
    for row, column in np.argwhere(
        is_unstable & ~is_all_zero & (overlap >= min_overlap)
    ):
        correlation[row, column] = _exact_correlation(left[row], right[column])
    return overlap.astype(np.int64), np.where(
        is_all_zero, np.nan, np.clip(correlation, -1, 1)
    )
