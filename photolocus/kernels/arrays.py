"""Conversions between Arrow and NumPy arrays, and index range helpers."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array. Inverse of :func:`to_matrix`."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate ranges, returning the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - counts.cumsum() + counts)[range_idx],
    )


def split_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, stop)`` batches that cost at most ``max_cost``, excluding each batch's last item."""
    batch_ids = (costs.cumsum() - costs) // max_cost
    return pairwise([*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(costs)])
