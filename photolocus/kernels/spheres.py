"""Radius search over the points in a single leaf of a cell tree."""

import numpy as np

from photolocus.kernels.neighbours import chunk_slices


def aggregate_within_radius(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, sq_radius: float
) -> tuple[np.ndarray, ...]:
    """For each query, return the total weight of the points within the radius and the minimum squared distance.

    ``sq_radius`` is the squared radius. ``queries`` and ``points`` both have one row per dimension.
    """
    totals = np.zeros(queries.shape[1], np.int64)
    min_sq_dists = np.zeros(queries.shape[1])
    for rows in chunk_slices(len(totals), points.size):
        sq_dists, *other_dims = (
            np.square(q[rows, None] - p) for q, p in zip(queries, points, strict=True)
        )
        for sq_diffs in other_dims:
            sq_dists += sq_diffs
        totals[rows], min_sq_dists[rows] = np.einsum(
            "ij,j->i", sq_dists <= sq_radius, weights
        ), sq_dists.min(axis=1)
    return totals, min_sq_dists
