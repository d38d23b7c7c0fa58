"""Vector-approximation file (VA-file): candidates quantized to one byte per value, and the resulting distance bounds.

Nearby candidates are grouped into a *tile* and quantized on a grid over that tile's bounding box, so the resolution
adapts to the data density. Each candidate also stores its quantization error, the distance to its grid point. By the
triangle inequality, a distance to the grid point differs from the true distance by at most that error.

``power=1`` selects Manhattan distance and ``power=2`` squared Euclidean distance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from photolocus.kernels.arrays import to_matrix
from photolocus.kernels.neighbours import box_distances, build_kd_tiles, summed_minima

TILE_SCHEMA = "ids array<long>, low array<double>, high array<double>, codes binary, errors array<double>"
GRID_STEPS = 255
# Bounds are widened by this relative tolerance, so that floating-point error never prunes a true neighbour.
FLOAT_TOLERANCE = 1e-12


def _quantization_step(low: np.ndarray, high: np.ndarray) -> float:
    return max((high - low).max(initial=0) / GRID_STEPS, np.finfo(float).tiny)


def _quantize(
    offsets: np.ndarray, step: float, power: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest grid points as uint8 codes (one row per dimension), and each vector's quantization error."""
    grid_points = np.rint(offsets / step)
    return grid_points.T.astype(np.uint8, "C"), np.linalg.norm(
        offsets - grid_points * step, power, axis=1
    )


def build_quantized_tiles(vectors: np.ndarray, ids: np.ndarray, power: int) -> pa.Table:
    """Split vectors into tiles and quantize them, returning one :data:`TILE_SCHEMA` row per tile."""
    tiles = []
    for indices in build_kd_tiles(vectors):
        low = vectors[indices].min(axis=0)
        high = vectors[indices].max(axis=0)
        codes, errors = _quantize(
            vectors[indices] - low, _quantization_step(low, high), power
        )
        tiles.append(
            _QuantizedTile(ids[indices], low, high, codes.tobytes(), errors)._asdict()
        )
    return pa.Table.from_pylist(tiles)


class _QuantizedTile(NamedTuple):
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray
    codes: bytes
    errors: np.ndarray

    def limits(
        self,
        queries: np.ndarray,
        max_dists: np.ndarray,
        k: int,
        power: int,
        decimals: int,
    ) -> tuple:
        """Return query indices, candidate ids, and lower and upper distance bounds.

        Includes the pairs that may be within ``max_dists`` and among the query's top ``k`` in this tile.
        """
        step = _quantization_step(self.low, self.high)
        rounding_margin = 10.0 ** (-decimals / power)
        codes = np.frombuffer(self.codes, np.uint8).reshape(
            len(self.low), len(self.ids)
        )
        grid_dists, base_dists, query_errors = (
            self._manhattan if power == 1 else self._euclidean
        )(queries, codes, step)
        query_errors = query_errors + FLOAT_TOLERANCE * (
            base_dists
            + step * (grid_dists.max(axis=0) + float(GRID_STEPS * len(codes)))
        )

        # The largest minimum of k disjoint groups is an upper bound on the k-th smallest distance, avoiding a sort.
        group_mins = [
            group.min(axis=0) if len(group) else max_dists + np.inf
            for group in np.array_split(grid_dists, k)
        ]
        slack = query_errors + self.errors.max() + rounding_margin
        thresholds = (
            np.minimum(
                np.max(group_mins, axis=0) * step + slack,
                max_dists ** (1 / power) - base_dists,
            )
            + slack
        )
        active_idx = np.flatnonzero(np.min(group_mins, axis=0) * step <= thresholds)
        candidate_idx, query_idx = np.nonzero(
            grid_dists[:, active_idx] * step <= thresholds[active_idx]
        )
        query_idx = active_idx[query_idx]
        approx_dists = (
            base_dists[query_idx] + grid_dists[candidate_idx, query_idx] * step
        )
        error = query_errors[query_idx] + self.errors[candidate_idx]
        bounds = (
            np.round(np.maximum(approx_dists + sign * error, 0) ** power, decimals)
            for sign in (-1, 1)
        )
        return query_idx, self.ids[candidate_idx], *bounds

    def _manhattan(
        self, queries: np.ndarray, codes: np.ndarray, step: float
    ) -> tuple[np.ndarray, ...]:
        """Return candidate-by-query distances in grid steps, query-to-box distances, and query quantization errors."""
        clipped = np.clip(queries, self.low, self.high)
        query_codes, query_errors = _quantize(clipped - self.low, step, 1)
        min_sums = summed_minima(
            codes, query_codes, np.min_scalar_type(GRID_STEPS * len(codes))
        )
        candidate_sums, query_sums = (
            values.sum(axis=0, dtype=min_sums.dtype) for values in (codes, query_codes)
        )
        return (
            (candidate_sums[:, None] - min_sums) + (query_sums - min_sums),
            np.abs(queries - clipped).sum(axis=1),
            query_errors,
        )

    def _euclidean(
        self, queries: np.ndarray, codes: np.ndarray, step: float
    ) -> tuple[np.ndarray, ...]:
        squared_dists = np.zeros((len(self.ids), len(queries)))
        for dim_codes, offsets in zip(codes, (queries - self.low).T, strict=True):
            squared_dists += np.square(dim_codes[:, None] * step - offsets)
        min_dists = np.sqrt(squared_dists.min(axis=0))
        return (
            (np.sqrt(squared_dists) - min_dists) / step,
            min_dists,
            np.zeros(len(queries)),
        )


def find_knn_candidates(
    queries: np.ndarray,
    max_dists: np.ndarray,
    va_file: pa.Table,
    k: int,
    power: int,
    decimals: int,
) -> tuple:
    """Return query indices, ids, and rounded lower and upper distance bounds for all possible top-``k`` pairs.

    Ties are broken by lowest id, so if many candidates round to the same distance, only ``k`` are kept.
    Tiles farther than a query's maximum distance or its current ``k``-th best are pruned.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    if not len(va_file):
        return results[0]
    tiles = list(
        map(
            _QuantizedTile,
            *(va_file[name].to_numpy() for name in _QuantizedTile._fields),
        )
    )
    box_dists = box_distances(
        queries, to_matrix(va_file["low"]), to_matrix(va_file["high"]), power
    )
    tile_lower_bounds = np.round(box_dists * (1 - FLOAT_TOLERANCE), decimals)
    nearest_tiles = box_dists.argmin(axis=1)
    best_dists = np.full((len(queries), k), np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)

    def may_be_in_top_k(
        rows: np.ndarray | slice, ids: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        kth_dists = best_dists[rows, -1]
        return (lower <= max_dists[rows]) & (
            (lower < kth_dists) | (lower == kth_dists) & (ids <= best_ids[rows, -1])
        )

    def scan_tile(tile: _QuantizedTile, query_idx: np.ndarray) -> None:
        thresholds = np.minimum(max_dists[query_idx], best_dists[query_idx, -1])
        rows, ids, lower, upper = tile.limits(
            queries[query_idx], thresholds, k, power, decimals
        )
        merged_query_idx = np.concatenate([query_idx.repeat(k), query_idx[rows]])
        merged_dists = np.append(best_dists[query_idx], upper)
        merged_ids = np.append(best_ids[query_idx], ids)
        order = np.lexsort((merged_ids, merged_dists, merged_query_idx))
        top_k_idx = order[
            np.searchsorted(merged_query_idx[order], query_idx)[:, None] + np.arange(k)
        ]
        best_dists[query_idx], best_ids[query_idx] = (
            merged_dists[top_k_idx],
            merged_ids[top_k_idx],
        )
        is_candidate = may_be_in_top_k(query_idx[rows], ids, lower)
        results.append(
            [column[is_candidate] for column in (query_idx[rows], ids, lower, upper)]
        )

    for is_nearest in (True, False):
        for tile_idx in np.argsort([tile.ids.min() for tile in tiles]):
            needs_scan = may_be_in_top_k(
                slice(None), tiles[tile_idx].ids.min(), tile_lower_bounds[:, tile_idx]
            )
            if len(
                query_idx := np.flatnonzero(
                    needs_scan & ((nearest_tiles == tile_idx) == is_nearest)
                )
            ):
                scan_tile(tiles[tile_idx], query_idx)
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    is_candidate = may_be_in_top_k(*columns[:3])
    return tuple(column[is_candidate] for column in columns)
