"""Nearest-centre search for a batch of points, using k-d tree pruning to avoid an all-pairs comparison."""

import math

import numpy as np

TILE_POINTS = 32
LEVELS_PER_FILTER = 3
# Prevents floating-point error from pruning a centre that might tie for nearest.
FLOAT_TOLERANCE = 1e-12


def _squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diffs = a - b
    diffs *= diffs
    return diffs[0] + diffs[1]


class TiledPoints:
    """A k-d tree that splits ``(n, 2)`` points into small tiles, reusable across many sets of centres.

    Traversal prunes any centre that another dominates over a node's entire bounding box (Kanungo et al., 2002).
    """

    def __init__(self, points: np.ndarray):
        self._count = len(points)
        coords = np.ascontiguousarray(points.T)
        depth = math.ceil(math.log2(max(self._count / TILE_POINTS, 1)))
        # Pad with repeated points so all tiles are the same size. In a level of m nodes, node i has children i and i + m.
        rows = np.resize(
            np.arange(self._count), (1, math.ceil(self._count / 2**depth) << depth)
        )
        self._boxes = []
        for level in range(depth + 1):
            tiles = coords.take(rows, axis=1)
            low, high = tiles.min(axis=2), tiles.max(axis=2)
            if (depth - level) % LEVELS_PER_FILTER == 0:
                self._boxes.append((low, high))
            if level < depth:
                split_values = tiles[(high - low).argmax(axis=0), np.arange(len(rows))]
                order = np.argpartition(split_values, rows.shape[1] // 2, axis=1)
                rows = np.vstack(np.hsplit(np.take_along_axis(rows, order, axis=1), 2))
        self._rows, self._tiles = rows, tiles

    def _contenders(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate nearest centres, grouped by tile, and the candidate count for each tile."""
        candidates = np.arange(centres.shape[1])
        counts = np.array([centres.shape[1]])
        for lows, highs in self._boxes:
            n_children = lows.shape[1] // len(counts)
            candidates = np.tile(candidates, n_children)
            counts = np.tile(counts, n_children)
            starts = counts.cumsum() - counts
            coords = centres.take(candidates, axis=1)
            low = lows.repeat(counts, axis=1)
            high = highs.repeat(counts, axis=1)

            midpoint_dist = _squared_distance(coords, (low + high) / 2)
            closest = np.flatnonzero(
                midpoint_dist
                == np.minimum.reduceat(midpoint_dist, starts).repeat(counts)
            )
            closest_coords = coords.take(
                closest[np.searchsorted(closest, starts)], axis=1
            ).repeat(counts, axis=1)
            corner = np.where(coords > closest_coords, high, low)
            bound = _squared_distance(corner, closest_coords)
            keep_mask = _squared_distance(corner, coords) <= bound + FLOAT_TOLERANCE * (
                bound + _squared_distance(low, high)
            )
            candidates = candidates[keep_mask]
            counts = np.add.reduceat(keep_mask, starts)
        return candidates, counts

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the squared distance to it.

        ``centres`` has shape ``(k, 2)``. Ties are broken by lowest index.
        """
        centres = np.ascontiguousarray(centres.T)
        candidates, counts = self._contenders(centres)
        starts = counts.cumsum() - counts
        indices = np.empty(self._count, np.int64)
        squared_distances = np.empty(self._count)
        # Batch tiles with similar candidate counts, padding each by repeating its last candidate.
        widths = 2 ** np.ceil(np.log2(counts)).astype(int)
        for width in np.unique(widths):
            tiles = np.flatnonzero(widths == width)
            padded = candidates[
                starts[tiles, None]
                + np.minimum(np.arange(width), counts[tiles, None] - 1)
            ]
            distances = _squared_distance(
                self._tiles.take(tiles, axis=1)[:, :, None],
                centres.take(padded, axis=1)[..., None],
            )
            indices[self._rows[tiles]] = np.take_along_axis(
                padded, distances.argmin(axis=1), axis=1
            )
            squared_distances[self._rows[tiles]] = distances.min(axis=1)
        return indices, squared_distances
