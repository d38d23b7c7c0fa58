"""Exact nearest-centroid assignment for integer points stored in flat blocks along a Hilbert curve.

Consecutive points on the curve are close, so each block has a small bounding box. Distances to the box prune most
centroids for the whole block, and a block with one remaining candidate is aggregated from its precomputed sum.
"""

from typing import NamedTuple

import numpy as np

KEY_BITS, MAX_AXIS_BITS = 63, 16


def hilbert_index(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** n_bits``, using Skilling's method (2004)."""
    axes = cells.T.astype(np.int32, "C")
    for level in range(n_bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            is_set = -(axis >> level & 1)
            swap_mask = (axes[0] ^ axis) & lower_bits & ~is_set
            axis ^= swap_mask
            axes[0] ^= swap_mask | lower_bits & is_set
    gray = np.zeros(len(cells), np.int64)
    for level in reversed(range(n_bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def hilbert_keys(points: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return Hilbert sort keys on the finest grid between ``low`` and ``high`` whose indices fit in a long."""
    leading_coords = points[:, :KEY_BITS]
    n_bits = min(KEY_BITS // leading_coords.shape[1], MAX_AXIS_BITS)
    return hilbert_index(
        np.clip(
            (leading_coords - low) * (2**n_bits / (high - low + 1)), 0, 2**n_bits - 1
        ),
        n_bits,
    )


class Blocks(NamedTuple):
    """Contiguous blocks of ``points``, each with its size, bounding box and sum."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray
    points: np.ndarray

    @classmethod
    def cut(cls, points: np.ndarray, block_size: int) -> "Blocks":
        """Split ``points`` into blocks of at most ``block_size``, preserving their order."""
        starts = np.arange(0, len(points), block_size)
        summaries = (
            ufunc.reduceat(points, starts) for ufunc in (np.minimum, np.maximum, np.add)
        )
        return cls(np.diff(starts, append=len(points)), *summaries, points)

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Return a mask, per block, of the centroids that could be nearest to some point in its bounding box.

        The reference centroid has the smallest maximum distance to the box. Any other centroid is a candidate only
        if, at the corner most favourable to it, it is closer than the reference or ties with a lower index.
        """
        to_low, to_high = (
            np.square(corners[:, None] - codebook)
            for corners in (self.lows, self.highs)
        )
        reference_ids = (
            np.maximum(to_low, to_high).sum(axis=2).argmin(axis=1, keepdims=True)
        )
        deltas = [
            dists - np.take_along_axis(dists, reference_ids[:, :, None], axis=1)
            for dists in (to_low, to_high)
        ]
        min_delta = np.minimum(*deltas).sum(axis=2)
        return (min_delta < 0) | (min_delta == 0) & (
            np.arange(len(codebook)) <= reference_ids
        )

    def nearest(
        self, codebook: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest candidate centroid and squared distance, breaking ties by lowest index."""
        labels = np.zeros(len(self.points), np.int64)
        min_distances = np.full(len(self.points), np.iinfo(np.int64).max)
        for centroid_id in np.flatnonzero(candidates.any(axis=0)):
            rows = np.flatnonzero(candidates[:, centroid_id].repeat(self.sizes))
            residuals = self.points[rows] - codebook[centroid_id]
            distances = np.einsum("ij,ij->i", residuals, residuals)
            is_nearer = distances < min_distances[rows]
            labels[rows[is_nearer]], min_distances[rows[is_nearer]] = (
                centroid_id,
                distances[is_nearer],
            )
        return labels, min_distances

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return one row per centroid with the sum of its assigned points, followed by their count."""
        candidates = self.shortlists(codebook)
        is_ambiguous = candidates.sum(axis=1) > 1
        totals = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
        np.add.at(
            totals,
            candidates[~is_ambiguous].argmax(axis=1),
            np.column_stack([self.sums, self.sizes])[~is_ambiguous],
        )
        ambiguous_blocks = Blocks(
            *(values[is_ambiguous] for values in self[:-1]),
            self.points[is_ambiguous.repeat(self.sizes)]
        )
        labels, _ = ambiguous_blocks.nearest(codebook, candidates[is_ambiguous])
        np.add.at(
            totals,
            labels,
            np.column_stack([ambiguous_blocks.points, np.ones_like(labels)]),
        )
        return totals
