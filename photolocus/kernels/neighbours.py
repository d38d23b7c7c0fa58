"""Nearest-neighbour search between one block of query vectors and one block of candidates.

``power=1`` selects Manhattan distance and ``power=2`` selects squared Euclidean distance.
"""

from collections.abc import Iterator

import numpy as np

TILE_VECTORS = 256
CHUNK_VALUES = 1 << 17


def chunk_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Yield row slices sized to limit the memory used by temporary arrays."""
    step = max(1, CHUNK_VALUES // max(values_per_row, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _sum_abs_powers(diffs: np.ndarray, power: int) -> np.ndarray:
    return (np.abs if power == 1 else np.square)(diffs, out=diffs).sum(axis=-1)


def box_distances(
    queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, power: int
) -> np.ndarray:
    """Return the ``(queries, boxes)`` matrix of minimum distances from each query to each bounding box."""
    chunks = (queries[rows, None] for rows in chunk_slices(len(queries), lows.size))
    return np.vstack(
        [
            _sum_abs_powers(np.clip(chunk, lows, highs) - chunk, power)
            for chunk in chunks
        ]
    )


def assign_kd_partitions(
    vectors: np.ndarray, sample: np.ndarray, max_rows: float
) -> np.ndarray:
    """Return each vector's partition id in a k-d tree built from the sample.

    Nodes are split on their highest-variance axis until they hold at most ``max_rows`` sample rows, or only duplicates.
    """
    partition_ids = np.zeros(len(vectors), np.int64)
    n_partitions = 0
    stack = [(sample, np.arange(len(vectors)))]
    while stack:
        node_sample, rows = stack.pop()
        extent = np.ptp(node_sample, axis=0).max()
        if len(node_sample) <= max_rows or not extent:
            partition_ids[rows], n_partitions = n_partitions, n_partitions + 1
            continue
        axis = ((node_sample - node_sample[0]) / extent).var(axis=0).argmax()
        values = node_sample[:, axis]
        threshold = min(
            np.clip(values.mean(), *np.quantile(values, [1 / 16, 15 / 16])),
            values[values < values.max()].max(),
        )
        is_left = vectors[rows, axis] <= threshold
        stack += [
            (node_sample[values <= threshold], rows[is_left]),
            (node_sample[values > threshold], rows[~is_left]),
        ]
    return partition_ids


def build_kd_tiles(vectors: np.ndarray) -> list[np.ndarray]:
    """Group row indices into tiles of nearby vectors by repeatedly splitting at the mean of the highest-variance axis."""
    stack, tiles = [np.arange(len(vectors))], []
    while stack:
        rows = stack.pop()
        if len(rows) <= TILE_VECTORS:
            tiles.append(rows)
        else:
            values = vectors[rows, vectors[rows].var(axis=0).argmax()]
            split_idx = np.clip(
                (values <= values.mean()).sum(), len(rows) // 16, len(rows) * 15 // 16
            )
            stack += np.split(rows[np.argpartition(values, split_idx)], [split_idx])
    return tiles


def summed_minima(
    candidates: np.ndarray, queries: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Sum the element-wise minima of each candidate-query pair. Both inputs have one row per dimension.

    NumPy only vectorises the integer minimum when both operands are contiguous, so each candidate's value is first
    broadcast into a buffer row. Candidates are processed in chunks small enough to fit in the CPU cache.
    """
    sums = np.zeros((candidates.shape[1], queries.shape[1]), dtype)
    for rows in chunk_slices(len(sums), queries[:1].nbytes):
        chunk_sums = sums[rows]
        buffer = np.empty(chunk_sums.shape, candidates.dtype)
        for candidate_values, query_values in zip(
            candidates[:, rows, None], queries, strict=True
        ):
            buffer[:] = candidate_values
            chunk_sums += np.minimum(buffer, query_values, out=buffer)
    return sums


def _find_tile_candidates(
    queries: np.ndarray, tile: np.ndarray, k: int, power: int, decimals: int
) -> tuple[np.ndarray, ...]:
    """Return the candidate and query indices of pairs that may be in a query's top ``k`` for this tile.

    Manhattan distances are first approximated with 16-bit quantisation, which is several times faster and has an
    error of less than one quantisation step per dimension.
    """
    if power != 1 or len(tile) <= k:
        return np.nonzero(np.ones((len(tile), len(queries)), bool))
    low, high = tile.min(axis=0), tile.max(axis=0)
    step = max((high - low).sum() / 65_000, 10.0**-decimals)
    query_codes, tile_codes = (
        ((rows - low) / step).T.astype(np.uint16, "C")
        for rows in (np.clip(queries, low, high), tile)
    )
    overlap = summed_minima(tile_codes, query_codes, np.uint16)
    approx_scores = tile_codes.sum(axis=0, dtype=np.int32)[:, None] - overlap - overlap
    # The largest of the minima of k disjoint groups is an upper bound on the k-th smallest score, and needs no sort.
    kth_bound = np.max(
        [group.min(axis=0) for group in np.array_split(approx_scores, k)], axis=0
    )
    return np.nonzero(approx_scores <= kth_bound + 2 * (len(low) + 1))


def top_k(
    queries: np.ndarray,
    bounds: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
    power: int,
    decimals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded distances and ids of each query's ``k`` nearest candidates, breaking ties by lowest id.

    Tiles farther than a query's bound or its current k-th distance are pruned. Unfilled slots have infinite distance.
    """
    tiles = sorted(build_kd_tiles(candidates), key=lambda tile: ids[tile].min())
    lows, highs = (
        np.array([agg(candidates[tile], axis=0) for tile in tiles])
        for agg in (np.min, np.max)
    )
    lower_bounds = np.round(box_distances(queries, lows, highs, power), decimals)
    best_distances = np.full((len(queries), k), np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)

    def search_tile(tile: np.ndarray, query_mask: np.ndarray) -> None:
        rows = np.flatnonzero(query_mask)
        if not len(rows):
            return
        candidate_idx, query_idx = _find_tile_candidates(
            queries[rows], candidates[tile], k, power, decimals
        )
        distances = np.round(
            _sum_abs_powers(
                queries[rows[query_idx]] - candidates[tile[candidate_idx]], power
            ),
            decimals,
        )
        query_rows = np.concatenate([rows.repeat(k), rows[query_idx]])
        merged = np.append(best_distances[rows], distances)
        merged_ids = np.append(best_ids[rows], ids[tile[candidate_idx]])
        order = np.lexsort((merged_ids, merged, query_rows))
        top_idx = order[
            np.searchsorted(query_rows[order], rows)[:, None] + np.arange(k)
        ]
        best_distances[rows], best_ids[rows] = merged[top_idx], merged_ids[top_idx]

    nearest_tile = lower_bounds.argmin(axis=1)
    for tile_idx, tile in enumerate(tiles):
        search_tile(
            tile, (nearest_tile == tile_idx) & (lower_bounds[:, tile_idx] <= bounds)
        )
    for tile_idx, tile in enumerate(tiles):
        lower_bound = lower_bounds[:, tile_idx]
        kth_distance = best_distances[:, -1]
        can_improve = (lower_bound < kth_distance) | (lower_bound == kth_distance) & (
            ids[tile].min() < best_ids[:, -1]
        )
        search_tile(
            tile, (nearest_tile != tile_idx) & (lower_bound <= bounds) & can_improve
        )
    return best_distances, best_ids
