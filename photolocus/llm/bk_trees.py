"""A forest of BK-trees over 64-bit fingerprints, built and searched one level at a time in NumPy."""

from collections.abc import Iterator

import numpy as np

from photolocus.llm.batches import expand_counts

MAX_VISITS = 200_000

_N_DISTANCES = 65


class BkForest:
    """One BK-tree for each group of ``sizes`` consecutive fingerprints, rooted at the group's first fingerprint.

    A node has at most one child per Hamming distance, and that child's entire subtree lies at that distance
    from the node. Edges are sorted by parent and distance, so the edges to traverse form a contiguous range.
    """

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        self._bits = fingerprints.view(np.uint64)
        offsets = expand_counts(sizes)[1]
        self._roots = np.arange(len(offsets)) - offsets
        pending = np.flatnonzero(offsets)
        parents = self._roots[pending]
        edges = [pending[:0]]
        children = [pending[:0]]
        while len(pending):
            edge_keys = parents * _N_DISTANCES + self._distances(pending, parents)
            new_edges, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = children[-1][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]
        order = np.argsort(np.concatenate(edges))
        self._edges = np.concatenate(edges)[order]
        self._children = np.concatenate(children)[order]

    def _distances(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._bits[left_idx] ^ self._bits[right_idx]).astype(
            np.int64
        )

    def pairs_within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join each tree, yielding every index pair within ``radius`` once, in batches of bounded size."""
        stack = [(np.arange(len(self._roots)), self._roots)]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > MAX_VISITS:
                stack += zip(
                    np.array_split(queries, 2), np.array_split(nodes, 2), strict=True
                )
                continue
            distances = self._distances(queries, nodes)
            is_match = (distances <= radius) & (nodes < queries)
            if is_match.any():
                yield queries[is_match], nodes[is_match]
            # By the triangle inequality, only edges labelled within the radius of the query's distance can lead to a match.
            low, high = (
                nodes * _N_DISTANCES + np.clip(distances + delta, 0, 64)
                for delta in (-radius, radius)
            )
            starts = np.searchsorted(self._edges, low)
            query_idx, offsets = expand_counts(
                np.searchsorted(self._edges, high, "right") - starts
            )
            if len(query_idx):
                stack.append(
                    (queries[query_idx], self._children[starts[query_idx] + offsets])
                )
