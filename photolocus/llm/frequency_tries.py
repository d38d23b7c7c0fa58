"""Task-local tries for finding pairs of words at edit distance one.

Characters are grouped by code point, and a word's *frequency vector* counts its characters in each group. One edit
increments at most one count and decrements at most one. A trie has one level per group, so a traversal with a budget
of one *surplus* and one *deficit* reaches every word within one edit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from photolocus.llm.batches import expand_counts

# A frequency vector is packed into one long: a leading 1 bit, followed by each group's count modulo 16.
N_GROUPS, COUNT_BITS = 15, 4
COUNT_MASK = (1 << COUNT_BITS) - 1
# Number of node or word pairs processed per chunk.
CHUNK_PAIRS = 1 << 16

# Search states, by budget used. Pairs are ordered so that their first differing count is always the surplus.
NOTHING, SURPLUS, BOTH = range(3)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shift_for_depth(depth: int | np.ndarray) -> int | np.ndarray:
    """Return the right shift, in bits, that keeps the first ``depth`` counts of a packed vector."""
    return COUNT_BITS * (N_GROUPS - depth)


def _expand_in_chunks(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // CHUNK_PAIRS)) + 1
    for chunk in np.split(np.arange(len(counts)), boundaries):
        indices, offsets = expand_counts(counts[chunk])
        yield chunk[indices], offsets


class PackedWords:
    """Words stored as one contiguous array of code points."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.letters = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths

    def vectors(self) -> np.ndarray:
        """Return each word's packed frequency vector."""
        bins = expand_counts(self.lengths)[0] * N_GROUPS + self.letters % N_GROUPS
        counts = np.bincount(bins, minlength=len(self.lengths) * N_GROUPS).reshape(
            -1, N_GROUPS
        )
        return (
            (counts & COUNT_MASK) << shift_for_depth(np.arange(1, N_GROUPS + 1))
        ).sum(axis=1) | 1 << shift_for_depth(0)


class _DirectionalWords:
    """Words in forward or reverse character order, for prefix or suffix matching."""

    def __init__(self, words: PackedWords, reverse: bool):
        word_ids, offsets = expand_counts(words.lengths)
        self.letters = (
            words.letters[words.ends[word_ids] - 1 - offsets]
            if reverse
            else words.letters
        )
        self.starts = words.starts
        self.lengths = words.lengths
        weights = np.full(words.lengths.max(), _HASH_MULTIPLIER).cumprod()
        self._sums = np.append(np.uint64(0), np.cumsum(self.letters * weights[offsets]))

    def keys(
        self, words: np.ndarray, prefix_lengths: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Build keys from leaf ids and word prefix hashes. Keys sort by leaf to improve lookup locality."""
        hashes = (
            self._sums[self.starts[words] + prefix_lengths]
            - self._sums[self.starts[words]]
        )
        return leaves << 32 | (hashes >> np.uint64(32)).astype(np.int64)

    def n_common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of each pair of words."""
        prefix_lengths = np.zeros(len(left), np.int64)
        limits = np.minimum(self.lengths[left], self.lengths[right])
        active, offset = np.arange(len(left)), 0
        while len(active := active[offset < limits[active]]):
            left_chars, right_chars = (
                self.letters[self.starts[words[active]] + offset]
                for words in (left, right)
            )
            active, offset = active[left_chars == right_chars], offset + 1
            prefix_lengths[active] = offset
        return prefix_lengths


class _TrieLevel(NamedTuple):
    """One trie level: each node's first child index and bitmask of child counts, and each child's count."""

    first_children: np.ndarray
    masks: np.ndarray
    counts: np.ndarray


class FrequencyForest:
    """One trie per run of equal ``roots``, numbered consecutively from 0. ``vectors`` must be sorted within a run."""

    def __init__(self, roots: np.ndarray, vectors: np.ndarray, words: PackedWords):
        self._levels, nodes = [], roots
        for depth in range(1, N_GROUPS + 1):
            counts = vectors >> shift_for_depth(depth) & COUNT_MASK
            is_new = np.diff(nodes << COUNT_BITS | counts, prepend=-1) != 0
            first_children = np.flatnonzero(np.diff(nodes[is_new], prepend=-1))
            masks = np.add.reduceat(1 << counts[is_new], first_children)
            self._levels.append(_TrieLevel(first_children, masks, counts[is_new]))
            nodes = np.cumsum(is_new) - 1
        self._leaves, self._words = nodes, words

    def leaf_pairs(
        self, left: np.ndarray, right: np.ndarray, state: int
    ) -> Iterator[tuple]:
        """Traverse root pairs depth-first, yielding all leaf pairs within the edit budget and their search state."""
        stack = [(0, left, right, state)]
        while stack:
            depth, left, right, state = stack.pop()
            if len(left) > CHUNK_PAIRS:
                halves = zip(
                    np.array_split(left, 2), np.array_split(right, 2), strict=True
                )
                stack += [(depth, *half, state) for half in halves]
            elif depth == N_GROUPS:
                yield left, right, state
            else:
                stack += [
                    (depth + 1, *step)
                    for step in self._steps(self._levels[depth], left, right, state)
                ]

    @staticmethod
    def _steps(
        level: _TrieLevel, left: np.ndarray, right: np.ndarray, state: int
    ) -> Iterator[tuple]:
        """Yield child pairs whose counts are equal or differ within the remaining budget, with their next state."""
        pairs, offsets = expand_counts(
            np.bitwise_count(level.masks[left]).astype(np.int64)
        )
        left_children = level.first_children[left][pairs] + offsets
        right = right[pairs]
        counts = level.counts[left_children]
        masks = level.masks[right]
        transitions = {NOTHING: [(-1, SURPLUS)], SURPLUS: [(1, BOTH)], BOTH: []}[state]
        for delta, next_state in [(0, state), *transitions]:
            bits = 1 << (counts + delta & COUNT_MASK)
            if len(hits := np.flatnonzero(masks & bits)):
                right_children = level.first_children[right[hits]] + np.bitwise_count(
                    masks[hits] & bits[hits] - 1
                )
                yield left_children[hits], right_children, next_state

    def near_pairs(
        self, left: np.ndarray, right: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple]:
        """Yield distinct word pairs one edit apart under the root pairs, with the edit position in the first word.

        One edit leaves either the first or the last half of the longer word unchanged. Leaves are joined on those
        halves to avoid comparing all their anagrams, and the candidates are then verified character by character.
        """
        lengths = self._words.lengths
        word_ids = np.arange(len(self._leaves))
        views = [_DirectionalWords(self._words, reverse) for reverse in (False, True)]
        keys = [view.keys(word_ids, lengths // 2, self._leaves) for view in views]
        key_indexes = [(np.sort(key), np.argsort(key)) for key in keys]
        for leaves, words, state in self._visits(left, right, states):
            longer_lengths = lengths[words] + (state == SURPLUS)
            for view, (sorted_keys, order) in zip(views, key_indexes, strict=True):
                probe_keys = view.keys(words, longer_lengths // 2, leaves)
                starts = np.searchsorted(sorted_keys, probe_keys)
                hits = np.flatnonzero(
                    sorted_keys.take(starts, mode="clip") == probe_keys
                )
                for hit_indices, offsets in _expand_in_chunks(
                    sorted_keys.searchsorted(probe_keys[hits], "right") - starts[hits]
                ):
                    probe_indices = hits[hit_indices]
                    longer, shorter = (
                        order[starts[probe_indices] + offsets],
                        words[probe_indices],
                    )
                    is_candidate = (
                        lengths[longer] == longer_lengths[probe_indices]
                    ) & ((state != NOTHING) | (longer < shorter))
                    longer, shorter = longer[is_candidate], shorter[is_candidate]
                    prefix_lengths, suffix_lengths = (
                        direction.n_common(longer, shorter) for direction in views
                    )
                    is_first_match = (prefix_lengths >= lengths[longer] // 2) == (
                        view is views[0]
                    )
                    is_match = is_first_match & (
                        prefix_lengths + suffix_lengths >= lengths[longer] - 1
                    )
                    yield longer[is_match], shorter[is_match], prefix_lengths[is_match]

    def _visits(
        self, left: np.ndarray, right: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple]:
        """Expand the leaf pairs within the edit budget into chunks of (left leaves, right words, search state)."""
        leaf_sizes = np.bincount(self._leaves)
        leaf_starts = np.cumsum(leaf_sizes) - leaf_sizes
        for initial in (NOTHING, SURPLUS, BOTH):
            for left_leaves, right_leaves, state in self.leaf_pairs(
                left[states == initial], right[states == initial], initial
            ):
                for pairs, offsets in _expand_in_chunks(leaf_sizes[right_leaves]):
                    yield left_leaves[pairs], leaf_starts[
                        right_leaves[pairs]
                    ] + offsets, state
