"""Per-task operations for multi-index hashing: encoding vectors and probing the hash tables of one cell.

A code is a row of 64-bit words, each holding the sign bits after a rotation learned by iterative quantisation (ITQ;
Gong and Lazebnik). Codes are split into substrings, each with its own hash table. By the pigeonhole principle, a code
within a Hamming radius has at least one substring within that substring's share of the radius (Norouzi, Punjani and
Fleet), so probing those buckets finds it.
"""

import math
from typing import NamedTuple

import numpy as np

WORD_BITS = 64
ROTATION_STEPS = 30
MIN_KEY_BITS = 8


def pairwise_hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every code in ``left`` and every code in ``right``."""
    distances = np.zeros((len(left), len(right)), np.int16)
    for left_words, right_words in zip(left.T, right.T, strict=True):
        distances += np.bitwise_count(
            (left_words[:, None] ^ right_words).view(np.uint64)
        )
    return distances


class CodeBook(NamedTuple):
    """Binary quantiser that encodes a vector as the sign bits of ``(vector - centre) @ rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray) -> "CodeBook":
        """Fit a codebook that produces single-word codes."""
        return cls(sample.mean(axis=0), np.zeros((sample.shape[1], 0))).extended(
            sample, 1
        )

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]

    def extended(self, sample: np.ndarray, n_words: int) -> "CodeBook":
        """Return a codebook extended to ``n_words`` words.

        Each new word's rotation is fitted to minimise quantisation error on the normalised sample.
        """
        centred = sample - self.centre
        rotations = [self.rotation]
        norms = np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
        )
        unit_vectors = (centred / norms).astype(np.float32)
        for word in range(self.n_bits // WORD_BITS, n_words):
            correlation = np.random.default_rng(word).normal(
                size=(len(self.centre), WORD_BITS)
            )
            for _ in range(ROTATION_STEPS):
                u, _, vt = np.linalg.svd(
                    correlation.astype(np.float64), full_matrices=False
                )
                correlation = unit_vectors.T @ np.sign(
                    unit_vectors @ (u @ vt).astype(np.float32)
                )
            rotations.append(u @ vt)
        return self._replace(rotation=np.hstack(rotations))

    def for_queries(self) -> "CodeBook":
        """Return a codebook that encodes queries without centring them.

        Translating all indexed vectors equally preserves inner-product rankings, but translating the query does not.
        """
        return self._replace(centre=np.zeros_like(self.centre))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.int64
        )


class MultiIndexHashTables:
    """Hash tables for finding all ``codes`` within a Hamming ``radius``. Substrings are sized for about one bucket per code."""

    def __init__(self, codes: np.ndarray, radius: int):
        n_bits = codes.shape[1] * WORD_BITS
        key_bits = max(len(codes).bit_length(), MIN_KEY_BITS)
        self._codes = codes
        self._radius = radius
        self._key_bits = key_bits
        self._substrings = np.array_split(
            np.arange(n_bits), math.ceil(n_bits / key_bits)
        )
        n_tables = len(self._substrings)
        buckets = self.buckets(codes).ravel()
        self._rows = np.argsort(buckets) // n_tables
        self._sizes = np.bincount(buckets, minlength=n_tables << key_bits).astype(
            np.int32
        )
        self._ends = np.cumsum(self._sizes, dtype=np.int32)
        # The per-table radii sum to radius + 1 - n_tables, so a code that exceeds all of them exceeds the full radius.
        flip_masks = [
            np.flatnonzero(
                np.bitwise_count(np.arange(1 << len(bits)))
                <= (radius - table_idx) // n_tables
            )
            for table_idx, bits in enumerate(self._substrings)
        ]
        self._flips = np.concatenate(flip_masks)
        self._n_flips = list(map(len, flip_masks))

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in each table."""
        sign_bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)
        keys = np.column_stack(
            [
                sign_bits[:, bits] @ (1 << np.arange(len(bits)))
                for bits in self._substrings
            ]
        )
        return keys | np.arange(len(self._substrings)) << self._key_bits

    def within_radius(
        self, code: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the row indices within the radius of ``code``, given its ``buckets``, and the number of postings scanned."""
        probed_buckets = buckets.repeat(self._n_flips) ^ self._flips
        sizes = self._sizes[probed_buckets]
        postings = (self._ends[probed_buckets] - np.cumsum(sizes)).repeat(sizes)
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[self._rows[postings + np.arange(len(postings))]] = True
        rows = np.flatnonzero(is_candidate)
        return rows[
            pairwise_hamming(code[None], self._codes.take(rows, axis=0))[0]
            <= self._radius
        ], len(postings)
