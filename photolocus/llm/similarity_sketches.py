"""Task-local steps of MinHash deduplication: computing sketches and verifying candidate pairs on full shingle sets.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes every
shingle into one of ``t`` bins, and each bin keeps the minimum value from the earliest round that reaches it.
Round ``t + i`` puts every shingle into bin ``i``, so no bin stays empty. Two sketches match in a bin with
probability equal to their sets' Jaccard similarity, and the number of matching bins obeys Chernoff bounds even for
tiny sets. Sketching ``n`` shingles takes about ``n + t log t`` hashes, compared with ``n t`` for classic MinHash.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from photolocus.llm.batches import expand_counts

MAX_BANDS, MAX_BAND_BINS = 64, 16

_EMPTY_BIN = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)
# The increment and the multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)


def split_words(text: bytes | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A to Z."""
    return (text or b"").lower().split()


def shingle_set(words: list[bytes], shingle_words: int) -> set[bytes]:
    """Return the distinct shingles of ``shingle_words`` words. Shorter input gives one shingle, or none if empty."""
    return set(
        map(
            b" ".join,
            zip(
                *[words[start:] for start in range(min(shingle_words, len(words)))],
                strict=False,
            ),
        )
    )


def hash_shingles(shingles: set[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each shingle."""
    return np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))


def minhash_signature(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the signature of a non-empty set. Each bin holds the round that filled it, followed by 32 random bits.

    Later rounds never overwrite earlier ones, so rounds run in batches that are usually large enough to fill all bins.
    """
    signature = np.full(n_bins, _EMPTY_BIN)
    width = np.uint64(n_bins)
    rounds_per_batch = math.ceil(n_bins * (math.log(n_bins) + 1) / len(hashes))
    for start in range(0, 2 * n_bins, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * n_bins), dtype=np.uint64
        )[:, None]
        mixed = _mix_hash(hashes + rounds * _GAMMA)
        bins = np.where(
            rounds < width,
            mixed.astype(np.uint32) * width >> _HALF_WORD_BITS,
            rounds % width,
        )
        np.minimum.at(
            signature,
            bins.view(np.int64).ravel(),
            (rounds << _HALF_WORD_BITS | mixed >> _HALF_WORD_BITS).ravel(),
        )
        if signature.max() < _EMPTY_BIN:
            break
    return signature


class Banding(NamedTuple):
    """LSH banding parameters. Two texts are a candidate pair if they match in every bin of at least one band."""

    n_bands: int
    band_bins: int

    @classmethod
    def fit(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the most selective banding with a false negative rate of at most ``miss_rate`` at ``threshold``."""
        if threshold == 1:
            return cls(1, MAX_BAND_BINS)
        band_sizes = range(MAX_BAND_BINS, 0, -1)
        bandings = [
            cls(math.ceil(math.log(miss_rate) / math.log1p(-(threshold**size))), size)
            for size in band_sizes
        ]
        return next(
            (banding for banding in bandings if banding.n_bands <= MAX_BANDS),
            bandings[-1],
        )

    def buckets(self, shingles: set[bytes]) -> np.ndarray:
        """Hash each band of the set's signature to an LSH bucket. An empty set has no buckets."""
        if not shingles:
            return np.zeros(0, np.int64)
        signature = minhash_signature(
            hash_shingles(shingles), self.n_bands * self.band_bins
        )
        bin_hashes = _mix_hash(
            signature + np.arange(len(signature), dtype=np.uint64) * _GAMMA
        )
        return bin_hashes.reshape(self).sum(axis=1).view(np.int64)


class ShingleBitMatrix:
    """A bit matrix with one row per full shingle set and one column per shingle that occurs in at least two sets."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int):
        sets = [
            pa.array(shingle_set(split_words(text), shingle_words), pa.large_binary())
            for text in texts
        ]
        self.sizes = np.array([len(shingles) for shingles in sets])
        codes = pa.concat_arrays(sets).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        rows = expand_counts(self.sizes)[0][is_shared[codes]]
        columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        self._bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            self._bits.ravel(),
            rows * self._bits.shape[1] + columns // 64,
            (1 << columns % 64).view(np.uint64),
        )

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity with ``row`` is at least ``threshold``."""
        intersection_sizes = np.bitwise_count(
            self._bits[candidates] & self._bits[row]
        ).sum(axis=1, dtype=np.int64)
        union_sizes = self.sizes[candidates] + self.sizes[row] - intersection_sizes
        return candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]


def find_spanning_edges(
    matrix: ShingleBitMatrix,
    buckets: np.ndarray,
    groups: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield edges that connect the ``groups`` of all similar query and target rows that share a bucket.

    Rows whose groups are already connected are not compared, so there are fewer edges than groups.
    """
    groups = groups.copy()
    for query in queries:
        unconnected = targets[groups[targets] != groups[query]]
        candidates = unconnected[(buckets[unconnected] == buckets[query]).any(axis=1)]
        if len(
            matched_groups := np.unique(
                groups[matrix.similar(query, candidates, threshold)]
            )
        ):
            yield from ((group, groups[query]) for group in matched_groups)
            groups[np.isin(groups, matched_groups)] = groups[query]
