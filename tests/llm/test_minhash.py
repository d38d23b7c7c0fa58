"""Test MinHash grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from photolocus.llm import jobs, similarity_sketches
from photolocus.llm.minhash import MinHash
from photolocus.llm.similarity_sketches import Banding, minhash_signature
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    get_sample_dir,
    read_sample_rows,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


# Sliding windows over one text match only their neighbours; edited copies fall on both sides of the threshold.
CHAINED_DUPLICATES = [
    (i, " ".join(f"c{word}" for word in range(8 * i, 8 * i + 100))) for i in range(30)
]
NEAR_DUPLICATES = [
    (100 + i, apply_random_edits(prose(200, seed=3), i % 9, seed=i)) for i in range(90)
]
EXACT_DUPLICATES = [
    (
        300 + i,
        ["One text\tCOPIED over and over", "one text copied OVER and over "][i % 2],
    )
    for i in range(70)
]
SINGLE_WORDS = [(400, "Word"), (401, "word"), (402, "É"), (403, "é"), (None, "word")]
ROWS = (
    CHAINED_DUPLICATES
    + NEAR_DUPLICATES
    + EXACT_DUPLICATES
    + SINGLE_WORDS
    + EDGE_CASE_DOCUMENTS
)


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets, groups = [
        reference_shingles(text, shingle_size) for _, text in rows
    ], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    memberships = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows, strict=True)
        if doc_id is not None
    ]
    canonical_ids = dict(sorted(memberships, reverse=True))
    return [
        (
            doc_id,
            len(shingles),
            canonical_ids.get(group),
            doc_id == canonical_ids.get(group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True)
    ]


def test_job_matches_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"), 2)
    assert not all(is_kept for *_, is_kept in expected)
    assert sort_rows(jobs.minhash_groups(spark, get_sample_dir())) == sort_rows(
        expected
    )


def test_duplicates_and_edge_cases_match_brute_force_with_small_blocks(spark):
    expected = brute_force(ROWS, 5)
    assert 2 < len({canonical_id for _, _, canonical_id, _ in expected[30:120]}) < 80
    assert sort_rows(
        MinHash(block_shingles=4000).groups(documents(spark, ROWS))
    ) == sort_rows(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d", "v w x y z 1 2 3 4", "v w x y z 1 2", "", ""]
    groups_df = MinHash(shingle_words=1).groups(documents(spark, enumerate(texts)))
    assert [row[2:] for row in sort_rows(groups_df)] == [
        (0, True),
        (0, False),
        (2, True),
        (3, True),
        (4, True),
        (5, True),
    ]


def test_deduplication_keeps_one_full_row_per_group(spark, nothing_fits):
    docs_df = documents(spark, ROWS)
    deduplicated_df = MinHash().remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row, (*_, is_kept) in zip(ROWS, brute_force(ROWS, 5), strict=True)
        if is_kept
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(expected)


def test_comparisons_per_document_are_bounded_in_large_buckets(spark):
    """Neither 600 near-duplicates nor 600 documents sharing a passage trigger an all-pairs comparison."""
    n_pairs = spark.sparkContext.accumulator(0)

    class CountingMinHash(MinHash):
        def _link(self, cell):
            n_pairs.add(int(cell["asks"].to_numpy().sum()) * len(cell))
            return super()._link(cell)

    original, passage = (
        " ".join(f"{letter}{i}" for i in range(200)) for letter in "op"
    )
    rows = [(i, apply_random_edits(original, 1, seed=i)) for i in range(600)]
    rows += [
        (i, passage + "".join(f" own{i}x{word}" for word in range(55)))
        for i in range(600, 1200)
    ]
    groups_df = CountingMinHash(shingle_words=2, block_shingles=20_000).groups(
        documents(spark, rows)
    )
    assert sort_rows(groups_df.filter("kept").select("doc_id")) == sort_rows(
        (i,) for i in [0, *range(600, 1200)]
    )
    assert 600 <= n_pairs.value < 4 * len(rows)


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    empty_df = documents(spark, [])
    assert MinHash().remove_near_duplicates(empty_df).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        MinHash(similarity=0)


@pytest.mark.parametrize("size", [1, 2, 40, 3000])
def test_signature_matches_round_by_round_reference(size):
    hashes = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    n_bins = 24
    bins = [[] for _ in range(n_bins)]
    for round_index in range(2 * n_bins):
        for mixed_hash in similarity_sketches._mix_hash(
            hashes + np.uint64(round_index * 0x9E3779B97F4A7C15 % 2**64)
        ).tolist():
            bin_index = (
                (mixed_hash % 2**32 * n_bins) >> 32
                if round_index < n_bins
                else round_index - n_bins
            )
            bins[bin_index].append(round_index << 32 | mixed_hash >> 32)
    assert minhash_signature(hashes, n_bins).tolist() == [
        min(values) for values in bins
    ]


@pytest.mark.parametrize("n_united", [5, 50, 5000])
def test_signatures_estimate_jaccard_similarity_at_any_set_size(n_united):
    unions = np.random.default_rng(0).integers(
        2**64, size=(200, n_united), dtype=np.uint64
    )
    estimates = [
        np.mean(
            minhash_signature(hashes, 400)
            == minhash_signature(hashes[: n_united * 4 // 5], 400)
        )
        for hashes in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.std(estimates) < 1.1 * np.sqrt(0.8 * 0.2 / 400)


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.99, 1])
def test_banding_meets_target_false_negative_rate(similarity):
    n_bands, bins_per_band = Banding.fit(similarity, 1e-6)
    assert (1 - similarity**bins_per_band) ** n_bands <= 1e-6
