"""Test SimHash grouping against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from photolocus.llm import bk_trees, jobs, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    prose,
    get_sample_dir,
    read_sample_rows,
)

# Each text in this chain is slightly longer than the previous one, so only neighbours match directly.
CHAINED_DUPLICATES = [(i, prose(600 + 3 * i, seed=5)) for i in range(120)]
ROWS = (
    CHAINED_DUPLICATES
    + [(200 + i, "One text\tCOPIED over and over") for i in range(70)]
    + EDGE_CASE_DOCUMENTS
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    results = []
    for group in groups:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints, strict=True)
            if value in group
        ]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results += [(doc_id, value, canonical_id) for doc_id, value in members]
    return results


def make_similar_fingerprints(n: int) -> np.ndarray:
    """Generate up to n distinct fingerprints with small pairwise Hamming distances."""
    bit_flips = np.random.default_rng(0).random((n, 64)) < 0.04
    return np.unique(np.packbits(bit_flips, axis=1).view(np.int64))


def test_job_matches_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    ]
    assert sort_rows(jobs.simhash_groups(spark, get_sample_dir())) == sort_rows(
        expected_hex
    )


def test_duplicates_and_edge_cases_match_brute_force_with_small_trees(spark):
    expected = brute_force(ROWS)
    assert len({value for _, value, canonical_id in expected if canonical_id == 0}) > 2
    actual = simhash.near_duplicate_groups(
        documents(spark, ROWS), tree_size=8
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_group(spark, nothing_fits):
    docs_df = documents(spark, ROWS)
    deduplicated_df = simhash.remove_near_duplicates(docs_df)
    expected = {
        (doc_id, value)
        for doc_id, value, canonical_id in brute_force(ROWS)
        if doc_id == canonical_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_splitting_oversized_shards_keeps_similar_pairs_colocated(spark):
    fingerprints = make_similar_fingerprints(400).tolist()
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    shards = [
        set(row.members)
        for row in simhash.shards(fingerprints_df, 2, tree_size=60).collect()
    ]
    similar_pairs = [
        {a, b}
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert max(map(len, shards)) <= 60 and all(
        any(pair <= shard for shard in shards) for pair in similar_pairs
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_radius_search_matches_brute_force_within_each_tree(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "MAX_VISITS", 100)
    fingerprints = make_similar_fingerprints(300)
    forest = bk_trees.BkForest(fingerprints, np.array([1, 99, len(fingerprints) - 100]))
    actual = sorted(
        pair
        for block in forest.pairs_within(radius)
        for pair in zip(*block, strict=True)
    )
    tree_ids = np.searchsorted([1, 100], np.arange(len(fingerprints)), "right")
    is_match = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    ) & (tree_ids[:, None] == tree_ids)
    assert actual == sorted(zip(*np.nonzero(np.tril(is_match, -1)), strict=True))


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
