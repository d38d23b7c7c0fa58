"""Test spelling variant grouping against brute-force pairwise word comparison."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from photolocus.llm import frequency_tries, jobs, spelling
from photolocus.llm.frequency_tries import NOTHING, FrequencyForest, PackedWords
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    mismatch_index = next(
        (i for i, letter in enumerate(shorter) if letter != longer[i]), len(shorter)
    )
    return longer[:mismatch_index] + longer[mismatch_index + 1 :] == shorter


def reference_tokenize(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force(
    occurrences: list[str], min_length: int = 7, min_count: int = 2
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        a: [b for b in counts if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b)]
        for a in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def random_words(seed: int, n: int, alphabet: str, lengths: range) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)}
    )


def make_occurrences_df(spark, words: list[str | None]):
    return make_df(spark, [(word,) for word in words], "word string")


def test_job_matches_brute_force(spark):
    expected = brute_force(
        [
            word
            for (text,) in read_sample_rows("documents", "text")
            for word in reference_tokenize(text)
        ]
    )
    assert any(row[1] for row in expected)
    assert sort_rows(jobs.spelling_variants(spark, get_sample_dir())) == sort_rows(
        expected
    )


def test_chains_ties_and_frequency_ratios_match_hand_computed_results(spark):
    counts = {
        "harbours": 2000,
        "harbors": 200,
        "harbots": 20,
        "harbits": 2,
        "harbourz": 201,
    }
    counts |= {
        "abcdefg": 2,
        "abcdefé": 20,
        "abcdefz": 20,
        "harbor": 5000,
        "harbourx": 1,
    }
    variants_df = spelling.group_variants(
        make_occurrences_df(spark, [None, None, *Counter(counts).elements()])
    )
    assert sort_rows(variants_df) == [
        ("abcdefg", "abcdefz", "abcdefz", 2, 2, 20),
        ("abcdefz", None, "abcdefz", 20, 2, None),
        ("abcdefé", None, "abcdefé", 20, 2, None),
        ("harbits", "harbots", "harbours", 2, 1, 20),
        ("harbors", "harbours", "harbours", 200, 2, 2000),
        ("harbots", "harbors", "harbours", 20, 2, 200),
        ("harbours", None, "harbours", 2000, 2, None),
        ("harbourz", None, "harbourz", 201, 1, None),
    ]


def test_anagrams_and_extreme_word_lengths_match_brute_force_with_small_tries(
    spark, nothing_fits
):
    # "a" and "p" share a letter group, and each group's count wraps to zero at 16.
    words = ["".join(letters) for letters in permutations("abcde")] + random_words(
        1, 300, "apb日🙂", range(6)
    )
    words += ["x" * n for n in (15, 16, 17, 31, 32, 20_000, 20_001)]
    words += ["x" * 15 + "y", "x" * 9_000 + "y" + "x" * 11_000]
    occurrences = [
        word for i, word in enumerate(words) for _ in range(1 + 12 * (i % 7 == 0))
    ]
    variants_df = spelling.group_variants(
        make_occurrences_df(spark, occurrences),
        min_length=0,
        min_count=1,
        trie_words=40,
    )
    assert sort_rows(variants_df) == sort_rows(brute_force(occurrences, 0, 1))


def test_trie_size_is_bounded_with_many_anagrams(spark):
    words_df = make_df(
        spark,
        [("".join(letters), 2) for letters in permutations("abcdefg")],
        "word string, n long",
    )
    sizes_df = (
        spelling.shards(words_df, trie_words=200).groupBy("shard", "slice").count()
    )
    assert sizes_df.filter("count > 300").isEmpty()


def test_extracts_words_from_entire_text(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "ÉCOLIÈRES x×y÷zÿāb " * 3 + "LastWord")]
    expected = [
        (doc_id, word)
        for doc_id, text in rows
        for word in reference_tokenize(text)
        if len(word) >= 3
    ]
    assert sort_rows(spelling.extract_words(documents(spark, rows), 3)) == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_invalid_min_ratio(spark):
    variants_df = spelling.group_variants(spelling.extract_words(documents(spark, [])))
    assert (
        variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants_df.isEmpty()
    )
    with pytest.raises(ValueError, match="min_ratio"):
        spelling.group_variants(variants_df, min_ratio=1)


def test_search_returns_exactly_the_leaf_pairs_within_edit_budget(monkeypatch):
    monkeypatch.setattr(frequency_tries, "CHUNK_PAIRS", 50)
    words = pa.array(random_words(2, 600, "abcdef", range(3, 7)))
    words = words.take(np.argsort(PackedWords(words).vectors()))
    vectors = PackedWords(words).vectors()
    root = np.zeros(1, int)
    forest = FrequencyForest(np.zeros(len(words), int), vectors, PackedWords(words))
    leaf_pairs = [
        pair
        for left, right, _ in forest.leaf_pairs(root, root, NOTHING)
        for pair in zip(left, right)
    ]
    counts = np.unique(vectors)[:, None] >> np.arange(0, 60, 4) & 15
    surplus = np.maximum(counts[:, None] - counts, 0).sum(axis=2)
    assert (
        sorted(map(sorted, leaf_pairs))
        == np.argwhere(np.triu((surplus <= 1) & (surplus.T <= 1))).tolist()
    )
