"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from photolocus.llm import jobs, line_dedup
from photolocus.operators.joins import MAX_SLICE_PAIRS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import get_physical_plan, run_concurrently

N_BUCKETS = 256


def make_near_duplicate_lines(n_documents: int) -> list[tuple]:
    """Generate documents by lightly editing base lines of varied length, so many pairs are near the threshold."""
    rng = random.Random(3)
    base_lines = [
        prose(n_words, seed=n_words).split()
        for n_words in (1, 4, 5, 6, 10, 20, 55, 62, 130, 400)
    ]

    def perturb(words: list[str]) -> str:
        edit_rate = rng.random() * 0.25
        retained_words = [word for word in words if rng.random() > edit_rate]
        return " ".join(
            retained_words
            + [
                f"new{rng.randrange(300)}"
                for _ in words
                if rng.random() < edit_rate / 2
            ]
        )

    return [
        (doc_id, "\n".join(perturb(rng.choice(base_lines)) for _ in range(5)))
        for doc_id in range(n_documents)
    ]


def brute_force(rows: list[tuple], threshold: str = "0.8") -> list[tuple]:
    seen_word_sets = []
    results = {}
    min_jaccard = Fraction(threshold)
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            if words := set(line.encode().split()):
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in seen_word_sets
                )
                if any(
                    n * min_jaccard.denominator >= (total - n) * min_jaccard.numerator
                    for n, total in overlaps
                ):
                    removed_indices.append(i)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed_indices else text,
            removed_indices,
        )
    return [results[row] for row in rows]


CASES = {
    "loose": (make_near_duplicate_lines(120) + EDGE_CASE_DOCUMENTS, "0.5"),
    "usual": (make_near_duplicate_lines(120) + EDGE_CASE_DOCUMENTS, "0.8"),
    "equal sets": (make_near_duplicate_lines(120), "1"),
    "empty table": ([], "0.8"),
}


@pytest.fixture(scope="module")
def reports(spark) -> dict:
    def run_case(case: str) -> list[tuple]:
        rows, threshold = CASES[case]
        return sort_rows(
            line_dedup.report_removed_lines(
                documents(spark, rows), float(threshold), N_BUCKETS
            )
        )

    return run_concurrently(run_case, CASES)


def test_job_matches_brute_force_without_python_udfs(spark):
    result_df = jobs.deduplicated_lines(spark, get_sample_dir())
    assert sort_rows(result_df) == sort_rows(
        brute_force(read_sample_rows("documents", "doc_id", "text"))
    )
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("case", CASES)
def test_near_duplicates_and_edge_cases_match_brute_force(reports, case):
    assert reports[case].result() == sort_rows(brute_force(*CASES[case]))


def test_tokens_over_slice_pair_limit_are_excluded_from_unsliced_join(spark):
    # Both tokens have the frequency level for 10,000 occurrences; the second is one posting over the limit.
    at_limit_token = 18 << 25
    hot_token = (18 << 25) + 1
    prefix_expr = f"array(if(id < 10000, {at_limit_token}, {hot_token})) AS prefix"
    lines_df = spark.range(20_001).selectExpr(
        "id AS line_id", "1 AS size", "0L AS bitmap", "0L AS half_bitmap", prefix_expr
    )
    unsliced, sliced = (
        sort_rows(df.groupBy("token").count())
        for df in line_dedup._split_hot_token_postings(lines_df)
    )
    assert (unsliced, sliced) == (
        [(at_limit_token, 10_000)],
        [(hot_token, 10_001)],
    ) and 10_000**2 <= MAX_SLICE_PAIRS


def test_matches_brute_force_with_hot_tokens_and_broadcast_disabled(
    spark, nothing_fits
):
    rows = make_near_duplicate_lines(40) + [
        (100 + i, f"{prose(30, seed=9)} copy{i}\nshared footer") for i in range(60)
    ]
    assert sort_rows(
        line_dedup.report_removed_lines(documents(spark, rows), 0.8, N_BUCKETS)
    ) == sort_rows(brute_force(rows))


def test_removes_duplicate_lines_and_preserves_columns(spark):
    rows = [
        (1, "a b c d\n\nfirst only\nfirst only"),
        (2, "d c b a e\n\na b c x"),
        (3, "a b c d e f\n "),
        (4, None),
        (None, "first\tonly\nlast"),
    ]
    df = documents(spark, rows)
    deduped_df = line_dedup.remove_duplicate_lines(df, 0.8, N_BUCKETS)
    assert deduped_df.columns == df.columns
    assert sort_rows(deduped_df.select("doc_id", "text", "line")) == [
        (1, "a b c d\n\nfirst only", "extra"),
        (2, "\na b c x", "extra"),
        (4, None, "extra"),
        (None, "last", "extra"),
    ]


def test_large_near_duplicate_group_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    rows = [(i, f"{prose(40, seed=2)} copy{i}") for i in range(1000)]
    assert (
        line_dedup.find_duplicate_lines(documents(spark, rows), 0.8, N_BUCKETS).count()
        == 999
    )
    assert sum(pair_counts) < 2000


def test_rarity_table_is_not_copied_into_rows_and_postings_are_shuffled_once(
    spark, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    configure("spark.sql.adaptive.enabled", "false")
    plans, original_store = [], line_dedup.store
    for name in ("store", "checkpoint"):
        monkeypatch.setattr(
            line_dedup,
            name,
            lambda df: plans.append(get_physical_plan(df)) or original_store(df),
        )
    line_dedup.find_duplicate_lines(
        documents(spark, make_near_duplicate_lines(3)), 0.8, N_BUCKETS
    )
    (semi_join_plan,) = [plan for plan in plans if "LeftSemi" in plan]
    assert (
        "AS rarity" not in plans[0]
        and semi_join_plan.count("hashpartitioning(token") == 1
    )
