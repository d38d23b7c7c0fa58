"""Tests for exact deduplication against reference SQL and hand-computed results."""

import hashlib
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from photolocus.llm import exact_dedup, jobs, jobs_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    get_sample_dir,
    sha256,
)
from tests.support import assert_same_rows, get_physical_plan, read_table

ROWS = [
    (i, "hot  text" if i % 3 else f"text {i % 40}") for i in range(300, 0, -1)
] + EDGE_CASE_DOCUMENTS


def run_reference_sql(table: pa.Table) -> pa.Table:
    return (
        duckdb.connect()
        .register("documents", table)
        .sql(jobs_sql.EXACT_COPIES)
        .to_arrow_table()
    )


def test_job_matches_reference_sql(spark):
    assert_same_rows(
        jobs.exact_copies(spark, get_sample_dir()),
        run_reference_sql(read_table(get_sample_dir(), "documents")),
    )


@pytest.mark.parametrize("hot_share", [1, 0.2, 0.001])
def test_result_is_independent_of_hot_key_threshold(spark, hot_share):
    df = documents(spark, ROWS)
    assert_same_rows(
        exact_dedup.mark_duplicates(df, hot_share),
        run_reference_sql(df.select("doc_id", "text").toArrow()),
    )


def test_duplicate_groups_match_pairwise_comparison(spark):
    texts = [re.sub("[ \t-\r]+", " ", text or "") for _, text in ROWS]
    expected = []
    for i, (doc_id, _) in enumerate(ROWS):
        group_indices = [j for j, text in enumerate(texts) if text == texts[i]]
        canonical_index = min(
            group_indices, key=lambda j: (ROWS[j][0] is None, ROWS[j][0] or 0)
        )
        expected.append(
            (
                doc_id,
                ROWS[canonical_index][0],
                len(group_indices),
                canonical_index == i,
                sha256(texts[i]),
            )
        )
    assert sort_rows(
        exact_dedup.mark_duplicates(documents(spark, ROWS), 0.2)
    ) == sort_rows(expected)


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    df = documents(
        spark,
        [(2, "a\tb"), (1, "a \r\n b"), (3, "a b "), (None, "a b"), (5, None), (4, "")],
    )
    digests = {
        text: hashlib.sha256(text.encode()).hexdigest() for text in ("a b", "a b ", "")
    }
    assert sort_rows(exact_dedup.mark_duplicates(df)) == [
        (1, 1, 3, True, digests["a b"]),
        (2, 1, 3, False, digests["a b"]),
        (3, 3, 1, True, digests["a b "]),
        (4, 4, 2, True, digests[""]),
        (5, 4, 2, False, digests[""]),
        (None, 1, 3, False, digests["a b"]),
    ]


def test_remove_duplicates_preserves_columns_and_broadcasts_hot_keys(spark):
    df = documents(spark, ROWS)
    deduped_df = exact_dedup.remove_duplicates(df, hot_share=0.2)
    assert (
        deduped_df.columns == df.columns
        and "BroadcastHashJoin" in get_physical_plan(deduped_df)
    )
    expected = run_reference_sql(df.toArrow()).to_pylist()
    assert sort_rows(deduped_df.select("doc_id", "kept")) == sort_rows(
        (r["doc_id"], "extra") for r in expected if r["kept"]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_duplicates(documents(spark, [])).count() == 0


@given(st.lists(st.lists(st.integers(0, 12), min_size=1)), st.integers(1, 6))
def test_misra_gries_respects_size_and_error_bounds(batches, n_counters):
    digests = [
        pa.record_batch({"digest": [bytes([value]) for value in batch]})
        for batch in batches
    ]
    summary = [
        row
        for batch in exact_dedup.misra_gries(digests, n_counters)
        for row in batch.to_pylist()
    ]
    estimates = {row["digest"][0]: row["at_least"] for row in summary}
    counts = Counter(value for batch in batches for value in batch)
    assert len(summary) <= n_counters
    assert all(
        0 <= n - estimates.get(value, 0) <= counts.total() / n_counters
        for value, n in counts.items()
    )
