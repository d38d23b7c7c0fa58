"""Test that operators that assign row IDs are deterministic when retried tasks see rows in a different order."""

import numpy as np

from photolocus.llm import line_dedup
from photolocus.llm.minhash import MinHash
from photolocus.llm.vector_codes import ProductQuantizer
from tests.llm import test_line_dedup, test_minhash, test_vector_codes
from tests.llm.corpus import documents, make_df, sort_rows
from tests.support import inject_task_failures


def test_line_deduplication_is_deterministic_under_retries(spark):
    rows = test_line_dedup.make_near_duplicate_lines(30)
    report_df = line_dedup.report_removed_lines(
        inject_task_failures(documents(spark, rows)), rarity_buckets=256
    )
    assert sort_rows(report_df) == sort_rows(test_line_dedup.brute_force(rows))


def test_minhash_groups_are_deterministic_under_retries(spark):
    groups_df = MinHash().groups(
        inject_task_failures(documents(spark, test_minhash.NEAR_DUPLICATES))
    )
    assert sort_rows(groups_df) == sort_rows(
        test_minhash.brute_force(test_minhash.NEAR_DUPLICATES, 5)
    )


def test_codebooks_are_deterministic_under_retries(spark):
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(
            np.random.default_rng(0).normal(size=(200, 8)).tolist()
        )
    ]
    quantizer = ProductQuantizer.fit(
        inject_task_failures(make_df(spark, rows, test_vector_codes.SCHEMA))
    )
    assert quantizer.sha256() == test_vector_codes.brute_force(rows)[0][-1]
