"""Tests for formatting large batches of long vectors as text."""

import numpy as np

from photolocus.functions.numbers import (
    format_scientific_batches,
    format_vector_scientific,
)
from photolocus.kernels.arrays import to_lists
from tests.support import to_sorted_tuples


def test_large_batch_is_formatted_in_bounded_chunks():
    scores = np.random.default_rng(0).random((500, 1000))
    chunks = list(format_scientific_batches(to_lists(scores), ","))
    assert max(chunk.nbytes for chunk in chunks) < 1 << 20
    lines = [line for chunk in chunks for line in chunk.to_pylist()]
    assert lines == [",".join(f"{score:.5e}" for score in row) for row in scores]


def test_chunked_formatting_preserves_row_alignment(spark):
    vectors_df = spark.range(200, numPartitions=1).selectExpr(
        "id", "if(id = 7, NULL, array_repeat(id / 8, 1000)) AS vector"
    )
    expected = [
        (row_id, None if row_id == 7 else ",".join([f"{row_id / 8:.5e}"] * 1000))
        for row_id in range(200)
    ]
    assert (
        to_sorted_tuples(vectors_df.select("id", format_vector_scientific("vector")))
        == expected
    )
