"""Tests for jobs run with an empty training set."""

import pyarrow.parquet as pq
import pytest

from photolocus.plans import profiling
from photolocus.sources.tables import SCHEMAS
from tests.support import read_table, to_sorted_tuples


@pytest.fixture(scope="module")
def untrained_dir(data_dir, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("untrained")
    for name in SCHEMAS:
        table = read_table(data_dir, name)
        pq.write_table(
            table[:0] if name == "train_photos" else table,
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def test_approximate_aggregates_handle_empty_input(spark, untrained_dir):
    assert to_sorted_tuples(profiling.approx_frequent_tags(spark, untrained_dir)) == []
    assert to_sorted_tuples(profiling.approx_distinct_counts(spark, untrained_dir)) == [
        ("all", 0, 0, 0, 0)
    ]
