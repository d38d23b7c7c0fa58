"""Tests for tag-based location prediction on variants of the input tables."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from photolocus.plans import images
from photolocus.plans.text import build_tag_space
from photolocus.sources.tables import Workspace
from tests.support import get_physical_plan, read_table, to_sorted_tuples


def test_each_test_set_reuses_bucketed_term_counts_without_shuffle(spark, data_dir):
    tag_space = build_tag_space(Workspace(spark, data_dir))
    for test_set in (1, 2):
        vectors_df = tag_space.narrowed(F.col("test_set") == test_set).train_vectors
        plan = get_physical_plan(vectors_df)
        assert sorted(vectors_df.inputFiles()) == sorted(tag_space.train.inputFiles())
        assert (
            "Bucketed: true" in plan
            and "hashpartitioning" not in plan
            and "regexp" not in plan
        )
