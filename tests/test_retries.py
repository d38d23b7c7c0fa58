"""Tests that results are unchanged when a retried task receives its rows in a different order."""

from photolocus.operators.joins import bucketed_join, salted_join
from photolocus.sources.buckets import write_bucketed
from tests.support import assert_same_rows, inject_task_failures


def test_skewed_joins_match_plain_join_after_task_retries(spark, nothing_fits):
    skewed_df = spark.range(0, 400, 1, 4).selectExpr(
        "if(id % 3 = 0, id % 50, 7) AS key", "id % 100 AS value"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS partner")
    bucketed_lookup = write_bucketed(
        inject_task_failures(lookup_df.repartition(2, "key")), "key", 2
    )
    assert_same_rows(
        salted_join(inject_task_failures(skewed_df), lookup_df, ["key"]),
        skewed_df.join(lookup_df, "key"),
    )
    assert_same_rows(
        bucketed_join(inject_task_failures(skewed_df), bucketed_lookup, "key", 400),
        skewed_df.join(lookup_df, "key"),
    )
