"""Tests for skew-resistant joins, row numbering and medians, which spread a hot key across tasks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from photolocus.operators import partial_sums, ranking
from photolocus.operators.joins import (
    BROADCAST_BYTES_CONF,
    Lookup,
    fits_broadcast,
    salt_skewed_keys,
)
from photolocus.operators.sampling import weighted_sample, repeated_weighted_sample
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which over half of the rows have key 0 and many share the same value."""
    return spark.range(2000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 31 END AS key",
        "double(greatest(hash(id) % 500, 0)) AS value",
    )


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that groups span multiple partitions even in small shuffles."""
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, nothing_fits, how):
    lookup_df = spark.range(70).selectExpr(
        "int(if(id < 55, 0, id - 50)) AS key", "id AS payload"
    )
    lookup = Lookup(lookup_df, "key")
    assert not lookup.is_small
    assert_same_rows(lookup.join(rows, how), rows.join(lookup_df, "key", how))


def test_salting_splits_hot_key_into_buckets_near_target_size(spark, rows):
    left, right, join_keys = salt_skewed_keys(
        rows, spark.range(31).toDF("key"), ["key"], left_rows=100, right_rows=100
    )
    assert left.groupBy(join_keys).count().agg(F.max("count")).first()[0] < 150
    assert right.filter("key > 0").count() == 30


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_salting_distributes_duplicate_rows_across_buckets(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS pin"
    )
    left, _, join_keys = salt_skewed_keys(
        skewed_df, skewed_df.distinct(), ["pin"], left_rows=100, right_rows=None
    )
    assert left.groupBy(join_keys).count().agg(F.max("count")).first()[0] <= 103


def test_repeated_weighted_samples_differ_and_favour_high_weights(rows):
    weighted_df = rows.selectExpr("id", "if(id < 100, 1000, 1) AS weight")
    sampled_df = repeated_weighted_sample(
        weighted_df, 40, 2000, ["id"], n_draws=3, weight="weight"
    )
    samples = [
        frozenset(ids)
        for _, ids in sampled_df.groupBy("draw_no").agg(F.collect_list("id")).collect()
    ]
    assert len(set(samples)) == 3 and all(
        len(ids) == 40 and len(ids & set(range(100))) > 35 for ids in samples
    )


def test_key_skewed_on_both_sides_is_salted_by_join_output_size(rows):
    left, right, join_keys = salt_skewed_keys(
        rows, rows.selectExpr("key", "id AS other"), ["key"], 5000, 5000, 40_000
    )
    bucket_counts = (
        left.join(right, join_keys).filter("key = 0").groupBy(join_keys).count()
    )
    total_pairs, max_pairs = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    assert total_pairs == rows.filter("key = 0").count() ** 2 and max_pairs < 60_000


def test_weighted_sample_favours_high_weights_and_is_unaffected_by_prefiltering(rows):
    weighted_df = rows.selectExpr("id", "if(id < 100, 1000, 1) AS weight")
    sampled_df = weighted_sample(weighted_df, 40, 2000, ["id"], weight="weight")
    assert_same_rows(
        sampled_df,
        weighted_sample(weighted_df.repartition(3), 40, 0, ["id"], weight="weight"),
    )
    assert sampled_df.count() == 40 and sampled_df.filter("id < 100").count() > 35


def test_fits_broadcast_accounts_for_array_and_string_contents(spark, configure):
    configure(BROADCAST_BYTES_CONF, "10000")
    assert fits_broadcast(
        spark.range(10).selectExpr("array(struct(repeat('x', 100) AS text)) AS items")
    )
    assert not fits_broadcast(
        spark.range(10).selectExpr("array(struct(repeat('x', 2000) AS text)) AS items")
    )


def test_row_numbers_match_unpartitioned_window(rows, many_partitions):
    order_by = [F.desc("value"), "id"]
    actual = ranking.add_row_numbers(rows, order_by, "number")
    assert actual.rdd.getNumPartitions() > 1
    assert_same_rows(
        actual,
        rows.withColumn(
            "number", F.row_number().over(Window.orderBy(*order_by)).cast("long")
        ),
    )


def test_grouped_row_numbers_match_partitioned_window(rows, many_partitions):
    non_null_df = rows.dropna()
    expected = non_null_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("key").orderBy("id")).cast("long"),
    )
    assert_same_rows(
        ranking.number_within(non_null_df, ["key"], ["id"], "number").select(
            expected.columns
        ),
        expected,
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_exact_medians_match_builtin_median(rows, many_partitions, groups):
    non_null_df = rows.dropna()
    expected = non_null_df.groupBy(*groups).agg(F.median("value").alias("median"))
    assert_same_rows(
        ranking.exact_medians(non_null_df, groups, "value", "id", "median"), expected
    )


def test_partial_sums_support_tree_aggregation(rows, many_partitions, monkeypatch):
    monkeypatch.setattr(partial_sums, "CHUNK_VALUES", 4)
    monkeypatch.setattr(partial_sums, "MAX_COLLECTED_VALUES", 10)
    monkeypatch.setattr(partial_sums, "MERGE_FAN_IN", 2)

    def sum_ids_by_last_digit(batch):
        return np.bincount(
            batch["id"].to_numpy() % 10, batch["id"].to_numpy(), 10
        ).reshape(2, 5)

    total = partial_sums.sum_over_batches(rows, sum_ids_by_last_digit, (2, 5))
    assert total.ravel().tolist() == [
        sum(range(digit, 2000, 10)) for digit in range(10)
    ]
