"""Joins and unions of photo tables, including joining metadata to coordinates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.functions.geo import POINT_COLUMNS
from photolocus.operators.dedup import keep_last


def join_coordinates(coordinates: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join coordinates and metadata on ``photo_id``. Duplicate keys fan out and unmatched rows are dropped.

    Adaptive query execution handles skewed keys on either side of an inner join.
    """
    return coordinates.join(metadata, "photo_id")


def left_join_metadata(ground_truth: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join like :func:`join_coordinates`, but keep unmatched ground truth rows with null metadata.

    Spark cannot split a skewed key on the right side of a left join, so this adds a null metadata row for each
    unmatched photo and uses an inner join instead.
    """
    unmatched_ids = (
        ground_truth.select("photo_id")
        .distinct()
        .join(metadata.select("photo_id").distinct(), "photo_id", "left_anti")
    )
    return join_coordinates(
        ground_truth, metadata.unionByName(unmatched_ids, allowMissingColumns=True)
    )


def join_latest_records(coordinates: DataFrame, metadata: DataFrame) -> DataFrame:
    """Deduplicate both inputs by ``photo_id``, keeping the highest ``record_no``, then inner join them."""
    latest_coordinates, latest_metadata = (
        keep_last(df, ["photo_id"], ["record_no"]).drop("record_no")
        for df in (
            coordinates.select("photo_id", *POINT_COLUMNS, "record_no"),
            metadata,
        )
    )
    return join_coordinates(latest_coordinates, latest_metadata)


def union_tables(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the tables by column name, recording each row's source table in ``label_column``."""
    labelled = [
        table.select(F.lit(name).alias(label_column), "*")
        for name, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def compute_user_overlap(test: DataFrame, train: DataFrame) -> DataFrame:
    """Count test rows, training rows and their pairs for each user in both sets, without materialising the pairs."""
    test_counts = test.groupBy("user_id").agg(F.count("*").alias("n_test"))
    train_counts = train.groupBy("user_id").agg(F.count("*").alias("n_train"))
    return test_counts.join(train_counts, "user_id").withColumn(
        "n_pairs", F.col("n_test") * F.col("n_train")
    )
