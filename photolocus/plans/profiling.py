"""Data profiling jobs for exploring photos and tags before running the larger jobs."""

from pyspark.sql import DataFrame, SparkSession

from photolocus.functions.geo import POINT_COLUMNS
from photolocus.operators import merging, profiling, tag_statistics
from photolocus.sources.tables import PHOTO_COLUMNS, PHOTO_TABLES, Workspace


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and non-null values in every column of the photo tables."""
    data = Workspace(spark, data_dir)
    return merging.union_tables(
        {name: profiling.profile_columns(data.table(name)) for name in PHOTO_TABLES},
        "table_name",
    )


def point_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos per shard whose coordinates are missing, swapped, out of range, at (0, 0) or plausible."""
    return profiling.profile_point_quality(
        Workspace(spark, data_dir).training_photos(*POINT_COLUMNS, "shard"), by="shard"
    )


def preview_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and the last five training photos."""
    return profiling.preview(
        Workspace(spark, data_dir).table("train_photos").select(PHOTO_COLUMNS)
    )


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with both test and training photos, and count the test-training pairs per user."""
    data = Workspace(spark, data_dir)
    return merging.compute_user_overlap(
        data.table("test_photos"), data.table("train_photos")
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of training photos, users, tags, terms and locations."""
    return profiling.distinct_counts(Workspace(spark, data_dir).table("train_photos"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, tags and locations per shard and overall, in one pass."""
    return profiling.approx_distinct_counts(
        Workspace(spark, data_dir).table("train_photos"), by="shard"
    )


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag and rank all tags by frequency."""
    return tag_statistics.tag_counts(
        Workspace(spark, data_dir).training_photos("photo_tags")
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find stop word candidates: tags that account for at least 0.1% of all occurrences."""
    return tag_statistics.approx_frequent_tags(
        Workspace(spark, data_dir).table("train_photos")
    )


def first_seen_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 1,000 distinct tags in order of first occurrence."""
    return tag_statistics.first_seen_tags(
        Workspace(spark, data_dir).table("train_photos")
    )


def machine_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machine tag keys in use, to show what token-level cleaning will drop."""
    return tag_statistics.machine_tag_usage(
        Workspace(spark, data_dir).training_photos("user_id", "photo_tags")
    )
