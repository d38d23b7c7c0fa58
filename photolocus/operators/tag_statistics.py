"""Tag usage statistics by frequency and location."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, task_salt
from photolocus.functions.geo import POINT_COLUMNS
from photolocus.functions.tags import machine_tag_kind, split_tags
from photolocus.operators.ranking import top_n_rows, add_row_numbers, top_k_per_group


def _explode_tags(photos: DataFrame, *keep_columns: str) -> DataFrame:
    return photos.select(
        *keep_columns, F.explode(split_tags("photo_tags")).alias("tag")
    )


def tag_counts(photos: DataFrame) -> DataFrame:
    """Return each tag's ``n_uses``, counted by exact match, and its ``rank_no`` by descending count."""
    counts = _explode_tags(photos).groupBy("tag").agg(F.count("*").alias("n_uses"))
    return add_row_numbers(counts, [F.desc("n_uses"), "tag"], "rank_no")


def tag_totals(photos: DataFrame, by: str) -> DataFrame:
    """Count tagged photos, tag uses and distinct tags for each value of ``by``."""
    tags = photos.select(
        by, F.posexplode(split_tags("photo_tags")).alias("index", "tag")
    )
    return tags.groupBy(by).agg(
        F.count_if(F.col("index") == 0).alias("n_photos"),
        F.count("*").alias("n_uses"),
        F.count_distinct("tag").alias("n_tags"),
    )


def approx_frequent_tags(photos: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every tag with at least ``min_share`` of all uses, and none below half of that, using fixed-size sketches.

    One frequent-items sketch is built per task salt, and the estimates are summed. With ``m`` counters, a sketch's
    error is at most ``3.5 / m`` of its total, or twice that for a tag it omits. The error is kept below a quarter
    of ``min_share``, so a threshold of three quarters of ``min_share`` separates the two groups.
    """
    top_k = (
        f"approx_top_k(tag, {math.ceil(8 / min_share)}, {math.ceil(28 / min_share)})"
    )
    sketches = checkpoint(
        _explode_tags(photos)
        .groupBy(task_salt())
        .agg(F.expr(f"{top_k} AS top"), F.count("*").alias("n_total"))
    )
    return (
        sketches.selectExpr("inline(top) AS (tag, n_uses)")
        .groupBy("tag")
        .agg(F.sum("n_uses").alias("n_uses"))
        .withColumn("n_total", sketches.agg(F.sum("n_total")).scalar())
        .filter(F.col("n_uses") >= F.col("n_total") * (0.75 * min_share))
    )


def first_seen_tags(photos: DataFrame, n: int = 1000) -> DataFrame:
    """Return the first ``n`` distinct tags, ordered by photo id and then position, each with its first occurrence."""
    first_occurrences = (
        photos.select(
            "photo_id", F.posexplode(split_tags("photo_tags")).alias("index", "tag")
        )
        .groupBy("tag")
        .agg(
            F.min(F.struct("photo_id", (F.col("index") + 1).alias("tag_no"))).alias(
                "first"
            )
        )
        .select("tag", "first.*")
    )
    return top_n_rows(first_occurrences, ["photo_id", "tag_no"], n, "seen_no").select(
        "seen_no", "tag", "photo_id", "tag_no"
    )


def top_tags_per_point(photos: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` tags per point, ranked by distinct users so that one bulk uploader cannot dominate."""
    usage = (
        _explode_tags(photos, *POINT_COLUMNS, "user_id")
        .groupBy(*POINT_COLUMNS, "tag")
        .agg(
            F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_photos")
        )
    )
    ranked = top_k_per_group(
        usage, POINT_COLUMNS, [F.desc("n_users"), F.desc("n_photos"), "tag"], k
    )
    return ranked.select(*POINT_COLUMNS, "rank_no", "tag", "n_users", "n_photos")


def machine_tag_usage(photos: DataFrame) -> DataFrame:
    """Count uses and distinct users of each machine tag key, such as ``geo:lat`` or ``iso``, by kind."""
    tag = F.lower("tag")
    return (
        _explode_tags(photos.filter(F.col("photo_tags").contains("=")), "user_id")
        .select(
            "user_id",
            machine_tag_kind(tag).alias("tag_kind"),
            F.substring_index(tag, "=", 1).alias("tag_key"),
        )
        .filter(F.col("tag_kind").isNotNull())
        .groupBy("tag_kind", "tag_key")
        .agg(F.count("*").alias("n_uses"), F.count_distinct("user_id").alias("n_users"))
    )
