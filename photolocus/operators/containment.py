"""Drop photos whose tags are a subset of another photo's tags in the same group.

This is a set-containment join over deduplicated sets. Any superset must contain a set's rarest tag, so each set probes
only that tag's posting list, and is skipped if no larger set has the tag. One group may hold a third of all photos, so
nothing is collected per group, skewed tags are salted, and a semi join stops at the first matching superset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, store
from photolocus.functions.geo import POINT_COLUMNS
from photolocus.functions.tags import split_tags
from photolocus.operators.joins import Lookup, get_max_slice_rows, salt_skewed_keys

# Default grouping key: photos are only compared if they match on these columns.
LOCATION_USER_KEY = (*POINT_COLUMNS, "user_id")


def _find_proper_subsets(tag_sets: DataFrame) -> DataFrame:
    """Return the ids of distinct ``(photo_id, group, tags)`` sets that have a proper superset in their group."""
    # Add an empty sentinel tag to every set so that the empty set also has a posting list to probe.
    postings = tag_sets.selectExpr(
        "photo_id",
        "size(tags) AS size",
        "group",
        "explode(array_append(tags, '')) AS tag",
    )
    postings = postings.select(
        "photo_id", "size", F.xxhash64("group", "tag").alias("list")
    )
    posting_stats = postings.groupBy("list").agg(
        F.count("*").alias("n_holders"), F.max("size").alias("largest")
    )
    shared_postings = checkpoint(
        Lookup.stored(posting_stats.filter("n_holders > 1"), "list").join(postings)
    )
    probes = (
        shared_postings.filter("largest > size")
        .groupBy("photo_id", "size")
        .agg(
            F.min_by("list", F.struct("n_holders", "list")).alias("list"),
            F.count("*").alias("n_lists"),
        )
        .filter("n_lists = size + 1")
    )
    probes = checkpoint(probes.select("photo_id", "list").join(tag_sets, "photo_id"))
    probed_postings = Lookup.stored(
        probes.groupBy("list").agg(F.min(F.size("tags")).alias("smallest")), "list"
    ).join(shared_postings)
    candidates = probed_postings.filter("size > smallest").join(tag_sets, "photo_id")
    candidates = checkpoint(
        candidates.selectExpr("list", "group AS cover_group", "tags AS cover_tags")
    )

    max_slice_rows = get_max_slice_rows(tag_sets.sparkSession)
    probes, candidates, join_keys = salt_skewed_keys(
        probes, candidates, ["list"], max_slice_rows, max_slice_rows
    )
    candidates = candidates.withColumnsRenamed(
        {key: f"cover_{key}" for key in join_keys}
    )
    key_conditions = [f"{key} = cover_{key}" for key in (*join_keys, "group")]
    is_subset = [
        "size(tags) < size(cover_tags)",
        "size(array_except(tags, cover_tags)) = 0",
    ]
    return probes.join(
        candidates, F.expr(" AND ".join(key_conditions + is_subset)), "left_semi"
    ).select("photo_id")


def drop_subsumed_photos(
    photos: DataFrame, keys: Sequence[str] = LOCATION_USER_KEY
) -> DataFrame:
    """Drop photos subsumed by another with the same ``keys``. Photo ids must be unique; null keys compare equal.

    A photo subsumes another if its tags are a proper superset, or if the tags are equal and its id is lower. Tags are
    split on whitespace and compared exactly, ignoring order and duplicates. Null or blank tags are the empty set.
    """
    tags = F.sort_array(
        F.array_distinct(F.coalesce(split_tags("photo_tags"), F.array()))
    ).alias("tags")
    tag_sets = store(
        photos.groupBy(F.struct(*keys).alias("group"), tags).agg(
            F.min("photo_id").alias("photo_id")
        )
    )
    retained_ids = tag_sets.select("photo_id").join(
        _find_proper_subsets(tag_sets), "photo_id", "left_anti"
    )
    return photos.join(retained_ids, "photo_id", "left_semi").select(photos.columns)
