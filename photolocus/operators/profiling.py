"""Data profiling for photo tables: null counts, head and tail previews, and distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, task_salt
from photolocus.functions.geo import POINT_COLUMNS, is_valid_point
from photolocus.functions.tags import split_tags
from photolocus.functions.terms import tokenize
from photolocus.operators.merging import union_tables
from photolocus.operators.ranking import top_n_rows

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the total, null and non-null values of each column in a single pass."""
    non_null_counts = F.create_map(
        *[expr for name in df.columns for expr in (F.lit(name), F.count(name))]
    )
    return (
        df.agg(F.count("*").alias("n_rows"), non_null_counts.alias("filled"))
        .select("n_rows", F.explode("filled").alias("column_name", "n_filled"))
        .selectExpr("column_name", "n_rows", "n_rows - n_filled AS n_null", "n_filled")
    )


def profile_point_quality(photos: DataFrame, by: str) -> DataFrame:
    """Count photos per ``by`` value and coordinate status: missing, swapped, out_of_range, zero or plausible."""
    point_state = (
        F.when(
            F.expr(
                "latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)"
            ),
            "missing",
        )
        .when(F.expr("latitude = 0 AND longitude = 0"), "zero")
        .when(is_valid_point(), "plausible")
        .when(is_valid_point("longitude", "latitude"), "swapped")
        .otherwise("out_of_range")
    )
    return photos.groupBy(by, point_state.alias("point_state")).agg(
        F.count("*").alias("n_photos")
    )


def preview(photos: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` photos by id, numbered in ascending and descending order respectively.

    Only the id column is ranked. The full rows are then fetched with a filter that is pushed down to the scan.
    """
    ids = photos.select("photo_id").distinct()
    head_and_tail = {
        end: top_n_rows(ids, ["photo_id"], n, "row_no", ascending=end == "head")
        for end in ("head", "tail")
    }
    preview_ids = checkpoint(union_tables(head_and_tail, "end_name"))
    preview_rows = photos.filter(
        F.col("photo_id").isin([row.photo_id for row in preview_ids.collect()])
    ).distinct()
    return preview_ids.join(preview_rows, "photo_id").select(
        "end_name", "row_no", *photos.columns
    )


def distinct_counts(photos: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of photos, users, tags, terms and valid locations."""
    values = {
        "n_photos": photos.select("photo_id"),
        "n_users": photos.select("user_id").dropna(),
        "n_tags": photos.select(F.explode(split_tags("photo_tags"))),
        "n_terms": photos.select(F.explode(tokenize())),
        "n_locations": photos.filter(is_valid_point()).select(*POINT_COLUMNS),
    }
    counts = union_tables(
        {name: df.distinct().groupBy().count() for name, df in values.items()}, "name"
    )
    return counts.groupBy().pivot("name", list(values)).sum("count")


def approx_distinct_counts(photos: DataFrame, by: str) -> DataFrame:
    """Estimate distinct users, tags and valid locations per ``by`` value, plus an overall row labelled ``all``.

    A single pass builds HyperLogLog sketches per group, which are then merged for the overall estimates.
    """
    exploded = photos.select(
        "*", F.posexplode_outer(split_tags("photo_tags")).alias("tag_no", "tag")
    )
    is_first_tag = F.coalesce("tag_no", F.lit(0)) == 0

    def build_sketch(condition: Column, *columns: str) -> Column:
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(*columns)), SKETCH_BITS)

    sketches = {
        "n_users": build_sketch(is_first_tag & F.col("user_id").isNotNull(), "user_id"),
        "n_tags": build_sketch(F.col("tag").isNotNull(), "tag"),
        "n_locations": build_sketch(is_first_tag & is_valid_point(), *POINT_COLUMNS),
    }
    partials = exploded.groupBy(
        F.col(by).cast("string").alias("scope_name"), task_salt()
    ).agg(
        F.count_if(is_first_tag).alias("n_rows"),
        *[column.alias(name) for name, column in sketches.items()]
    )
    merge_exprs = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in sketches],
    ]
    groups = checkpoint(partials.groupBy("scope_name").agg(*merge_exprs))
    overall = groups.agg(F.lit("all"), *merge_exprs)
    return groups.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketches}
    )
