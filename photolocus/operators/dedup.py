"""Deduplication by key. Uses aggregates so that duplicates are combined map-side, before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photolocus.functions.geo import POINT_COLUMNS
from photolocus.operators.locations import snap_to_grid

# Photos with the same values in these columns belong to the same bulk upload.
UPLOAD_KEY = [*POINT_COLUMNS, "user_id", "photo_tags"]


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("chosen")
    )
    return deduplicated.select(
        [column if column in keys else f"chosen.{column}" for column in df.columns]
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by ``order``. Null keys are treated as equal."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def deduplicate_by_point(
    photos: DataFrame, order: Sequence[str] = ("photo_id",)
) -> DataFrame:
    """Keep one photo per user, tag string and exact location."""
    return keep_first(photos, UPLOAD_KEY, order)


def collapse_bulk_uploads(
    photos: DataFrame, order: Sequence[str] = ("photo_id",), decimals: int = 2
) -> DataFrame:
    """Snap photos to the grid and keep one per user, tag string and grid cell."""
    return deduplicate_by_point(snap_to_grid(photos, decimals), order)


def count_rows_by_stage(photos: DataFrame) -> DataFrame:
    """Count each user's remaining rows after deduplicating by photo, then by point, then by grid cell.

    Each stage rolls up the previous stage's groups and counts, so the row count never grows.
    """

    def roll_up_counts(
        df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str], count_alias: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.count("*").alias(count_alias),
        )

    photo_counts = roll_up_counts(photos, ["photo_id", *UPLOAD_KEY], [], "n_rows")
    point_counts = roll_up_counts(photo_counts, UPLOAD_KEY, ["n_rows"], "n_distinct")
    cell_counts = roll_up_counts(
        snap_to_grid(point_counts), UPLOAD_KEY, ["n_rows", "n_distinct"], "n_same_point"
    )
    return roll_up_counts(
        cell_counts,
        ["user_id"],
        ["n_rows", "n_distinct", "n_same_point"],
        "n_same_cell",
    )
