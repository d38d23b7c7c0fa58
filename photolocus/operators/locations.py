"""Count, snap, scale and sort photos by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.functions.geo import POINT_COLUMNS, format_coordinate
from photolocus.functions.numbers import round_to
from photolocus.operators.ranking import add_row_numbers, number_within

# Coordinates that match to this many decimal places are treated as the same map pin.
PIN_DECIMALS = 6
MIN_HOTSPOT_PHOTOS = 8


def snap_to_grid(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round coordinates to a grid; two decimal places give cells of about 1.1 km."""
    return df.withColumns({axis: round_to(axis, decimals) for axis in POINT_COLUMNS})


def count_by_location(photos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the photos at each distinct point as ``n_photos``."""
    return photos.groupBy(*by, *POINT_COLUMNS).agg(F.count("*").alias("n_photos"))


def find_hotspots(photos: DataFrame, min_photos: int = MIN_HOTSPOT_PHOTOS) -> DataFrame:
    """Return the locations, rounded to ``PIN_DECIMALS``, that have at least ``min_photos`` photos."""
    return count_by_location(snap_to_grid(photos, PIN_DECIMALS)).filter(
        F.col("n_photos") >= min_photos
    )


def rank_points_by_frequency(
    lines: DataFrame, min_lines: int = MIN_HOTSPOT_PHOTOS
) -> DataFrame:
    """Rank each file's points, formatted to six decimals, by ``n_lines``. Ties are broken by first occurrence."""
    text_columns = [
        format_coordinate(axis, PIN_DECIMALS).alias(f"{axis}_text")
        for axis in POINT_COLUMNS
    ]
    point_counts = lines.groupBy("file_name", *text_columns).agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line")
    )
    ranked = number_within(
        point_counts, ["file_name"], [F.desc("n_lines"), "first_line"], "rank_no"
    )
    return ranked.drop("first_line").withColumn(
        "is_hotspot", F.col("n_lines") >= min_lines
    )


def density_grid(
    photos: DataFrame, cell_degrees: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_photos`` per non-empty grid cell. Cells are indexed by their south-west corner, in cell units."""
    cell_columns = [
        F.floor(F.col(axis) / cell_degrees).cast("int").alias(f"cell_{axis}")
        for axis in POINT_COLUMNS
    ]
    return photos.groupBy(*by, *cell_columns).agg(F.count("*").alias("n_photos"))


def bounding_box(points: DataFrame) -> DataFrame:
    """Return one row per axis with its extent, midpoint and size, which are null for empty input."""
    extents = [
        F.struct(
            F.lit(axis).alias("axis_name"),
            F.min(axis).alias("min_value"),
            F.max(axis).alias("max_value"),
        )
        for axis in POINT_COLUMNS
    ]
    return points.agg(F.inline(F.array(*extents))).selectExpr(
        "*",
        "0.5D * (min_value + max_value) AS mid_value",
        "max_value - min_value AS size_deg",
    )


def sort_by_location(photos: DataFrame) -> DataFrame:
    """Sort photos by latitude, longitude and id, with nulls last, and add the row number as ``sort_no``."""
    return add_row_numbers(
        photos,
        [*[F.asc_nulls_last(axis) for axis in POINT_COLUMNS], "photo_id"],
        "sort_no",
    )


def compute_axis_scales(points: DataFrame) -> tuple[float, float]:
    """Return the population standard deviation of each axis, or 1 for a constant axis."""
    stddevs = [
        F.when(F.min(axis) < F.max(axis), F.stddev_pop(axis)) for axis in POINT_COLUMNS
    ]
    latitude_stddev, longitude_stddev = points.agg(*stddevs).first()
    return latitude_stddev or 1.0, longitude_stddev or 1.0


def whiten(points: DataFrame, scales: tuple[float, float]) -> DataFrame:
    """Divide each axis by its scale from :func:`compute_axis_scales`, without centring it."""
    return points.withColumns(
        {
            axis: F.col(axis) / scale
            for axis, scale in zip(POINT_COLUMNS, scales, strict=True)
        }
    )
