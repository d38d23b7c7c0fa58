"""Spatial analysis jobs: bounding boxes, grids, hotspots and radius searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photolocus.execution import checkpoint
from photolocus.functions.geo import POINT_COLUMNS, format_coordinate, is_valid_point
from photolocus.operators import locations, quadtree, radius
from photolocus.operators.cleaning import clean_tokens, drop_incomplete
from photolocus.operators.joins import Lookup
from photolocus.operators.merging import union_tables
from photolocus.operators.ranking import add_row_numbers
from photolocus.operators.tag_statistics import top_tags_per_point
from photolocus.sources.tables import PHOTO_COLUMNS, Workspace
from photolocus.sources.text_files import coordinates, parse_lines

WORLD_QUADTREE_DEPTH = 7
FITTED_QUADTREE_DEPTH = 3
WHITENED_COLUMN_NAMES = {axis: f"white_{axis}" for axis in POINT_COLUMNS}


def _load_located_test_photos(data: Workspace) -> DataFrame:
    return (
        data.table("test_photos")
        .select("photo_id", *POINT_COLUMNS)
        .filter(is_valid_point())
    )


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounds, midpoint and span of the training coordinates on each axis."""
    return locations.bounding_box(
        Workspace(spark, data_dir).table("train_photos").filter(is_valid_point())
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test photos per one-degree cell, for plotting on world maps."""
    data = Workspace(spark, data_dir)
    photos = union_tables(
        {"train": data.located_photos(), "test": _load_located_test_photos(data)},
        "side",
    )
    return locations.density_grid(photos, by=["side"])


def whiten_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale latitude and longitude to unit variance before clustering."""
    photos = checkpoint(Workspace(spark, data_dir).located_photos())
    return locations.whiten(
        photos, locations.compute_axis_scales(photos)
    ).withColumnsRenamed(WHITENED_COLUMN_NAMES)


def sort_by_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sort and number all training photos by latitude and longitude, and write the full rows to ``photos``."""
    data = Workspace(spark, data_dir, output_dir)
    photos = locations.sort_by_location(data.table("train_photos").distinct())
    photos.write.parquet(f"{data.folder('sort_by_location')}/photos", "overwrite")
    return photos.select("sort_no", "photo_id", *POINT_COLUMNS)


def landmark_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact locations with at least eight photos, ranked by descending photo count."""
    hotspots = locations.find_hotspots(Workspace(spark, data_dir).located_photos())
    return add_row_numbers(
        hotspots, [F.desc("n_photos"), *POINT_COLUMNS], "rank_no"
    ).select("rank_no", *hotspots.columns)


def hotspot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format hotspot coordinates as six-decimal ``latitude,longitude`` strings, for pasting into a map."""
    point_text = F.concat_ws(",", *map(format_coordinate, POINT_COLUMNS))
    return landmark_hotspots(spark, data_dir).select(
        "rank_no", point_text.alias("point_text"), "n_photos"
    )


def truth_file_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the points of each ground-truth file, as six-decimal text, by their lines, and mark the hotspots."""
    parsed = parse_lines(Workspace(spark, data_dir).table("text_lines"))
    return locations.rank_points_by_frequency(coordinates(parsed, "truth"))


def hotspot_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cleaned tags for each hotspot, ranked by distinct user count."""
    data = Workspace(spark, data_dir)
    hotspots = Lookup.stored(
        locations.find_hotspots(data.located_photos()).select(*POINT_COLUMNS),
        *POINT_COLUMNS,
    )
    complete_photos = drop_incomplete(data.table("train_photos"), *PHOTO_COLUMNS)
    photos = complete_photos.select(
        "photo_id", *POINT_COLUMNS, "user_id", "photo_tags"
    ).distinct()
    hotspot_photos = hotspots.join(
        locations.snap_to_grid(photos, locations.PIN_DECIMALS)
    )
    return top_tags_per_point(clean_tokens(hotspot_photos, data.table("stop_words")))


def quadtree_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every non-empty cell of a seven-level world quadtree, with its bounding box and photo count."""
    return quadtree.aggregate_cells(
        Workspace(spark, data_dir).located_photos(), WORLD_QUADTREE_DEPTH
    )


def quadtree_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training photo to a cell in a three-level quadtree fitted to the photos' bounding box."""
    data = Workspace(spark, data_dir)
    bounds = quadtree.compute_bounds(
        data.table("train_photos").filter(is_valid_point())
    )
    return quadtree.assign_cells(
        data.located_photos(), FITTED_QUADTREE_DEPTH, bounds
    ).drop(*POINT_COLUMNS)


def radius_join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of occupied grid points that lie within 1.5 km of each other."""
    photos = Workspace(spark, data_dir).table("train_photos").filter(is_valid_point())
    return radius.find_nearby_pairs(locations.snap_to_grid(photos))


def radius_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training photos within 1.5 km of each test photo, to show where accurate prediction is possible."""
    data = Workspace(spark, data_dir)
    return radius.count_neighbours(
        _load_located_test_photos(data), data.located_photos()
    ).drop(*POINT_COLUMNS)
