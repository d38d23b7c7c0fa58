"""A quadtree stored as a flat table. Each cell has a quadkey; dropping the last digit gives its parent's key."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photolocus.functions.geo import POINT_COLUMNS


class Bounds(NamedTuple):
    """Bounding box of the root cell."""

    min_latitude: float
    max_latitude: float
    min_longitude: float
    max_longitude: float


# The root cell is square so that all cells are square; cells beyond the poles stay empty.
WORLD_BOUNDS = Bounds(-180.0, 180.0, -180.0, 180.0)

_CELL_INDEX_COLUMNS = {"latitude": "cell_y", "longitude": "cell_x"}


def compute_bounds(points: DataFrame) -> Bounds:
    """Return the bounding box of the points, or ``WORLD_BOUNDS`` if there are none."""
    extent = points.agg(
        *[agg_func(axis) for axis in POINT_COLUMNS for agg_func in (F.min, F.max)]
    ).first()
    return WORLD_BOUNDS if extent[0] is None else Bounds(*extent)


def assign_cells(
    points: DataFrame, depth: int, bounds: Bounds = WORLD_BOUNDS
) -> DataFrame:
    """Add each point's ``cell_x``, ``cell_y`` and ``quadkey`` at the given ``depth``, without a shuffle.

    Each quadkey digit is 2 for the eastern half plus 1 for the northern half. Points on a midline are assigned to
    the upper half, and out-of-bounds points are clamped to an edge cell.
    """
    root_bounds = {name: F.lit(value) for name, value in bounds._asdict().items()}
    split_exprs, is_upper = {}, {}
    for axis, index_column in _CELL_INDEX_COLUMNS.items():
        midpoint = f"0.5D * (min_{axis} + max_{axis})"
        is_upper[axis] = f"{axis} >= {midpoint}"
        split_exprs[f"min_{axis}"] = F.expr(
            f"if({is_upper[axis]}, {midpoint}, min_{axis})"
        )
        split_exprs[f"max_{axis}"] = F.expr(
            f"if({is_upper[axis]}, max_{axis}, {midpoint})"
        )
        split_exprs[index_column] = F.expr(
            f"2 * {index_column} + int({is_upper[axis]})"
        )
    split_exprs["path"] = F.expr(
        f"4 * path + 2 * int({is_upper['longitude']}) + int({is_upper['latitude']})"
    )

    cells = points.withColumns(
        {
            **root_bounds,
            "cell_x": F.lit(0),
            "cell_y": F.lit(0),
            "path": F.lit(0).cast("long"),
        }
    )
    for _ in range(depth):
        cells = cells.withColumns(split_exprs)
    return cells.withColumn("quadkey", F.lpad(F.conv("path", 10, 4), depth, "0")).drop(
        "path", *root_bounds
    )


def aggregate_cells(
    points: DataFrame, depth: int, bounds: Bounds = WORLD_BOUNDS
) -> DataFrame:
    """Return the non-empty cells at every level, with their bounding boxes and ``n_photos``.

    Points are counted once at the leaf level, and those counts are rolled up to the higher levels.
    """
    leaves = (
        assign_cells(points.select(*POINT_COLUMNS), depth, bounds)
        .groupBy("quadkey", "cell_x", "cell_y")
        .count()
    )
    cells = (
        leaves.selectExpr("*", f"explode(sequence(0, {depth})) AS cell_level")
        .groupBy(
            F.expr("left(quadkey, cell_level) AS quadkey"),
            "cell_level",
            *[
                F.expr(
                    f"shiftright({index_column}, {depth} - cell_level) AS {index_column}"
                )
                for index_column in _CELL_INDEX_COLUMNS.values()
            ],
        )
        .agg(F.sum("count").alias("n_photos"))
    )
    bound_columns = []
    for axis, index_column in _CELL_INDEX_COLUMNS.items():
        low = getattr(bounds, f"min_{axis}")
        high = getattr(bounds, f"max_{axis}")
        cell_size = (high - low) / F.pow(2, "cell_level")
        bound_columns.append(
            (low + F.col(index_column) * cell_size).alias(f"min_{axis}")
        )
        bound_columns.append(
            (low + (F.col(index_column) + 1) * cell_size).alias(f"max_{axis}")
        )
    return cells.select("quadkey", "cell_level", *bound_columns, "n_photos")
