"""Example-based tests for distances, rounding, whitening and the quadtree."""

import math

import pytest
from pyspark.sql import functions as F

from photolocus.functions import geo
from photolocus.functions.numbers import round_to
from photolocus.operators import locations, quadtree
from tests.support import get_physical_plan, to_sorted_tuples


def evaluate(spark, function, *cases):
    expressions = [
        function(*[F.lit(value).cast("double") for value in case]) for case in cases
    ]
    return list(spark.range(1).select(*expressions).first())


def points(spark, *rows):
    return spark.createDataFrame(rows, "latitude double, longitude double")


def test_haversine_wraps_at_antimeridian_but_degree_distance_does_not(spark):
    cases = (0, 0.05, 0, 0), (0, -179.5, 0, 179.5), (0, 180, 0, 0), (None, 0, 0, 0)
    assert evaluate(spark, geo.haversine_km, *cases) == pytest.approx(
        [5.559746, 111.194927, 20015.086796, None]
    )
    assert evaluate(spark, geo.degree_distance, *cases) == [0.05, 359, 180, None]


def test_km_to_chord_round_trips(spark):
    assert geo.km_to_radians(geo.MEAN_RADIUS_KM) == 1
    assert evaluate(spark, geo.chord_to_km, [geo.km_to_chord(1.5)]) == pytest.approx(
        [1.5]
    )


def test_round_to_rounds_half_to_even_and_normalizes_negative_zero(spark):
    *rounded, zero = evaluate(
        spark,
        lambda value: round_to(value, 2),
        [0.125],
        [1.005],
        [1.015],
        [None],
        [-0.004],
    )
    assert rounded == [0.12, 1.0, 1.01, None]
    assert math.copysign(1, zero) == 1


def test_coordinates_are_formatted_to_six_decimals(spark):
    assert evaluate(spark, geo.format_coordinate, [0.0078125], [-1], [None]) == [
        "0.007812",
        "-1.000000",
        None,
    ]


def test_whitening_leaves_constant_axis_unchanged(spark):
    points_df = points(spark, *[(0.1, longitude) for longitude in (1.0, 5.0) * 7])
    assert to_sorted_tuples(
        locations.whiten(points_df, locations.compute_axis_scales(points_df)).distinct()
    ) == [
        (0.1, pytest.approx(0.5)),
        (0.1, pytest.approx(2.5)),
    ]


def test_quadkeys_are_assigned_without_shuffle(spark):
    cells_df = quadtree.assign_cells(
        points(spark, (0.0, 0.0), (51.5, -0.1), (90.0, 180.0), (-999.0, -999.0)),
        depth=3,
    )
    assert [row.quadkey for row in cells_df.collect()] == ["300", "123", "332", "000"]
    assert "Exchange" not in get_physical_plan(cells_df)


def test_zero_width_axis_maps_to_last_cell(spark):
    points_df = points(spark, (5.0, 1.0), (5.0, 2.0))
    cells_df = quadtree.assign_cells(points_df, 3, quadtree.compute_bounds(points_df))
    assert to_sorted_tuples(cells_df.select("cell_x", "cell_y")) == [(0, 7), (7, 7)]


def test_density_grid_supports_custom_cell_size(spark):
    points_df = points(spark, (-0.5, 10.0), (-9.9, 19.9), (90.0, 180.0))
    assert to_sorted_tuples(locations.density_grid(points_df, cell_degrees=10)) == [
        (-1, 1, 2),
        (9, 18, 1),
    ]
