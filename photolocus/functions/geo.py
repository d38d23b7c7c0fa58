"""Helpers for geographic coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from photolocus.functions.numbers import ColumnOrName, as_column, round_exactly

# Earth radii in km: the conventional radius for scoring, and the mean radius for clustering.
SCORING_RADIUS_KM = 6371.0
MEAN_RADIUS_KM = 6371.0088
# Distances are reported with millimetre precision.
KM_DECIMALS = 6

POINT_COLUMNS = ("latitude", "longitude")
PREDICTED_POINT_COLUMNS = ("lt_predicted", "lng_predicted")
PREDICTION_COLUMN_MAP = dict(zip(POINT_COLUMNS, PREDICTED_POINT_COLUMNS, strict=True))


def is_valid_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. Null and NaN are not valid."""
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def haversine_km(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
    radius_km: float = SCORING_RADIUS_KM,
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    lat_a_rad = F.radians(latitude_a)
    lat_b_rad = F.radians(latitude_b)
    half_delta_lon = (F.radians(longitude_b) - F.radians(longitude_a)) / 2

    def half_chord(lat_term: Column, lon_term: Column) -> Column:
        return F.sqrt(
            lat_term * lat_term
            + F.cos(lat_a_rad) * F.cos(lat_b_rad) * lon_term * lon_term
        )

    to_point = half_chord(F.sin((lat_b_rad - lat_a_rad) / 2), F.sin(half_delta_lon))
    # asin loses half its significant digits near 1, so distant points are measured from the antipode instead.
    to_antipode = half_chord(F.sin((lat_b_rad + lat_a_rad) / 2), F.cos(half_delta_lon))
    return F.when(to_point > 0.9, F.acos(to_antipode)).otherwise(F.asin(to_point)) * (
        2 * radius_km
    )


def degree_distance(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Return the planar distance in degrees, without wrapping at the antimeridian."""
    delta_lat = as_column(latitude_a) - as_column(latitude_b)
    delta_lon = as_column(longitude_a) - as_column(longitude_b)
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def km_to_radians(
    km: Column | float, radius_km: float = MEAN_RADIUS_KM
) -> Column | float:
    """Convert a great-circle distance in km to its central angle in radians."""
    return km / radius_km


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km_to_radians(km), math.pi) / 2)


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to km. Inverse of :func:`km_to_chord`."""
    return F.asin(chord / 2) * (2 * MEAN_RADIUS_KM)


def unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Convert a point to an ``(x, y, z)`` unit vector, so the poles and antimeridian need no special handling."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    # Use an exact zero at the poles, so that every longitude maps to the same vector.
    cos_lat = F.when(F.abs(latitude) == 90, 0.0).otherwise(F.cos(lat_rad))
    return F.struct(
        (cos_lat * F.cos(lon_rad)).alias("x"),
        (cos_lat * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def format_coordinate(value: ColumnOrName, decimals: int = 6) -> Column:
    """Format a coordinate like C's ``%.6f``. A negative value keeps its sign even if it rounds to zero."""
    return F.when(
        as_column(value).isNotNull(),
        F.format_string(f"%.{decimals}f", round_exactly(value, decimals)),
    )
