"""DuckDB reference queries for the spatial jobs."""

from photolocus.plans.cleaning_sql import CLEANED_WORDS
from photolocus.plans.common_sql import (
    LOCATED_PHOTOS,
    haversine,
    snap_to_grid,
    is_valid_point,
)

PAIR_DISTANCE_KM = haversine(
    "a.latitude", "a.longitude", "b.latitude", "b.longitude", 6371.0088
)
# 1.5 km is less than 0.014 degrees of latitude, so the range predicate lets DuckDB prune most pairs.
WITHIN_RADIUS_CONDITION = f"b.latitude BETWEEN a.latitude - 0.014 AND a.latitude + 0.014 AND {PAIR_DISTANCE_KM} <= 1.5"

_LOCATED_TEST_PHOTOS = f"(FROM test_photos WHERE {is_valid_point()})"


def quadtree_sql(
    depth: int,
    bounds_sql: str = "SELECT -180::DOUBLE, 180::DOUBLE, -180::DOUBLE, 180::DOUBLE",
) -> str:
    """Build SQL that assigns each photo with valid coordinates to a quadtree cell, with one row per level."""
    return f"""(
    WITH RECURSIVE cells(
        photo_id, latitude, longitude, cell_level, quadkey, cell_x, cell_y,
        min_latitude, max_latitude, min_longitude, max_longitude
    ) AS (
        SELECT photo_id, latitude, longitude, 0, '', 0, 0, root.* FROM {LOCATED_PHOTOS}, ({bounds_sql}) root
        UNION ALL
        SELECT photo_id, latitude, longitude, cell_level + 1, quadkey || (2 * east::INT + north::INT),
            2 * cell_x + east::INT, 2 * cell_y + north::INT,
            if(north, parallel, min_latitude), if(north, max_latitude, parallel),
            if(east, meridian, min_longitude), if(east, max_longitude, meridian)
        FROM (
            SELECT *, (min_latitude + max_latitude) / 2 AS parallel, (min_longitude + max_longitude) / 2 AS meridian,
                latitude >= parallel AS north, longitude >= meridian AS east
            FROM cells WHERE cell_level < {depth}))
    FROM cells)"""


BOUNDING_BOX = " UNION ALL ".join(f"""
    SELECT '{axis}' AS axis_name, min({axis}) AS min_value, max({axis}) AS max_value,
        (min_value + max_value) / 2 AS mid_value, max_value - min_value AS size_deg
    FROM {LOCATED_PHOTOS}""" for axis in ("latitude", "longitude"))

DEGREE_CELL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{split}' AS side, floor(latitude)::INT AS cell_latitude, floor(longitude)::INT AS cell_longitude,
        count(*) AS n_photos
    FROM {photos} GROUP BY cell_latitude, cell_longitude"""
    for split, photos in (("train", LOCATED_PHOTOS), ("test", _LOCATED_TEST_PHOTOS))
)

WHITENED_POINTS = f"""
SELECT photo_id, latitude / coalesce(nullif(stddev_pop(latitude) OVER (), 0), 1) AS white_latitude,
    longitude / coalesce(nullif(stddev_pop(longitude) OVER (), 0), 1) AS white_longitude
FROM {LOCATED_PHOTOS}"""

LOCATION_ORDER = """
SELECT row_number() OVER (ORDER BY latitude NULLS LAST, longitude NULLS LAST, photo_id) AS sort_no, *
FROM (SELECT DISTINCT photo_id, latitude, longitude FROM train_photos)"""

HOTSPOTS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, latitude, longitude) AS rank_no,
    latitude, longitude, count(*) AS n_photos
FROM (SELECT {snap_to_grid(1_000_000)} FROM {LOCATED_PHOTOS}) GROUP BY latitude, longitude HAVING count(*) >= 8"""

HOTSPOT_TAGS = f"""
SELECT latitude, longitude,
    row_number() OVER (PARTITION BY latitude, longitude ORDER BY n_users DESC, n_photos DESC, tag)::INT AS rank_no,
    tag, n_users, n_photos
FROM (
    SELECT latitude, longitude, tag, count(DISTINCT user_id) AS n_users, count(*) AS n_photos
    FROM (
        SELECT {snap_to_grid(1_000_000)}, user_id, unnest(string_split(photo_tags, ' ')) AS tag
        FROM (SELECT DISTINCT * FROM ({CLEANED_WORDS}) WHERE side = 'train'))
    SEMI JOIN ({HOTSPOTS}) USING (latitude, longitude) GROUP BY ALL)
QUALIFY rank_no <= 3"""

WORLD_QUADTREE_CELLS = f"""
SELECT quadkey, cell_level, min_latitude, max_latitude, min_longitude, max_longitude, count(*) AS n_photos
FROM {quadtree_sql(7)} GROUP BY ALL"""

FITTED_QUADTREE_KEYS = f"""
SELECT photo_id, cell_x, cell_y, quadkey
FROM {quadtree_sql(3, f"SELECT min(latitude), max(latitude), min(longitude), max(longitude) FROM {LOCATED_PHOTOS}")}
WHERE cell_level = 3"""

NEARBY_GRID_POINTS = f"""
WITH points AS (SELECT DISTINCT {snap_to_grid()} FROM {LOCATED_PHOTOS})
SELECT a.latitude AS latitude_a, a.longitude AS longitude_a, b.latitude AS latitude_b, b.longitude AS longitude_b,
    round({PAIR_DISTANCE_KM}, 6) AS distance_km
FROM points a JOIN points b ON {WITHIN_RADIUS_CONDITION}
WHERE a.latitude < b.latitude OR a.latitude = b.latitude AND a.longitude < b.longitude"""

NEIGHBOUR_COUNTS = f"""
SELECT photo_id, count(km) AS n_neighbours, round(min(km), 6) AS nearest_km
FROM {_LOCATED_TEST_PHOTOS} LEFT JOIN (
    SELECT a.photo_id, {PAIR_DISTANCE_KM} AS km FROM {_LOCATED_TEST_PHOTOS} a JOIN {LOCATED_PHOTOS} b ON {WITHIN_RADIUS_CONDITION}
) USING (photo_id) GROUP BY photo_id"""
