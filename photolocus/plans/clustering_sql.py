"""DuckDB reference queries for the deterministic clustering jobs."""

from photolocus.plans.cleaning_sql import BULK_DEDUPLICATED_PHOTOS
from photolocus.plans.common_sql import (
    LOCATED_PHOTOS,
    PHOTO_COLUMNS_SQL,
    with_nearest_centroid,
    haversine,
    is_valid_point,
)
from photolocus.plans.spatial_sql import WITHIN_RADIUS_CONDITION


def _assign_density_clusters(photos: str) -> str:
    """Label connected components by their minimum node ID, propagating from nodes with no lower-ID neighbour."""
    return f"""(
    WITH RECURSIVE
    photos AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY latitude, longitude) AS node FROM {photos}),
    points AS (SELECT DISTINCT node, latitude, longitude FROM photos),
    links AS MATERIALIZED (SELECT a.node, b.node AS neighbour FROM points a JOIN points b ON {WITHIN_RADIUS_CONDITION}),
    floods(origin, node) AS (
        SELECT node, node FROM links GROUP BY node HAVING node = min(neighbour)
        UNION SELECT origin, neighbour FROM floods JOIN links USING (node))
    SELECT photos.*, dense_rank() OVER (ORDER BY lowest) - 1 AS cluster_id
    FROM photos JOIN (SELECT node, min(origin) AS lowest FROM floods GROUP BY node) USING (node))"""


def _select_centermost(members: str) -> str:
    distance_km = haversine(
        "latitude", "longitude", "mean_latitude", "mean_longitude", 6371.0088
    )
    return f"""(
    FROM (
        SELECT *, count(*) OVER peers AS n_photos,
            avg(latitude) OVER peers AS mean_latitude, avg(longitude) OVER peers AS mean_longitude
        FROM {members} WINDOW peers AS (PARTITION BY cluster_id))
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id ORDER BY round(1000 * {distance_km}), latitude, longitude, photo_id) = 1)"""


def _kmeans_step(step: int) -> str:
    return f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT cluster_id, coalesce(avg(p.latitude), c.latitude) AS latitude,
            coalesce(avg(p.longitude), c.longitude) AS longitude, count(p.photo_id) AS n_photos
        FROM step_{step} c LEFT JOIN {with_nearest_centroid("points", f"step_{step}")} p USING (cluster_id)
        GROUP BY cluster_id, c.latitude, c.longitude)"""


FITTED_CENTROIDS = f"""
WITH points AS MATERIALIZED (SELECT photo_id, latitude, longitude FROM {LOCATED_PHOTOS}),
step_0 AS (FROM map_centroids), {", ".join(map(_kmeans_step, range(20)))}
SELECT * FROM step_20"""

NEAREST_CENTROIDS = f"SELECT photo_id, latitude, longitude, cluster_id, distance_deg FROM {with_nearest_centroid()}"

CLUSTER_MEMBERS = f"""
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY latitude, longitude) AS member_no,
    latitude, longitude, count(*) AS n_photos
FROM {with_nearest_centroid()} GROUP BY cluster_id, latitude, longitude"""

CENTERMOST_PHOTOS = f"""
SELECT cluster_id, n_photos, mean_latitude, mean_longitude, photo_id, latitude, longitude, photo_tags
FROM {_select_centermost(with_nearest_centroid())}"""

DENSITY_LABELS = f"""
SELECT photo_id, latitude, longitude, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_photos
FROM {_assign_density_clusters(LOCATED_PHOTOS)}"""

DENSITY_REPRESENTATIVES = f"SELECT cluster_id, n_photos, {PHOTO_COLUMNS_SQL} FROM {_select_centermost(_assign_density_clusters(LOCATED_PHOTOS))}"

DENSITY_COMPRESSION = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage_name, count(*) AS n_points, count(DISTINCT cluster_id) AS n_clusters,
        100 * (1 - n_clusters / nullif(n_points, 0)) AS compression_pct
    FROM {_assign_density_clusters(photos)}"""
    for stage, photos in (
        ("raw", LOCATED_PHOTOS),
        ("snapped", f"(FROM ({BULK_DEDUPLICATED_PHOTOS}) WHERE {is_valid_point()})"),
    )
)
