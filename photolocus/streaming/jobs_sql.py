"""DuckDB SQL reference queries that compute each streaming job's final table over the full input."""

from photolocus.plans.cleaning_sql import CLEANED_WORDS
from photolocus.plans.common_sql import with_nearest_centroid
from photolocus.plans.ingest_sql import DELIVERED_PHOTOS
from photolocus.plans.placing_sql import nearest_region_sql
from photolocus.plans.scoring_sql import SCORED_PREDICTIONS

CLEANED_STREAM_PHOTOS = (
    f"SELECT * EXCLUDE (side) FROM ({CLEANED_WORDS}) WHERE side = 'train'"
)

LATEST_MERGED_PHOTOS = f"""
SELECT photo_id, latitude, longitude, user_id, photo_tags, date_uploaded, view_count FROM ({DELIVERED_PHOTOS})"""

MONTHLY_UPLOADS = f"""
SELECT cluster_id, strftime(date_uploaded, '%Y-%m') AS upload_month, count(*) AS n_photos
FROM {with_nearest_centroid()} WHERE date_uploaded IS NOT NULL GROUP BY ALL"""

SCOREBOARD = f"""
SELECT run_name, count(*) AS n_submitted, count(km) AS n_matched, count(*) FILTER (km <= 1) AS n_within_1km,
    count(*) FILTER (km <= 10) AS n_within_10km, count(*) FILTER (km <= 100) AS n_within_100km, median(km) AS median_km
FROM {SCORED_PREDICTIONS} GROUP BY run_name"""

STREAM_PREDICTIONS = f"""
SELECT photo_id, cluster_id, sq_distance, lt_predicted, lng_predicted
FROM {nearest_region_sql(with_nearest_centroid(), "map_centroids", "cluster_id", singly=True)}"""
