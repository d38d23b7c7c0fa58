"""DuckDB reference queries for the end-to-end pipelines.

DuckDB cannot decode the metadata files, so the raw-file queries expect the accepted records in
the ``metadata_records`` table.
"""

from photolocus.plans.cleaning_sql import (
    CLEANED_WORDS,
    scrub_with_blacklist,
    deduplicate_bulk_uploads,
)
from photolocus.plans.common_sql import (
    ERROR_DEG,
    ERROR_KM,
    RADII_DEGREES,
    RADII_KM,
    is_valid_point,
)
from photolocus.plans.ingest_sql import ACCEPTED_COORDINATES
from photolocus.plans.placing_sql import nearest_document_sql

_CLEAN_DOCUMENTS = deduplicate_bulk_uploads(
    f"(FROM ({CLEANED_WORDS}) WHERE side = 'train' AND {is_valid_point()})"
)

CLEANED_TAG_ACCURACY = f"""
SELECT radius_km, count(km) AS n_scored, count(*) FILTER (km <= radius_km) AS n_within,
    100 * n_within / nullif(n_scored, 0) AS pct_within, median(km) AS median_km
FROM {RADII_KM} LEFT JOIN (SELECT {ERROR_KM} AS km FROM {nearest_document_sql(f"({_CLEAN_DOCUMENTS})")}) ON true
GROUP BY radius_km"""

_MERGED_PHOTOS = f"(FROM ({ACCEPTED_COORDINATES}) JOIN metadata_records USING (photo_id) WHERE file_kind = 'training')"

CLEAN_RAW_PHOTOS = deduplicate_bulk_uploads(
    f"({scrub_with_blacklist(_MERGED_PHOTOS)})", "photo_id, photo_link, date_taken"
)

_RAW_DOCUMENTS = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY photo_id, latitude, longitude) AS photo_id)
    FROM ({CLEAN_RAW_PHOTOS}))"""

_RAW_QUERIES = f"""(
    SELECT DISTINCT ON (photo_id) photo_id, latitude, longitude,
        (SELECT min(photo_tags) FROM metadata_records m WHERE m.photo_id = truth.photo_id) AS photo_tags
    FROM ({ACCEPTED_COORDINATES}) truth WHERE file_kind = 'truth' ORDER BY file_name DESC, line_id DESC)"""

RAW_FILE_ACCURACY = f"""
SELECT radius_deg, count(photo_id) AS n_photos, count(*) FILTER (round({ERROR_DEG}, 9) < radius_deg) AS n_within,
    n_within / nullif(n_photos, 0) AS share_within
FROM {RADII_DEGREES} LEFT JOIN {nearest_document_sql(_RAW_DOCUMENTS, _RAW_QUERIES)} ON true GROUP BY radius_deg"""
