"""DuckDB reference queries for the deterministic location prediction jobs."""

from photolocus.plans.cleaning_sql import DENOISED_PHOTOS, parse_tag_coordinates
from photolocus.plans.clustering_sql import DENSITY_REPRESENTATIVES
from photolocus.plans.common_sql import (
    ERROR_DEG,
    ERROR_KM,
    LOCATED_PHOTOS,
    with_nearest_centroid,
    snap_to_grid,
    term_counts,
    normalised_tfidf,
    is_valid_point,
)
from photolocus.plans.neighbours_sql import nearest_documents
from photolocus.plans.spatial_sql import quadtree_sql
from photolocus.plans.text_sql import TRAINING_DOCUMENTS, tag_vector_ctes

_PREDICTION_COLUMNS_DEG = f"lt_predicted, lng_predicted, {ERROR_DEG} AS error_deg"
_PREDICTION_COLUMNS_KM = (
    f"lt_predicted, lng_predicted, round({ERROR_KM}, 6) AS error_km"
)


def nearest_document_sql(
    documents: str = TRAINING_DOCUMENTS,
    queries: str = "test_photos",
    shared_only: bool = False,
) -> str:
    """Build SQL that adds the nearest document's id, distance, tags and coordinates to each query row."""
    return f"""(
    WITH {tag_vector_ctes(documents, queries, training_idf=shared_only)}
    SELECT q.*, neighbour_id, distance AS sq_distance, d.photo_tags AS neighbour_tags,
        d.latitude AS lt_predicted, d.longitude AS lng_predicted
    FROM queries q LEFT JOIN {nearest_documents(shared_only=shared_only)} USING (photo_id)
    LEFT JOIN documents d ON neighbour_id = d.photo_id)"""


def nearest_region_sql(
    members: str, centroids: str, region_key: str, singly: bool = False
) -> str:
    """Build SQL that adds the key, distance and coordinates of the nearest region by aggregated tags to each test row."""
    n_documents = "(SELECT count(*) FROM documents)"
    query_idf_args = (
        (n_documents, "document_counts")
        if singly
        else ("(SELECT count(*) FROM queries)",)
    )
    return f"""(
    WITH document_counts AS MATERIALIZED {term_counts(members, region_key)},
    documents AS (SELECT DISTINCT id AS photo_id FROM document_counts), queries AS (FROM test_photos),
    query_counts AS (FROM {term_counts("queries")} SEMI JOIN document_counts USING (term)),
    document_weights AS {normalised_tfidf("document_counts", n_documents)},
    query_weights AS {normalised_tfidf("query_counts", *query_idf_args)}
    SELECT q.*, p.{region_key}, distance AS sq_distance, p.latitude AS lt_predicted, p.longitude AS lng_predicted
    FROM queries q LEFT JOIN {nearest_documents(shared_only=singly)} USING (photo_id)
    LEFT JOIN {centroids} p ON neighbour_id = p.{region_key})"""


def _majority_vote_sql(group_key: str) -> str:
    return f"""(
    SELECT voter, latitude AS lt_predicted, longitude AS lng_predicted, count(*) AS n_votes
    FROM (SELECT {group_key} AS voter, {snap_to_grid()} FROM {LOCATED_PHOTOS}) GROUP BY voter, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY voter ORDER BY n_votes DESC, latitude, longitude) = 1)"""


TAG_PREDICTIONS = f"SELECT photo_id, neighbour_id, sq_distance, {_PREDICTION_COLUMNS_DEG} FROM {nearest_document_sql()}"

SHARED_TAG_PREDICTIONS = f"""
SELECT photo_id, neighbour_id, sq_distance, {_PREDICTION_COLUMNS_KM} FROM {nearest_document_sql(shared_only=True)}"""

REDUCED_SET_PREDICTIONS = f"""
SELECT photo_id, neighbour_id, sq_distance, {_PREDICTION_COLUMNS_KM}
FROM {nearest_document_sql(f"(FROM ({DENSITY_REPRESENTATIVES}) WHERE photo_tags IS NOT NULL)", shared_only=True)}"""

_DENOISED_DOCUMENTS = f"(SELECT DISTINCT * FROM ({DENOISED_PHOTOS}) WHERE side = 'train' AND {is_valid_point()})"

DENOISED_TAG_PREDICTIONS = f"""
SELECT photo_id, latitude, longitude, photo_tags, neighbour_id, neighbour_tags, sq_distance, lt_predicted, lng_predicted
FROM {nearest_document_sql(_DENOISED_DOCUMENTS, "(FROM test_photos WHERE photo_tags IS NOT NULL)")}"""

CLUSTER_PREDICTIONS = f"""
SELECT photo_id, cluster_id, sq_distance, {_PREDICTION_COLUMNS_DEG}
FROM {nearest_region_sql(with_nearest_centroid(), "map_centroids", "cluster_id")}"""

QUADTREE_PREDICTIONS = f"""
WITH members AS MATERIALIZED (
    SELECT quadkey, p.* FROM {quadtree_sql(7)} JOIN {LOCATED_PHOTOS} p USING (photo_id) WHERE cell_level = 7),
means AS (SELECT quadkey, avg(latitude) AS latitude, avg(longitude) AS longitude FROM members GROUP BY quadkey)
SELECT photo_id, quadkey, sq_distance, {_PREDICTION_COLUMNS_KM} FROM {nearest_region_sql("members", "means", "quadkey")}"""

USER_PREDICTIONS = f"""
SELECT photo_id, lt_predicted, lng_predicted, n_votes, round({ERROR_KM}, 6) AS error_km
FROM test_photos LEFT JOIN {_majority_vote_sql("user_id")} ON user_id = voter"""

FALLBACK_PREDICTIONS = f"""
WITH answers(photo_id, preference, method_name, lt_predicted, lng_predicted) AS (
    SELECT photo_id, 1, 'geo_tags', tag_latitude, tag_longitude FROM ({parse_tag_coordinates("test_photos")})
    WHERE {is_valid_point("tag_latitude", "tag_longitude")}
    UNION ALL SELECT photo_id, 2, 'shared_tags', lt_predicted, lng_predicted FROM ({SHARED_TAG_PREDICTIONS})
    UNION ALL SELECT photo_id, 3, 'uploader', lt_predicted, lng_predicted FROM ({USER_PREDICTIONS})
    UNION ALL SELECT photo_id, 4, 'busiest', lt_predicted, lng_predicted FROM test_photos, {_majority_vote_sql("'all'")})
SELECT photo_id, method_name, {_PREDICTION_COLUMNS_KM} FROM test_photos
LEFT JOIN (SELECT DISTINCT ON (photo_id) * FROM answers WHERE lt_predicted IS NOT NULL ORDER BY preference)
USING (photo_id)"""

_PREDICTIONS_BY_METHOD = {
    "place_by_tags": TAG_PREDICTIONS,
    "place_by_shared_tags": SHARED_TAG_PREDICTIONS,
    "place_by_cluster": CLUSTER_PREDICTIONS,
    "place_by_user": USER_PREDICTIONS,
}
_ALL_PREDICTIONS = " UNION ALL ".join(
    f"SELECT '{method}' AS method_name, photo_id, lt_predicted, lng_predicted FROM ({predictions_sql})"
    for method, predictions_sql in _PREDICTIONS_BY_METHOD.items()
)

METHOD_SCORES = f"""
SELECT method_name, test_set, count(*) AS n_photos, count(km) AS n_placed,
    count(*) FILTER (km <= 1) AS n_within_1km, count(*) FILTER (km <= 10) AS n_within_10km,
    count(*) FILTER (km <= 100) AS n_within_100km, count(*) FILTER (km <= 1000) AS n_within_1000km,
    median(km) AS median_km
FROM (SELECT method_name, test_set, {ERROR_KM} AS km FROM ({_ALL_PREDICTIONS}) JOIN test_photos USING (photo_id))
GROUP BY method_name, test_set"""
