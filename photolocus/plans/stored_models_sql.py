"""DuckDB reference queries for the stored tag index jobs, computed without persisting an index."""

from photolocus.plans.common_sql import (
    lower,
    term_counts,
    normalised_tfidf,
    is_valid_point,
)
from photolocus.plans.ingest_sql import UPSERTED_ARCHIVE
from photolocus.plans.neighbours_sql import nearest_documents
from photolocus.plans.text_sql import TRAINING_DOCUMENTS

_DENOISED_TERMS = rf"""[
    run FOR run IN regexp_extract_all({lower("photo_tags")}, '[\pL\pN_]+')
    IF length(run) >= 4 AND NOT regexp_matches(run, '\p{{Nd}}|sec|nabkv|geolat|geolon|geotagged')]"""
_N_DOCUMENTS = "(SELECT count(*) FROM documents)"


def _index_ctes(photos: str) -> str:
    return f"""
    documents AS MATERIALIZED (FROM {photos}),
    document_counts AS MATERIALIZED {term_counts("documents", terms=_DENOISED_TERMS)},
    document_weights AS {normalised_tfidf("document_counts", _N_DOCUMENTS)}"""


def index_predictions_sql(documents: str, queries: str) -> str:
    """Build SQL for each query's nearest document, weighting both with IDF computed from the documents only."""
    return f"""(
    WITH {_index_ctes(documents)}, queries AS MATERIALIZED (FROM {queries}),
    query_counts AS (FROM {term_counts("queries", terms=_DENOISED_TERMS)} SEMI JOIN document_counts USING (term)),
    query_weights AS {normalised_tfidf("query_counts", _N_DOCUMENTS, "document_counts")}
    SELECT q.photo_id, neighbour_id, distance AS sq_distance, d.latitude AS lt_predicted, d.longitude AS lng_predicted
    FROM queries q LEFT JOIN {nearest_documents()} USING (photo_id)
    LEFT JOIN documents d ON neighbour_id = d.photo_id)"""


LATEST_METADATA = (
    "(SELECT DISTINCT ON (photo_id) * FROM photo_metadata ORDER BY record_no DESC)"
)
UPSERTED_DOCUMENTS = (
    f"(FROM ({UPSERTED_ARCHIVE}) WHERE photo_tags IS NOT NULL AND {is_valid_point()})"
)

INDEX_PREDICTIONS = f"""
SELECT 'test' AS side, * FROM {index_predictions_sql(TRAINING_DOCUMENTS, "test_photos")}
UNION ALL SELECT 'delivery', * FROM {index_predictions_sql(TRAINING_DOCUMENTS, LATEST_METADATA)}"""

REFRESHED_DOCUMENTS = f"""
WITH {_index_ctes(UPSERTED_DOCUMENTS)}
SELECT photo_id, latitude, longitude, coalesce(terms, []) AS terms, coalesce(weights, []) AS weights
FROM documents LEFT JOIN (
    SELECT id, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS weights
    FROM document_weights GROUP BY id) ON photo_id = id"""
