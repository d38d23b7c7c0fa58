"""DuckDB SQL reference queries for the text jobs."""

from photolocus.functions.tags import EXPOSURE_NOISE, GEO_NOISE
from photolocus.plans.common_sql import (
    DISTINCT_PHOTOS,
    LOCATED_PHOTOS,
    TERMS,
    with_nearest_centroid,
    remove_pattern,
    lower,
    term_counts,
    normalised_tfidf,
    remove_substrings,
)

TRAINING_DOCUMENTS = f"(SELECT * FROM {LOCATED_PHOTOS} WHERE photo_tags IS NOT NULL)"


def _cleaned_terms_sql(photos: str) -> str:
    cleaned = remove_substrings(
        remove_pattern("raw", r"\p{Nd}"), *EXPOSURE_NOISE, *GEO_NOISE
    )
    return f"""(
    SELECT DISTINCT {cleaned} AS term FROM (SELECT unnest({TERMS}) AS raw FROM {photos}) WHERE length(term) > 3)"""


def tag_vector_ctes(
    documents: str = TRAINING_DOCUMENTS,
    queries: str = "test_photos",
    training_idf: bool = False,
) -> str:
    """Build CTEs for ``documents``, ``queries`` and their TF-IDF weights over the query vocabulary."""
    n_documents = "(SELECT count(*) FROM documents)"
    n_queries = "(SELECT count(*) FROM queries)"
    query_idf_args = (n_documents, "document_counts") if training_idf else (n_queries,)
    return f"""
    documents AS MATERIALIZED (FROM {documents}), queries AS MATERIALIZED (FROM {queries}),
    vocabulary AS {_cleaned_terms_sql("queries")},
    document_counts AS (FROM {term_counts("documents")} SEMI JOIN vocabulary USING (term)),
    query_counts AS (FROM {term_counts("queries")} SEMI JOIN vocabulary USING (term)),
    document_weights AS {normalised_tfidf("document_counts", n_documents)},
    query_weights AS {normalised_tfidf("query_counts", *query_idf_args)}"""


VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id
FROM (SELECT DISTINCT unnest({TERMS}) AS term FROM test_photos)"""

CLEANED_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM {_cleaned_terms_sql("test_photos")}"""

PHOTO_TERM_COUNTS = f"""
SELECT id AS photo_id, term, term_id, term_count FROM {term_counts("test_photos")} JOIN ({VOCABULARY}) USING (term)"""

LEARNED_VOCABULARY_WEIGHTS = f"""
WITH counts AS {term_counts(DISTINCT_PHOTOS)}
SELECT * RENAME (id AS photo_id) FROM {normalised_tfidf("counts", f"(SELECT count(*) FROM {DISTINCT_PHOTOS})")}"""

FIXED_VOCABULARY_WEIGHTS = f"""
WITH {tag_vector_ctes()}
SELECT 'train' AS side, id AS photo_id, term, weight FROM document_weights
UNION ALL SELECT 'test', id, term, weight FROM query_weights"""

CLUSTER_DOCUMENT_PIECES = f"""
SELECT cluster_id, piece_no, count(*) AS n_photos, string_agg(photo_tags, ' ' ORDER BY photo_id) AS photo_tags FROM (
    SELECT *, (row_number() OVER (PARTITION BY cluster_id ORDER BY photo_id) - 1) // 1000 AS piece_no
    FROM {with_nearest_centroid()} WHERE photo_tags <> '')
GROUP BY cluster_id, piece_no"""

CLUSTER_TERM_COUNTS = f"SELECT * RENAME (id AS cluster_id) FROM {term_counts(with_nearest_centroid(), 'cluster_id')}"

CLUSTER_TERM_WEIGHTS = f"""
WITH tagged AS MATERIALIZED (FROM {with_nearest_centroid()} WHERE photo_tags <> ''),
corpus AS (SELECT count(DISTINCT cluster_id) AS n FROM tagged),
kept AS (
    FROM {term_counts("tagged", "cluster_id", f"regexp_extract_all({lower('photo_tags')}, '[a-z]{{3,}}')")}
    WHERE term <> 'english'
    QUALIFY 100 * count(*) OVER (PARTITION BY term) BETWEEN (FROM corpus) AND 20 * (FROM corpus))
SELECT * RENAME (id AS cluster_id) FROM {normalised_tfidf("kept", "(FROM corpus)")}"""
