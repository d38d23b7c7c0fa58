"""DuckDB reference queries for the image jobs that do not decode images."""

IMAGE_CHECKSUMS = """
SELECT photo_id::VARCHAR AS image_key, octet_length(image_bytes) AS n_bytes, sha256(image_bytes) AS sha256
FROM photo_images WHERE image_bytes IS NOT NULL"""

FEATURE_LINES = """
SELECT vec_id || '_avg_pool' AS record_key,
    record_key || ', ' || array_to_string([printf('%.5e', value::DOUBLE) FOR value IN embedding], ',') AS line_text
FROM embeddings WHERE len(embedding) > 0 AND len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)"""
