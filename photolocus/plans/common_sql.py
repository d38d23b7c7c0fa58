"""DuckDB SQL fragments shared by the reference queries.

The reference queries define each job's expected output as simply as possible. They favour brute force over speed
and share only word lists with the Spark jobs, so they provide an independent check.
"""

WHITESPACE = r"\t-\r\x{85}\p{Z}"
PHOTO_COLUMNS_SQL = (
    "photo_id, latitude, longitude, user_id, photo_link, photo_tags, date_taken"
)
IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in PHOTO_COLUMNS_SQL.split(", ")
)
RADII_KM = "(SELECT unnest([1, 10, 100, 500, 1000, 20000]) AS radius_km)"
RADII_DEGREES = "(SELECT unnest([0.00001, 0.0001, 0.01, 0.1, 1, 10, 100, 400]::DOUBLE[]) AS radius_deg)"


def is_valid_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    # Check for NaN explicitly: DuckDB skips range checks satisfied by Parquet statistics, which exclude NaN.
    in_range = f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180"
    return f"({in_range} AND ({latitude} + {longitude})::VARCHAR NOT LIKE '%nan')"


def snap_to_grid(scale: int = 100) -> str:
    return ", ".join(
        f"round_even({axis} * {scale}, 0) / {scale} + 0.0 AS {axis}"
        for axis in ("latitude", "longitude")
    )


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str, radius: float) -> str:
    cos_product = f"cos(radians({lat_a})) * cos(radians({lat_b}))"
    half_delta_lon = f"radians({lon_b} - {lon_a}) / 2"
    hav_angle = f"sin(radians({lat_b} - {lat_a}) / 2) ** 2 + {cos_product} * sin({half_delta_lon}) ** 2"
    complement = f"sin(radians({lat_b} + {lat_a}) / 2) ** 2 + {cos_product} * cos({half_delta_lon}) ** 2"
    return f"(2 * {radius} * atan2(sqrt({hav_angle}), sqrt({complement})))"


def lower(text: str) -> str:
    """Apply full Unicode lowercasing; DuckDB's ``lower`` mishandles the dotted capital I and the final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def remove_substrings(text: str, *substrings: str) -> str:
    for substring in substrings:
        text = f"replace({text}, '{substring}', '')"
    return text


def remove_pattern(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, '{pattern}', '', 'g')"


TAGS = f"regexp_extract_all(photo_tags, '[^{WHITESPACE}]+')"
TERMS = rf"regexp_extract_all({lower('photo_tags')}, '[\pL\pN_]{{2,}}')"
ERROR_KM = haversine("lt_predicted", "lng_predicted", "latitude", "longitude", 6371)
ERROR_DEG = "sqrt((lt_predicted - latitude) ** 2 + (lng_predicted - longitude) ** 2)"

DISTINCT_PHOTOS = "(SELECT DISTINCT * FROM train_photos)"
LOCATED_PHOTOS = f"(SELECT DISTINCT * FROM train_photos WHERE {is_valid_point()})"


def with_nearest_centroid(
    photos: str = LOCATED_PHOTOS, centroids: str = "map_centroids"
) -> str:
    """Build a subquery that adds the ``cluster_id`` and ``distance_deg`` of each photo's nearest centroid."""
    return f"""(
    SELECT p.*, nearest.id AS cluster_id, sqrt(nearest.squared) AS distance_deg
    FROM {photos} p JOIN (
        SELECT p.photo_id, min({{
            'squared': (p.latitude - c.latitude) * (p.latitude - c.latitude)
                + (p.longitude - c.longitude) * (p.longitude - c.longitude),
            'id': c.cluster_id}}) AS nearest
        FROM {photos} p, {centroids} c GROUP BY p.photo_id) USING (photo_id))"""


def term_counts(relation: str, id_column: str = "photo_id", terms: str = TERMS) -> str:
    return f"""(
    SELECT id, term, count(*) AS term_count
    FROM (SELECT {id_column} AS id, unnest({terms}) AS term FROM {relation}) GROUP BY ALL)"""


def normalised_tfidf(
    counts: str, n_documents: str, corpus_counts: str | None = None
) -> str:
    """Build a subquery that computes L2-normalised TF-IDF weights for ``(id, term, term_count)`` rows.

    Document frequencies come from ``corpus_counts`` if given, otherwise from ``counts``.
    """
    return f"""(
    SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM (
        SELECT *, term_count * (ln((1 + {n_documents}) / (1 + coalesce(doc_freq, 0))) + 1) AS raw
        FROM {counts}
        LEFT JOIN (SELECT term, count(*) AS doc_freq FROM {corpus_counts or counts} GROUP BY term) USING (term)))"""
