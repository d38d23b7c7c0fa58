"""DuckDB reference queries for the cleaning jobs."""

from photolocus.functions.tags import (
    BLACKLIST,
    EXPOSURE_NOISE,
    GEO_KEYS,
    GEO_NOISE,
    SITE_STOP_WORDS,
)
from photolocus.plans.common_sql import (
    IS_COMPLETE,
    DISTINCT_PHOTOS,
    PHOTO_COLUMNS_SQL,
    RADII_KM,
    TAGS,
    WHITESPACE,
    remove_pattern,
    haversine,
    lower,
    snap_to_grid,
    is_valid_point,
    remove_substrings,
)

_WITHOUT_IP_ADDRESSES = remove_pattern(
    "split_part(replace(photo_tags, chr(10), ' '), '[[User', 1)",
    r"\p{Nd}{1,3}(\.\p{Nd}{1,3}){3}",
)
_WITHOUT_URLS = remove_pattern(
    lower(_WITHOUT_IP_ADDRESSES), f"http://[^{WHITESPACE}]*[{WHITESPACE}]?"
)
_ASCII_WORDS = remove_pattern(_WITHOUT_URLS, r"[^\x00-\x20\x7f0-9A-Za-z\\]")
_SCRUBBED_TAGS = f"CASE WHEN photo_tags IS NOT NULL THEN {_ASCII_WORDS} END"

_TRAIN_AND_TEST = f"(SELECT 'train' AS side, {PHOTO_COLUMNS_SQL} FROM train_photos UNION ALL SELECT 'test', {PHOTO_COLUMNS_SQL} FROM test_photos)"


def scrub_with_blacklist(photos: str) -> str:
    scrubbed_tags = f"list_reduce([{_SCRUBBED_TAGS}] || repeat([''], 7), lambda rest, pass: {remove_substrings('rest', *BLACKLIST)})"
    return f"""
    SELECT {PHOTO_COLUMNS_SQL} FROM (SELECT * REPLACE ({scrubbed_tags} AS photo_tags) FROM {photos})
    WHERE {IS_COMPLETE} AND regexp_matches(photo_tags, '[^{WHITESPACE}]')"""


def _clean_words(drop_condition: str, word_expr: str, stop_words: list[str]) -> str:
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {_TRAIN_AND_TEST} WHERE {IS_COMPLETE}),
    tags AS (SELECT row_no, unnest({TAGS}) AS raw, generate_subscripts({TAGS}, 1) AS place FROM numbered),
    words AS (
        SELECT row_no, {word_expr} AS word, min(place) AS place
        FROM (SELECT *, {lower("raw")} AS tag FROM tags) WHERE NOT ({drop_condition}) GROUP BY ALL),
    cleaned AS (
        SELECT row_no, string_agg(word, ' ' ORDER BY place) AS words FROM words
        WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words) AND word NOT IN {tuple(stop_words)}
        GROUP BY row_no)
    SELECT numbered.* EXCLUDE (row_no) REPLACE (words AS photo_tags) FROM numbered JOIN cleaned USING (row_no)"""


def deduplicate_bulk_uploads(photos: str, order_by: str = "photo_id") -> str:
    return f"""
    SELECT {PHOTO_COLUMNS_SQL} FROM (SELECT * REPLACE ({snap_to_grid()}) FROM {photos})
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, user_id, photo_tags ORDER BY {order_by}) = 1"""


def _extract_geo_strings(photos: str) -> str:
    return f"""(
    SELECT *, regexp_extract(photo_tags, 'geolat[{WHITESPACE}]*([^{WHITESPACE}]*)', 1) AS north,
        regexp_extract(photo_tags, 'geolon[{WHITESPACE}]*([^{WHITESPACE}]*)', 1) AS east
    FROM (SELECT * REPLACE ({remove_substrings("photo_tags", ":", "=")} AS photo_tags) FROM {photos})
    WHERE contains(photo_tags, 'geolat'))"""


def parse_tag_coordinates(photos: str) -> str:
    return rf"""
    SELECT photo_id, latitude, longitude, photo_tags,
        CASE WHEN readable THEN north::DOUBLE END AS tag_latitude,
        CASE WHEN readable THEN east::DOUBLE END AS tag_longitude
    FROM (
        SELECT *, regexp_full_match(north || ' ' || east || ' ', '([+-]?[0-9]+(\.[0-9]+)? ){{2}}') AS readable
        FROM {_extract_geo_strings(photos)})"""


SCRUBBED_TRAINING_PHOTOS = f"SELECT {PHOTO_COLUMNS_SQL} FROM (SELECT * REPLACE ({_SCRUBBED_TAGS} AS photo_tags) FROM train_photos)"

SCRUBBED_TEST_PHOTOS = f"SELECT * REPLACE ({_SCRUBBED_TAGS} AS photo_tags) FROM test_photos WHERE COLUMNS(*) IS NOT NULL"

BLACKLIST_SCRUBBED_PHOTOS = scrub_with_blacklist("train_photos")

_CLEANED_WORD = remove_pattern("tag", r"[^\pL\pN_]")
_IS_GEO_TAG = "regexp_matches(tag, '^(geo:lat|geo:lon|geolat|geolon)=[0-9]')"

CLEANED_WORDS = _clean_words(
    "regexp_matches(tag, '^[a-z]+:[a-z]+=[a-z0-9_]')",
    remove_pattern(_CLEANED_WORD, "[0-9]"),
    [*SITE_STOP_WORDS, *GEO_KEYS],
)

CLEANED_WORDS_WITH_GEO = _clean_words(
    f"regexp_matches(tag, '^([a-z]+:)?[a-z]+=[a-z0-9_]') AND NOT {_IS_GEO_TAG}",
    f"if({_IS_GEO_TAG}, {_CLEANED_WORD}, {remove_pattern(_CLEANED_WORD, '[0-9]')})",
    SITE_STOP_WORDS,
)

TRIMMED_PHOTOS = f"""
SELECT {PHOTO_COLUMNS_SQL}
FROM (SELECT * REPLACE ({remove_pattern("photo_tags", f"^[{WHITESPACE}]+|[{WHITESPACE}]+$")} AS photo_tags) FROM train_photos)
WHERE photo_tags <> ''"""

_LONG_TOKENS = f"array_to_string([tag FOR tag IN {TAGS} IF length(tag) >= 4], ' ')"

DENOISED_PHOTOS = rf"""
SELECT * FROM (
    SELECT * EXCLUDE (photo_link) REPLACE (CASE
        WHEN side = 'train' THEN trim({remove_substrings(_LONG_TOKENS, *GEO_NOISE)}, ' ')
        WHEN length(photo_tags) >= 4 THEN {remove_substrings("photo_tags", *GEO_NOISE)} END AS photo_tags)
    FROM (
        SELECT * REPLACE ({remove_substrings(remove_pattern("photo_tags", r"\p{Nd}"), *EXPOSURE_NOISE)} AS photo_tags)
        FROM {_TRAIN_AND_TEST}))
WHERE photo_tags <> ''"""

_PHOTOS_BY_CLEANER = {
    "none": "train_photos",
    "scrub": f"({SCRUBBED_TRAINING_PHOTOS})",
    "blacklist": f"({BLACKLIST_SCRUBBED_PHOTOS})",
    "words": f"({CLEANED_WORDS}) WHERE side = 'train'",
    "words_and_geo": f"({CLEANED_WORDS_WITH_GEO}) WHERE side = 'train'",
    "noise": f"({DENOISED_PHOTOS}) WHERE side = 'train'",
}

CLEANER_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS cleaner_name, count(DISTINCT photo_id) AS n_photos, count(*) AS n_uses,
        count(DISTINCT tag) AS n_tags
    FROM (SELECT photo_id, unnest({TAGS}) AS tag FROM (SELECT DISTINCT * FROM {photos})) HAVING count(*) > 0"""
    for name, photos in _PHOTOS_BY_CLEANER.items()
)

TAG_COORDINATES = parse_tag_coordinates(DISTINCT_PHOTOS)

TAG_COORDINATE_FAILURES = rf"""
SELECT parse_mode, count(photo_id) AS n_photos,
    count(*) FILTER (NOT (regexp_full_match(north, pattern) AND regexp_full_match(east, pattern))) AS n_failed,
    n_failed / nullif(n_photos, 0) AS failure_rate
FROM (VALUES ('decimal', '[+-]?[0-9]+(\.[0-9]+)?'), ('integer', '[+-]?[0-9]+')) modes(parse_mode, pattern)
LEFT JOIN {_extract_geo_strings(DISTINCT_PHOTOS)} ON true GROUP BY parse_mode"""

GEO_TAG_ACCURACY = f"""
SELECT radius_km, count(photo_id) AS n_photos, count(km) AS n_scored, count(*) FILTER (km <= radius_km) AS n_within,
    100 * n_within / nullif(n_scored, 0) AS pct_within, median(km) AS median_km
FROM {RADII_KM} LEFT JOIN (
    SELECT photo_id, CASE WHEN {is_valid_point("tag_latitude", "tag_longitude")}
        THEN {haversine("tag_latitude", "tag_longitude", "latitude", "longitude", 6371)} END AS km
    FROM ({TAG_COORDINATES}) WHERE {is_valid_point()}) ON true
GROUP BY radius_km"""

BULK_DEDUPLICATED_PHOTOS = deduplicate_bulk_uploads("train_photos")

NON_SUBSUMED_PHOTOS = f"""
WITH photos AS MATERIALIZED (SELECT *, list_distinct(coalesce({TAGS}, [])) AS tags FROM ({BULK_DEDUPLICATED_PHOTOS}))
SELECT * EXCLUDE (tags) FROM photos p ANTI JOIN photos other
ON p.latitude IS NOT DISTINCT FROM other.latitude AND p.longitude IS NOT DISTINCT FROM other.longitude
    AND p.user_id IS NOT DISTINCT FROM other.user_id AND list_has_all(other.tags, p.tags)
    AND (len(other.tags) > len(p.tags) OR other.photo_id < p.photo_id)"""

DEDUP_STAGE_COUNTS = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT whole) AS n_distinct,
    count(DISTINCT (whole.latitude, whole.longitude, photo_tags)) AS n_same_point,
    count(DISTINCT (latitude, longitude, photo_tags)) AS n_same_cell
FROM (SELECT user_id, photo_tags, {snap_to_grid()}, p AS whole FROM train_photos p) GROUP BY user_id"""
