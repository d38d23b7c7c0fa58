"""DuckDB reference queries for the profiling jobs."""

from photolocus.plans.common_sql import (
    DISTINCT_PHOTOS,
    PHOTO_COLUMNS_SQL,
    TAGS,
    TERMS,
    lower,
    is_valid_point,
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, n_rows, n_rows - n_filled AS n_null, n_filled FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
        ON * EXCLUDE (n_rows) INTO NAME column_name VALUE n_filled)"""
    for table in ("train_photos", "test_photos", "photo_metadata")
)

POINT_QUALITY_COUNTS = f"""
SELECT shard, CASE
    WHEN coalesce(latitude::VARCHAR || longitude::VARCHAR, 'nan') LIKE '%nan%' THEN 'missing'
    WHEN {is_valid_point()} THEN if(latitude = 0 AND longitude = 0, 'zero', 'plausible')
    ELSE if({is_valid_point("longitude", "latitude")}, 'swapped', 'out_of_range') END AS point_state,
    count(*) AS n_photos
FROM {DISTINCT_PHOTOS} GROUP BY ALL"""

HEAD_AND_TAIL = " UNION ALL ".join(
    f"""
    SELECT '{end_name}' AS end_name, row_number() OVER (ORDER BY photo_id {direction})::INT AS row_no, {PHOTO_COLUMNS_SQL}
    FROM {DISTINCT_PHOTOS} QUALIFY row_no <= 5"""
    for end_name, direction in (("head", "ASC"), ("tail", "DESC"))
)

USER_OVERLAP = """
SELECT user_id, n_test, n_train, n_test * n_train AS n_pairs
FROM (SELECT user_id, count(*) AS n_test FROM test_photos GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS n_train FROM train_photos GROUP BY user_id) USING (user_id)"""

DISTINCT_COUNTS = f"""
SELECT count(DISTINCT photo_id) AS n_photos, count(DISTINCT user_id) AS n_users,
    (SELECT count(DISTINCT tag) FROM (SELECT unnest({TAGS}) AS tag FROM train_photos)) AS n_tags,
    (SELECT count(DISTINCT term) FROM (SELECT unnest({TERMS}) AS term FROM train_photos)) AS n_terms,
    count(DISTINCT (latitude, longitude)) FILTER {is_valid_point()} AS n_locations
FROM train_photos"""

RANKED_TAGS = f"""
SELECT tag, count(*) AS n_uses, row_number() OVER (ORDER BY count(*) DESC, tag) AS rank_no
FROM (SELECT unnest({TAGS}) AS tag FROM {DISTINCT_PHOTOS}) GROUP BY tag"""

FIRST_SEEN_TAGS = f"""
SELECT row_number() OVER (ORDER BY photo_id, tag_no)::INT AS seen_no, * FROM (
    SELECT DISTINCT ON (tag) *
    FROM (SELECT unnest({TAGS}) AS tag, photo_id, generate_subscripts({TAGS}, 1)::INT AS tag_no FROM train_photos)
    ORDER BY photo_id, tag_no)
QUALIFY seen_no <= 1000"""

MACHINE_TAG_USAGE = f"""
SELECT CASE WHEN regexp_matches(tag, '^geo:?(lat|lon)=[0-9]') THEN 'geo'
        WHEN regexp_matches(tag, '^[a-z]+:') THEN 'triple' ELSE 'pair' END AS tag_kind,
    split_part(tag, '=', 1) AS tag_key, count(*) AS n_uses, count(DISTINCT user_id) AS n_users
FROM (SELECT user_id, {lower("raw")} AS tag FROM (SELECT user_id, unnest({TAGS}) AS raw FROM {DISTINCT_PHOTOS}))
WHERE regexp_matches(tag, '^([a-z]+:)?[a-z]+=[a-z0-9_]') GROUP BY ALL"""
