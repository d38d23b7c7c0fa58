"""DuckDB reference queries for the ingestion jobs."""

from photolocus.plans.common_sql import DISTINCT_PHOTOS, is_valid_point


def _parse_number(field: str) -> str:
    return rf"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN {field}::DOUBLE END"


_PARSED_LINES = rf"""(
    SELECT *, CASE
        WHEN regexp_full_match(line_text, '[ \t\r]*') THEN 'blank'
        WHEN file_kind <> 'run' AND fields[1] = 'photoID' THEN 'header'
        WHEN photo_id IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'malformed'
        WHEN NOT {is_valid_point()} THEN 'out_of_range'
        ELSE 'accepted' END AS status
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN fields[1]::BIGINT END AS photo_id,
            {_parse_number("fields[2]")} AS latitude,
            {_parse_number("fields[3]")} AS longitude,
            CASE WHEN len(fields) = 4 THEN {_parse_number("fields[4]")} END AS est_error
        FROM (
            SELECT *, CASE WHEN file_kind = 'run'
                THEN [trim(field, ' ' || chr(9)) FOR field IN string_split(replace(line_text, chr(13), ''), ';')]
                ELSE regexp_extract_all(line_text, '[^ \t\r]+') END AS fields
            FROM text_lines)))"""

ACCEPTED_COORDINATES = f"""
SELECT line_id, file_name, file_kind, photo_id, latitude, longitude FROM {_PARSED_LINES}
WHERE status = 'accepted' AND file_kind IN ('training', 'truth')"""

LAST_RUN_LINES = f"""
SELECT file_name, photo_id, line_id, latitude AS lt_predicted, longitude AS lng_predicted, est_error
FROM {_PARSED_LINES} WHERE status = 'accepted' AND file_kind = 'run'
QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, photo_id)"""

LINE_STATUS_COUNTS = f"""
SELECT file_name, file_kind, count(*) AS n_lines,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'header') AS n_header,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'out_of_range') AS n_out_of_range,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    count(DISTINCT photo_id) FILTER (status = 'accepted') AS n_photos
FROM {_PARSED_LINES} GROUP BY file_name, file_kind"""

MERGED_SHARDS = """
SELECT photo_id, latitude, longitude, m.* EXCLUDE (photo_id, record_no)
FROM photo_coords JOIN photo_metadata m USING (photo_id) WHERE test_set = 0"""

TRUTH_WITH_METADATA = """
SELECT test_set, photo_id, latitude, longitude, m.* EXCLUDE (photo_id, shard, record_no)
FROM photo_coords LEFT JOIN photo_metadata m USING (photo_id) WHERE test_set BETWEEN 1 AND 5"""

STACKED_TABLES = """
SELECT 'train_photos' AS source_table, * FROM train_photos
UNION ALL BY NAME SELECT 'test_photos' AS source_table, * FROM test_photos
UNION ALL BY NAME SELECT 'photo_metadata' AS source_table, * FROM photo_metadata"""

DELIVERED_PHOTOS = """
SELECT photo_id, latitude, longitude, m.* EXCLUDE (photo_id, record_no)
FROM (SELECT DISTINCT ON (photo_id) * FROM photo_coords WHERE test_set = 0 ORDER BY record_no DESC)
JOIN (SELECT DISTINCT ON (photo_id) * FROM photo_metadata ORDER BY record_no DESC) m USING (photo_id)"""

UPSERTED_ARCHIVE = f"""
WITH delivered AS ({DELIVERED_PHOTOS})
SELECT *, if(photo_id IN (SELECT photo_id FROM train_photos), 'updated', 'inserted') AS change_kind FROM delivered
UNION ALL SELECT *, 'kept' FROM {DISTINCT_PHOTOS} ANTI JOIN delivered USING (photo_id)"""
