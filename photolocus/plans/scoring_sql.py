"""DuckDB reference queries for the deterministic scoring jobs."""

from photolocus.plans.common_sql import (
    ERROR_DEG,
    ERROR_KM,
    RADII_DEGREES,
    RADII_KM,
    is_valid_point,
)
from photolocus.plans.ingest_sql import ACCEPTED_COORDINATES, LAST_RUN_LINES

_RUNS = "(SELECT DISTINCT run_name FROM run_predictions)"

SCORED_PREDICTIONS = f"""(
    SELECT *, {ERROR_KM} AS km, {ERROR_DEG} AS degrees FROM (
        SELECT DISTINCT ON (run_name, photo_id) * FROM run_predictions
        WHERE {is_valid_point("lt_predicted", "lng_predicted")} ORDER BY line_id DESC)
    LEFT JOIN (SELECT photo_id, latitude, longitude FROM test_photos) USING (photo_id))"""

RUN_FILE_SCORES = f"""
WITH truth AS (
    SELECT DISTINCT ON (photo_id) photo_id, latitude, longitude FROM ({ACCEPTED_COORDINATES})
    WHERE file_kind = 'truth' ORDER BY file_name DESC, line_id DESC),
scored AS (SELECT file_name, photo_id, {ERROR_KM} AS km FROM ({LAST_RUN_LINES}) LEFT JOIN truth USING (photo_id))
SELECT file_name, radius_km, count(photo_id) AS n_submitted, (SELECT count(*) FROM truth) AS n_truth,
    count(km) AS n_matched, count(*) FILTER (km <= radius_km) AS n_within,
    100 * n_within / nullif(n_matched, 0) AS pct_within, median(km) AS median_km
FROM (SELECT DISTINCT file_name FROM text_lines WHERE file_kind = 'run') LEFT JOIN scored USING (file_name), {RADII_KM}
GROUP BY file_name, radius_km"""

PREDICTION_ERRORS = f"""
SELECT run_name, photo_id, lt_predicted, lng_predicted, latitude, longitude, round(km, 6) AS error_km
FROM {SCORED_PREDICTIONS} WHERE km IS NOT NULL"""

DEGREE_ACCURACY = f"""
SELECT run_name, radius_deg, (SELECT count(*) FROM test_photos) AS n_photos,
    count(*) FILTER (round(degrees, 9) < radius_deg) AS n_within,
    n_within / (SELECT nullif(count(*), 0) FROM test_photos) AS share_within
FROM {_RUNS} LEFT JOIN {SCORED_PREDICTIONS} USING (run_name), {RADII_DEGREES} GROUP BY run_name, radius_deg"""

HIT_RATES = f"""
SELECT run_name, test_set, count(*) AS n_photos, count(km) AS n_matched, count(*) FILTER (km <= 1) AS n_hits,
    n_hits / n_photos AS hit_rate, median(km) AS median_km
FROM (SELECT run_name, test_set, photo_id FROM {_RUNS}, test_photos)
LEFT JOIN {SCORED_PREDICTIONS} USING (run_name, photo_id) GROUP BY run_name, test_set"""

ESTIMATE_CORRELATION = f"""
SELECT run_name, count(km) AS n_pairs, avg(est_error) AS mean_estimated_km, avg(km) AS mean_true_km,
    CASE WHEN count(DISTINCT km) > 1 AND count(DISTINCT est_error) > 1 THEN corr(est_error, km) END AS correlation
FROM {_RUNS}
LEFT JOIN (FROM {SCORED_PREDICTIONS} WHERE km IS NOT NULL AND isfinite(est_error) AND est_error >= 0) USING (run_name)
GROUP BY run_name"""
