"""Reference SQL for the rescue of records without an area code, over the landed tables."""

from wellspring.plans.ingest_sql import CELLS_CTE

RECOVER_AREA_CODES_SQL = CELLS_CTE + """,
lost AS (
    SELECT DISTINCT family, record_id, file_name, geo_area_name, category, year_int, num, num_nan FROM labelled
    WHERE geo_area_code IS NULL AND NOT (geo_area_name IS NULL AND year IS NULL AND value IS NULL)
),
options AS (
    SELECT DISTINCT l.family, l.record_id, a.area_code FROM lost l
    JOIN geo_areas a ON lower(trim(nfc_normalize(a.area_name))) = lower(trim(nfc_normalize(l.geo_area_name)))
    JOIN landed o ON o.file_name = l.file_name AND o.geo_area_code = a.area_code
),
chosen AS (
    SELECT l.*, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN area_code END AS area_code
    FROM lost l LEFT JOIN (SELECT family, record_id, count(*) AS n, min(area_code) AS area_code FROM options GROUP BY ALL) o
        ON o.family = l.family AND o.record_id = l.record_id
)
SELECT family, record_id, candidates, area_code,
    area_code IS NOT NULL AND year_int IS NOT NULL AND file_name IN (SELECT file_name FROM export_files)
        AND (family IN ('service', 'stress') OR (family = 'access' AND num IS NOT NULL AND category <> '')
             OR (family = 'withdrawal' AND num_nan IS NOT NULL AND category IS NOT NULL))
        AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.family = chosen.family AND c.area_code = chosen.area_code
                        AND c.category = chosen.category AND c.year = chosen.year_int) AS new_cell
FROM chosen
"""
