"""Reference SQL for the extracts, over the landed tables."""

from wellspring.plans.ingest_sql import CELLS_CTE

CITED_EXTRACT_SQL = CELLS_CTE + """,
noted AS (
    SELECT c.*, a.area_name, nullif(r.footnote, '') AS footnote, CAST(timezone('UTC', c.landed_at) AS DATE) AS downloaded_on,
        coalesce(c.value <> c.parsed_value AND NOT isnan(c.value), false) AS modified
    FROM cells c
    JOIN (SELECT DISTINCT family, record_id, footnote FROM landed) r ON r.family = c.family AND r.record_id = c.record_id
    LEFT JOIN geo_areas a ON a.area_code = c.area_code
)
SELECT family, area_code, category, year, area_name, value, footnote, downloaded_on, modified,
    'Based on data downloaded from the indicator portal on ' || CAST(downloaded_on AS VARCHAR) || '.'
        || CASE WHEN modified THEN ' The data have been modified.' ELSE '' END AS citation
FROM noted
"""
