"""Reference SQL for the full refresh: the eleven tables it writes and their row counts."""

from wellspring.plans.ingest_sql import CELLS_CTE

REFRESH_LAYERS_SQL = CELLS_CTE + """,
n AS (
    SELECT
        count(*) FILTER (WHERE family = 'access') AS access_rows,
        count(DISTINCT (area_code, year)) FILTER (WHERE family = 'access' AND category IN ('rural', 'urban'))
            AS access_wide_rows,
        count(*) FILTER (WHERE family = 'service') AS service_rows,
        count(DISTINCT (area_code, year)) FILTER (WHERE family = 'stress') AS stress_rows,
        count(DISTINCT (area_code, year)) FILTER (WHERE family = 'withdrawal') AS withdrawal_rows
    FROM cells
)
SELECT 'processed' AS layer, 'improved_transformed' AS table_name, access_rows AS row_count FROM n
UNION ALL SELECT 'processed', 'improved_pivoted', access_wide_rows FROM n
UNION ALL SELECT 'processed', 'overall_table', service_rows FROM n
UNION ALL SELECT 'processed', 'stress_processed_table', stress_rows FROM n
UNION ALL SELECT 'processed', 'stress_pivoted', stress_rows FROM n
UNION ALL SELECT 'processed', 'withdrawl_perc', withdrawal_rows FROM n
UNION ALL SELECT 'processed', 'withdrawl_pivoted', withdrawal_rows FROM n
UNION ALL SELECT 'presentation', 'water_access_analysis', access_rows FROM n
UNION ALL SELECT 'presentation', 'water_service_analysis', service_rows FROM n
UNION ALL SELECT 'presentation', 'water_stress_analysis', stress_rows FROM n
UNION ALL SELECT 'presentation', 'withdrawl_analysis', withdrawal_rows FROM n
"""
