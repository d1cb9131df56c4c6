"""Reference SQL for the ingestion jobs, used by the tests as an independent statement of the rules.

The statements are plain SQL over the landed tables registered as views under
their own names (``access_raw`` … ``export_files``) and run unchanged in DuckDB.
Winners are chosen with a window ``row_number`` here, where the Spark jobs use a
max-by aggregate, so the two formulations check each other.
"""

# Competing records of every family and the winning record of each cell, as common table expressions.
CELLS_CTE = r"""
WITH landed AS (
    SELECT 'access' AS family, * FROM access_raw
    UNION ALL BY NAME SELECT 'service' AS family, * FROM service_raw
    UNION ALL BY NAME SELECT 'stress' AS family, * FROM stress_raw
    UNION ALL BY NAME SELECT 'withdrawal' AS family, * FROM withdrawal_raw
),
trimmed AS (
    SELECT *, regexp_replace(year, '^\s+|\s+$', '', 'g') AS yt,
              regexp_replace(value, '^\s+|\s+$', '', 'g') AS vt
    FROM landed
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(yt, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
             THEN TRY_CAST(trunc(TRY_CAST(yt AS DOUBLE)) AS INTEGER) END AS year_int,
        CASE WHEN regexp_matches(vt, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
             THEN TRY_CAST(vt AS DOUBLE) END AS num,
        CASE WHEN regexp_matches(vt, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
             THEN CAST(round(TRY_CAST(vt AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS rounded
    FROM trimmed
),
labelled AS (
    SELECT *,
        CASE family
            WHEN 'access' THEN regexp_extract(file_name, '(\w+)_improved\.csv$', 1)
            WHEN 'service' THEN 'overall'
            WHEN 'stress' THEN CASE
                WHEN contains(portal_level, 'Agriculture, forestry and fishing') THEN 'Agriculture'
                WHEN contains(portal_level, 'Industry') THEN 'Industry'
                WHEN contains(portal_level, 'Services') THEN 'Services'
                ELSE 'Unknown' END
            ELSE CASE lower(trim(indicator_name))
                WHEN 'total water withdrawal' THEN 'Total water withdrawal'
                WHEN 'agricultural water withdrawal' THEN 'Agricultural water withdrawal'
                WHEN 'industrial water withdrawal' THEN 'Industrial water withdrawal'
                WHEN 'municipal water withdrawal' THEN 'Municipal water withdrawal' END
        END AS category,
        CASE WHEN family = 'withdrawal' AND vt = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE num END AS num_nan
    FROM typed
),
competing AS (
    SELECT l.family, l.geo_area_code AS area_code, l.category, l.year_int AS year,
        CASE l.family WHEN 'access' THEN l.rounded WHEN 'withdrawal' THEN l.num_nan ELSE l.num END AS value,
        l.num_nan AS parsed_value, l.record_id, l.file_name, l.line_no,
        f.export_id, f.exported_at, f.landed_at
    FROM labelled l JOIN export_files f ON l.file_name = f.file_name
    WHERE l.geo_area_code IS NOT NULL AND l.year_int IS NOT NULL
      AND (   (l.family = 'access' AND l.num IS NOT NULL AND l.category <> '')
           OR  l.family IN ('service', 'stress')
           OR (l.family = 'withdrawal' AND l.num_nan IS NOT NULL AND l.category IS NOT NULL))
),
cells AS (
    SELECT * FROM competing
    QUALIFY row_number() OVER (PARTITION BY family, area_code, category, year
                               ORDER BY exported_at DESC, line_no DESC, record_id DESC) = 1
)
"""

UNIFIED_SERIES_SQL = CELLS_CTE + """
SELECT family, area_code, category, year, value, record_id, file_name, exported_at FROM cells
"""

ACCESS_LONG_SQL = CELLS_CTE + """
SELECT area_code, category AS area_type, make_date(year, 1, 1) AS year, value AS access_percentage
FROM cells WHERE family = 'access'
"""

ACCESS_WIDE_SQL = CELLS_CTE + """
SELECT area_code, make_date(year, 1, 1) AS year,
       max(CASE WHEN category = 'rural' THEN value END) AS rural,
       max(CASE WHEN category = 'urban' THEN value END) AS urban
FROM cells WHERE family = 'access' AND category IN ('rural', 'urban')
GROUP BY area_code, year
"""

SERVICE_TABLE_SQL = CELLS_CTE + """
SELECT area_code, year, value FROM cells WHERE family = 'service'
"""

# The stress table: sector values per area and year and the total of the three known sectors.
STRESS_TABLE_BODY = """
stress AS (
    SELECT area_code, year,
        max(CASE WHEN category = 'Agriculture' THEN value END) AS agriculture_water_stress,
        max(CASE WHEN category = 'Industry' THEN value END) AS industry_water_stress,
        max(CASE WHEN category = 'Services' THEN value END) AS services_water_stress,
        max(CASE WHEN category = 'Unknown' THEN value END) AS unknown
    FROM cells WHERE family = 'stress' GROUP BY area_code, year
),
stress_table AS (
    SELECT *, coalesce(agriculture_water_stress, 0) + coalesce(industry_water_stress, 0)
              + coalesce(services_water_stress, 0) AS total_water_stress
    FROM stress
)
"""

STRESS_TABLE_SQL = CELLS_CTE + "," + STRESS_TABLE_BODY + """
SELECT area_code, year, agriculture_water_stress, industry_water_stress, services_water_stress, unknown,
       CAST(total_water_stress AS DOUBLE) AS total_water_stress
FROM stress_table
"""

# The withdrawal table: the four volumes per area and year and the sector shares of the total.
WITHDRAWAL_TABLE_BODY = """
volumes AS (
    SELECT area_code, year,
        max(CASE WHEN category = 'Total water withdrawal' THEN value END) AS total_water_withdrawal,
        max(CASE WHEN category = 'Agricultural water withdrawal' THEN value END) AS agricultural_water_withdrawal,
        max(CASE WHEN category = 'Industrial water withdrawal' THEN value END) AS industrial_water_withdrawal,
        max(CASE WHEN category = 'Municipal water withdrawal' THEN value END) AS municipal_water_withdrawal
    FROM cells WHERE family = 'withdrawal' GROUP BY area_code, year
),
withdrawal_table AS (
    SELECT *,
        agricultural_water_withdrawal / nullif(total_water_withdrawal, 0) * 100 AS agricultural_percentage,
        industrial_water_withdrawal / nullif(total_water_withdrawal, 0) * 100 AS industrial_percentage,
        municipal_water_withdrawal / nullif(total_water_withdrawal, 0) * 100 AS municipal_percentage
    FROM volumes
)
"""

WITHDRAWAL_TABLE_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """
SELECT * FROM withdrawal_table
"""

# Versions of every cell: the last record of each export, where its value differs from the export before.
SERIES_HISTORY_SQL = CELLS_CTE + """,
said AS (
    SELECT * FROM competing
    QUALIFY row_number() OVER (PARTITION BY family, area_code, category, year, exported_at ORDER BY line_no DESC, record_id DESC) = 1
),
starts AS (
    SELECT * FROM said
    WINDOW w AS (PARTITION BY family, area_code, category, year ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT family, area_code, category, year, row_number() OVER w AS version, value,
       exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY family, area_code, category, year ORDER BY exported_at)
"""
