"""Reference SQL for the findings and reports, over the landed tables."""

from wellspring.plans.ingest_sql import CELLS_CTE, STRESS_TABLE_BODY, WITHDRAWAL_TABLE_BODY

_ACCESS = """,
access AS (SELECT area_code, category AS area_type, year, value AS v FROM cells WHERE family = 'access')
"""

GAP_CHANGE_SQL = CELLS_CTE + _ACCESS + """,
g AS (
    SELECT area_code,
        max(CASE WHEN area_type = 'urban' AND year = 2000 THEN v END)
          - max(CASE WHEN area_type = 'rural' AND year = 2000 THEN v END) AS gap_start,
        max(CASE WHEN area_type = 'urban' AND year = 2022 THEN v END)
          - max(CASE WHEN area_type = 'rural' AND year = 2022 THEN v END) AS gap_end
    FROM access GROUP BY area_code
)
SELECT area_code, gap_start, gap_end, (gap_end - gap_start) / nullif(gap_start, 0) * 100 AS gap_change_percent FROM g
"""

POINT_CHANGE_BODY = """,
point_change AS (
    SELECT area_code, area_type,
        max(CASE WHEN year = 2000 THEN v END) AS start_value,
        max(CASE WHEN year = 2022 THEN v END) AS end_value
    FROM access GROUP BY area_code, area_type
)
"""

POINT_CHANGE_SQL = CELLS_CTE + _ACCESS + POINT_CHANGE_BODY + """
SELECT area_code, area_type, start_value, end_value, end_value - start_value AS point_change FROM point_change
"""

TOP_RURAL_GAINERS_SQL = CELLS_CTE + _ACCESS + POINT_CHANGE_BODY + """
SELECT CAST(row_number() OVER (ORDER BY end_value - start_value DESC, area_code) AS INTEGER) AS position,
    area_code, start_value, end_value, end_value - start_value AS point_change
FROM point_change WHERE area_type = 'rural' AND end_value - start_value IS NOT NULL
ORDER BY position LIMIT 20
"""


def _peak_sql(source: str, value: str) -> str:
    return f"""
SELECT area_code, max({value}) AS peak_value,
    CAST(min(year) FILTER (WHERE is_peak) AS INTEGER) AS first_peak_year,
    CAST(max(year) FILTER (WHERE is_peak) AS INTEGER) AS last_peak_year,
    CAST(max(year) AS INTEGER) AS latest_year,
    arg_max({value}, year) AS latest_value
FROM (SELECT *, {value} = max({value}) OVER (PARTITION BY area_code) AS is_peak FROM {source})
GROUP BY area_code
"""


PEAK_PERIOD_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """,
counted AS (SELECT area_code, year, total_water_withdrawal FROM withdrawal_table
            WHERE total_water_withdrawal IS NOT NULL AND NOT isnan(total_water_withdrawal))
""" + _peak_sql("counted", "total_water_withdrawal")

STRESS_PEAK_PERIOD_SQL = CELLS_CTE + "," + STRESS_TABLE_BODY + _peak_sql("stress_table", "total_water_stress")

SECTOR_RANKING_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """,
pairs AS (
    SELECT area_code, year, 'agricultural' AS sector, agricultural_percentage AS share FROM withdrawal_table
    UNION ALL SELECT area_code, year, 'industrial', industrial_percentage FROM withdrawal_table
    UNION ALL SELECT area_code, year, 'municipal', municipal_percentage FROM withdrawal_table
)
SELECT area_code, year, sector, share,
    CAST(rank() OVER (PARTITION BY area_code, year ORDER BY share DESC) AS INTEGER) AS sector_rank,
    min(share) OVER (PARTITION BY area_code, sector) AS min_share
FROM pairs WHERE share IS NOT NULL AND NOT isnan(share)
"""

TOP_ACCESS_AREAS_SQL = CELLS_CTE + _ACCESS + """
SELECT * FROM (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, area_code) AS INTEGER) AS position,
        area_code, v AS access_percentage
    FROM access WHERE area_type = 'national'
) WHERE position <= 10
"""

WIDEST_GAPS_SQL = CELLS_CTE + _ACCESS + """,
gaps AS (
    SELECT area_code, year, max(CASE WHEN area_type = 'urban' THEN v END) AS urban_access,
        max(CASE WHEN area_type = 'rural' THEN v END) AS rural_access
    FROM access GROUP BY area_code, year
)
SELECT * FROM (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY urban_access - rural_access DESC, area_code)
                      AS INTEGER) AS position,
        area_code, urban_access, rural_access, urban_access - rural_access AS gap
    FROM gaps WHERE urban_access IS NOT NULL AND rural_access IS NOT NULL
) WHERE position <= 10
"""

_SERVICE = """,
svc AS (SELECT area_code, year, value FROM cells WHERE family = 'service')
"""

SERVICE_GROWTH_LEADERS_SQL = CELLS_CTE + _SERVICE + """,
growth AS (
    SELECT area_code, (max(CASE WHEN year = 2022 THEN value END) - max(CASE WHEN year = 2000 THEN value END))
        / nullif(max(CASE WHEN year = 2000 THEN value END), 0) * 100 AS overall_percentage_change
    FROM svc GROUP BY area_code
)
SELECT CAST(row_number() OVER (ORDER BY overall_percentage_change DESC, area_code) AS INTEGER) AS position,
    area_code, overall_percentage_change
FROM growth WHERE overall_percentage_change IS NOT NULL
ORDER BY position LIMIT 20
"""

LATEST_VALUES_SQL = CELLS_CTE + """
SELECT family, area_code, category, max(year) AS latest_year, arg_max(value, year) AS latest_value,
    count(*) AS n_years
FROM cells WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY family, area_code, category
"""

SERVICE_SUMMARY_SQL = CELLS_CTE + _SERVICE + """
SELECT area_code, avg(value) AS mean_service_percentage, stddev_samp(value) AS stddev_service_percentage,
    min(value) AS min_service_percentage, max(value) AS max_service_percentage
FROM svc GROUP BY area_code
"""

SERVICE_SIGNIFICANT_CHANGES_SQL = CELLS_CTE + _SERVICE + """
SELECT * FROM (
    SELECT area_code, make_date(year, 1, 1) AS year, value AS service_percentage,
        value - lag(value) OVER (PARTITION BY area_code ORDER BY year) AS yoy_change
    FROM svc
) WHERE round(abs(yoy_change), 9) > 2
"""

STRESS_SIGNIFICANT_CHANGES_SQL = CELLS_CTE + "," + STRESS_TABLE_BODY + """
SELECT * FROM (
    SELECT area_code, year,
        total_water_stress - lag(total_water_stress) OVER (PARTITION BY area_code ORDER BY year)
            AS total_water_stress_yoy_change
    FROM stress_table
) WHERE round(abs(total_water_stress_yoy_change), 9) > 3
"""

STRESS_SECTOR_COUNTS_SQL = r"""
SELECT sector, count(DISTINCT record_id) AS record_count FROM (
    SELECT record_id, CASE
            WHEN contains(portal_level, 'Agriculture, forestry and fishing') THEN 'Agriculture'
            WHEN contains(portal_level, 'Industry') THEN 'Industry'
            WHEN contains(portal_level, 'Services') THEN 'Services'
            ELSE 'Unknown' END AS sector
    FROM stress_raw
    WHERE geo_area_code IS NOT NULL
      AND regexp_matches(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
)
GROUP BY sector
"""
