"""Reference SQL for the analyses, over the landed tables (see :mod:`wellspring.plans.ingest_sql`)."""

from wellspring.plans.ingest_sql import CELLS_CTE, STRESS_TABLE_BODY, WITHDRAWAL_TABLE_BODY

ACCESS_ANALYSIS_SQL = CELLS_CTE + """,
access AS (SELECT area_code, category AS area_type, year AS y, value AS v FROM cells WHERE family = 'access'),
a AS (
    SELECT area_code, area_type, y, v,
        lag(v) OVER (PARTITION BY area_code, area_type ORDER BY y) AS prev,
        max(CASE WHEN area_type = 'urban' THEN v END) OVER (PARTITION BY area_code, y) AS u,
        max(CASE WHEN area_type = 'rural' THEN v END) OVER (PARTITION BY area_code, y) AS r,
        max(CASE WHEN y = 2000 THEN v END) OVER s AS v0,
        max(CASE WHEN y = 2022 THEN v END) OVER s AS v1,
        avg(v) OVER s AS mean_access, quantile_disc(v, 0.5) OVER s AS median_access,
        min(v) OVER s AS min_access, max(v) OVER s AS max_access,
        var_samp(v) OVER s AS variance_access, stddev_samp(v) OVER s AS stddev_access
    FROM access
    WINDOW s AS (PARTITION BY area_code, area_type)
)
SELECT area_code, area_type, make_date(y, 1, 1) AS year, v AS access_percentage, prev AS prev_year_access,
    (v - prev) / nullif(prev, 0) * 100 AS yoy_growth_rate,
    CASE WHEN u IS NOT NULL AND r IS NOT NULL THEN u END AS urban_access,
    CASE WHEN u IS NOT NULL AND r IS NOT NULL THEN r END AS rural_access,
    u - r AS urban_rural_gap,
    (v1 - v0) / nullif(v0, 0) * 100 AS overall_growth_rate,
    mean_access, median_access, min_access, max_access, variance_access, stddev_access
FROM a
"""

SERVICE_ANALYSIS_SQL = CELLS_CTE + """,
svc AS (SELECT area_code, year AS y, value AS v FROM cells WHERE family = 'service'),
s AS (
    SELECT area_code, y, v,
        lag(v) OVER (PARTITION BY area_code ORDER BY y) AS prev,
        first_value(v) OVER (PARTITION BY area_code ORDER BY y
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f,
        max(CASE WHEN y = 2000 THEN v END) OVER (PARTITION BY area_code) AS v0,
        max(CASE WHEN y = 2022 THEN v END) OVER (PARTITION BY area_code) AS v1
    FROM svc
)
SELECT area_code, make_date(y, 1, 1) AS year, v AS service_percentage, v - prev AS yoy_change,
    (pow(v / nullif(f, 0), 1.0 / 22) - 1) * 100 AS avg_annual_growth_rate,
    (v1 - v0) / nullif(v0, 0) * 100 AS overall_percentage_change
FROM s
"""

_STRESS_ALL = ("agriculture_water_stress", "industry_water_stress", "services_water_stress", "total_water_stress")
_STRESS_SECTORS = _STRESS_ALL[:3]


def _stress_select() -> str:
    cols = ["area_code", "year", *_STRESS_SECTORS, "unknown", "total_water_stress"]
    cols += [f"{m} - lag({m}) OVER (PARTITION BY area_code ORDER BY year) AS {m}_yoy_change" for m in _STRESS_ALL]
    cols += [f"{m} / nullif(total_water_stress, 0) * 100 AS {m}_percentage" for m in _STRESS_SECTORS]
    for m in _STRESS_ALL:
        v0 = f"max(CASE WHEN year = 2000 THEN {m} END) OVER (PARTITION BY area_code)"
        v1 = f"max(CASE WHEN year = 2021 THEN {m} END) OVER (PARTITION BY area_code)"
        cols += [f"({v1} - {v0}) / nullif({v0}, 0) * 100 AS {m}_overall_change",
                 f"avg({m}) OVER (PARTITION BY area_code) AS {m}_mean",
                 f"stddev_samp({m}) OVER (PARTITION BY area_code) AS {m}_stddev",
                 f"min({m}) OVER (PARTITION BY area_code) AS {m}_min",
                 f"max({m}) OVER (PARTITION BY area_code) AS {m}_max"]
    return "SELECT " + ",\n    ".join(cols) + "\nFROM stress_table\n"


STRESS_ANALYSIS_SQL = CELLS_CTE + "," + STRESS_TABLE_BODY + _stress_select()

# The withdrawal analysis without its load time, which is taken at run time.
WITHDRAWAL_ANALYSIS_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """
SELECT area_code, year, total_water_withdrawal, agricultural_water_withdrawal, industrial_water_withdrawal,
    municipal_water_withdrawal, agricultural_percentage, industrial_percentage, municipal_percentage,
    total_water_withdrawal - lag(total_water_withdrawal) OVER w AS total_change_from_previous_year,
    (total_water_withdrawal - lag(total_water_withdrawal) OVER w)
        / nullif(lag(total_water_withdrawal) OVER w, 0) * 100 AS total_percent_change_from_previous_year
FROM withdrawal_table
WINDOW w AS (PARTITION BY area_code ORDER BY year)
"""

WITHDRAWAL_PERIOD_REPORT_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """
SELECT area_code, year, agricultural_water_withdrawal, industrial_water_withdrawal, municipal_percentage
FROM withdrawal_table WHERE year BETWEEN 2000 AND 2022
ORDER BY area_code, year
"""

# Worldwide stress per year, from the areas that report all three sectors and a total withdrawal.
WORLD_WATER_STRESS_SQL = CELLS_CTE + "," + STRESS_TABLE_BODY + "," + WITHDRAWAL_TABLE_BODY + """,
years AS (
    SELECT year, count(*) AS areas, sum(total_water_withdrawal) AS withdrawal,
           sum(total_water_withdrawal / total_water_stress * 100) AS available
    FROM stress_table JOIN withdrawal_table USING (area_code, year)
    WHERE agriculture_water_stress IS NOT NULL AND industry_water_stress IS NOT NULL AND services_water_stress IS NOT NULL
      AND total_water_stress > 0 AND total_water_withdrawal > 0 AND NOT isnan(total_water_withdrawal)
    GROUP BY year
),
world AS (SELECT *, withdrawal / available * 100 AS stress_percent FROM years),
summary AS (
    SELECT max(stress_percent) FILTER (year = 2000) AS v0, max(stress_percent) FILTER (year = 2021) AS v1, avg(stress_percent) AS mean_stress,
           stddev_samp(stress_percent) AS stddev_stress, min(stress_percent) AS min_stress, max(stress_percent) AS max_stress
    FROM world
)
SELECT world.*, stress_percent - lag(stress_percent) OVER (ORDER BY year) AS yoy_change, (v1 - v0) / v0 * 100 AS overall_change,
       mean_stress, stddev_stress, min_stress, max_stress
FROM world, summary
"""
