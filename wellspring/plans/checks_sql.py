"""Reference SQL for the consistency checks, coverage, regional roll-ups, trends and gap filling."""

from wellspring.plans.ingest_sql import CELLS_CTE, STRESS_TABLE_BODY, WITHDRAWAL_TABLE_BODY

_COUNTED = """,
counted AS (SELECT * FROM cells WHERE value IS NOT NULL AND NOT isnan(value))
"""
_ACCESS = """,
access AS (SELECT area_code, category AS area_type, year, value AS v FROM cells WHERE family = 'access'),
national AS (SELECT area_code, year, v AS access_percentage FROM access WHERE area_type = 'national')
"""

SECTOR_SUM_MISMATCH_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """,
full_rows AS (
    SELECT area_code, year, total_water_withdrawal,
        agricultural_water_withdrawal + industrial_water_withdrawal + municipal_water_withdrawal AS sector_sum
    FROM withdrawal_table
    WHERE total_water_withdrawal > 0 AND NOT isnan(total_water_withdrawal)
      AND agricultural_water_withdrawal IS NOT NULL AND NOT isnan(agricultural_water_withdrawal)
      AND industrial_water_withdrawal IS NOT NULL AND NOT isnan(industrial_water_withdrawal)
      AND municipal_water_withdrawal IS NOT NULL AND NOT isnan(municipal_water_withdrawal)
)
SELECT area_code, year, total_water_withdrawal, sector_sum, sector_sum - total_water_withdrawal AS difference
FROM full_rows WHERE abs(sector_sum - total_water_withdrawal) > 0.01 * total_water_withdrawal
"""

NATIONAL_BETWEEN_CHECK_SQL = CELLS_CTE + _ACCESS + """,
wide AS (
    SELECT area_code, year, max(CASE WHEN area_type = 'rural' THEN v END) AS rural,
        max(CASE WHEN area_type = 'urban' THEN v END) AS urban,
        max(CASE WHEN area_type = 'national' THEN v END) AS national
    FROM access GROUP BY area_code, year
)
SELECT area_code, year, rural, urban, national FROM wide
WHERE rural IS NOT NULL AND urban IS NOT NULL AND national IS NOT NULL
  AND (national < least(rural, urban) OR national > greatest(rural, urban))
"""

PERCENT_RANGE_CHECK_SQL = CELLS_CTE + _COUNTED + """
SELECT family, area_code, category, year, value FROM counted
WHERE family IN ('access', 'service') AND (value < 0 OR value > 100)
"""

SERIES_COVERAGE_SQL = CELLS_CTE + _COUNTED + """
SELECT family, area_code, category, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
    CAST(max(year) - min(year) + 1 - count(*) AS BIGINT) AS missing_years
FROM counted GROUP BY family, area_code, category
"""

CROSS_FAMILY_COVERAGE_SQL = CELLS_CTE + _COUNTED + """
SELECT area_code, year, bool_or(family = 'access') AS has_access, bool_or(family = 'service') AS has_service,
    bool_or(family = 'stress') AS has_stress, bool_or(family = 'withdrawal') AS has_withdrawal,
    CAST(count(DISTINCT family) AS INTEGER) AS n_families
FROM counted GROUP BY area_code, year
"""

REGIONAL_ACCESS_SUMMARY_SQL = CELLS_CTE + _ACCESS + """
SELECT g.parent_code AS region_code, n.year, count(*) AS n_areas, avg(n.access_percentage) AS mean_access,
    min(n.access_percentage) AS min_access, max(n.access_percentage) AS max_access,
    sum(CASE WHEN g.population > 0 THEN n.access_percentage * g.population END)
        / CAST(sum(CASE WHEN g.population > 0 THEN g.population END) AS DOUBLE) AS weighted_access
FROM national n JOIN geo_areas g ON n.area_code = g.area_code
WHERE g.parent_code IS NOT NULL
GROUP BY g.parent_code, n.year
"""

REGIONAL_WITHDRAWAL_TOTALS_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """
SELECT g.parent_code AS region_code, w.year, sum(w.total_water_withdrawal) AS total_withdrawal,
    count(*) AS n_areas
FROM withdrawal_table w JOIN geo_areas g ON w.area_code = g.area_code
WHERE g.parent_code IS NOT NULL AND w.total_water_withdrawal IS NOT NULL AND NOT isnan(w.total_water_withdrawal)
GROUP BY g.parent_code, w.year
"""

WITHDRAWAL_PER_CAPITA_SQL = CELLS_CTE + "," + WITHDRAWAL_TABLE_BODY + """,
latest AS (
    SELECT area_code, max(year) AS latest_year, arg_max(total_water_withdrawal, year) AS total_water_withdrawal
    FROM withdrawal_table
    WHERE total_water_withdrawal IS NOT NULL AND NOT isnan(total_water_withdrawal)
    GROUP BY area_code
)
SELECT l.area_code, l.latest_year, l.total_water_withdrawal, g.population,
    l.total_water_withdrawal * 1e9 / g.population AS m3_per_person
FROM latest l JOIN geo_areas g ON l.area_code = g.area_code
WHERE g.population > 0
"""

SERVICE_VS_ACCESS_SQL = CELLS_CTE + _ACCESS + """
SELECT n.area_code, n.year, n.access_percentage AS improved_access, s.value AS safely_managed,
    n.access_percentage - s.value AS difference
FROM national n JOIN cells s ON s.family = 'service' AND s.area_code = n.area_code AND s.year = n.year
WHERE s.value IS NOT NULL
"""

STRESS_ANOMALIES_SQL = CELLS_CTE + "," + STRESS_TABLE_BODY + """,
z AS (
    SELECT area_code, year, total_water_stress,
        avg(total_water_stress) OVER (PARTITION BY area_code) AS mean_total,
        stddev_samp(total_water_stress) OVER (PARTITION BY area_code) AS stddev_total
    FROM stress_table
)
SELECT area_code, year, total_water_stress, mean_total, stddev_total,
    (total_water_stress - mean_total) / stddev_total AS z_score
FROM z WHERE stddev_total > 0 AND abs((total_water_stress - mean_total) / stddev_total) > 2
"""

GAP_FILL_INTERPOLATION_SQL = CELLS_CTE + _ACCESS + """,
spans AS (SELECT area_code, area_type, min(year) AS y0, max(year) AS y1 FROM access GROUP BY ALL),
grid AS (SELECT area_code, area_type, CAST(unnest(range(y0, y1 + 1)) AS INTEGER) AS year FROM spans),
joined AS (
    SELECT g.area_code, g.area_type, g.year, a.v,
        (SELECT max(b.year) FROM access b WHERE b.area_code = g.area_code AND b.area_type = g.area_type
            AND b.year <= g.year) AS prev_year,
        (SELECT min(b.year) FROM access b WHERE b.area_code = g.area_code AND b.area_type = g.area_type
            AND b.year >= g.year) AS next_year
    FROM grid g LEFT JOIN access a ON a.area_code = g.area_code AND a.area_type = g.area_type AND a.year = g.year
)
SELECT j.area_code, j.area_type, j.year,
    CASE WHEN j.v IS NOT NULL THEN j.v
         ELSE p.v + (n.v - p.v) * (j.year - j.prev_year) / (j.next_year - j.prev_year) END AS access_percentage,
    j.v IS NULL AS filled
FROM joined j
JOIN access p ON p.area_code = j.area_code AND p.area_type = j.area_type AND p.year = j.prev_year
JOIN access n ON n.area_code = j.area_code AND n.area_type = j.area_type AND n.year = j.next_year
"""

# Least-squares lines computed with centred sums, an independent formulation of the regression.
ACCESS_TREND_PROJECTION_SQL = CELLS_CTE + _ACCESS + """,
pts AS (
    SELECT area_code, area_type, CAST(year AS DOUBLE) AS x, v AS y,
        avg(CAST(year AS DOUBLE)) OVER s AS mx, avg(v) OVER s AS my
    FROM access WHERE year BETWEEN 2000 AND 2022
    WINDOW s AS (PARTITION BY area_code, area_type)
),
fit AS (
    SELECT area_code, area_type, count(*) AS n_years, sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) AS slope,
        any_value(mx) AS mx, any_value(my) AS my
    FROM pts GROUP BY area_code, area_type HAVING count(*) >= 5
)
SELECT area_code, area_type, n_years, slope, my + slope * (2022 - mx) AS fitted_2022,
    my + slope * (2030 - mx) AS projected_2030
FROM fit
"""

SERVICE_TARGET_YEAR_SQL = CELLS_CTE + """,
pts AS (
    SELECT area_code, CAST(year AS DOUBLE) AS x, value AS y,
        avg(CAST(year AS DOUBLE)) OVER (PARTITION BY area_code) AS mx, avg(value) OVER (PARTITION BY area_code) AS my
    FROM cells WHERE family = 'service' AND value IS NOT NULL
),
fit AS (
    SELECT area_code, sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) AS slope, any_value(mx) AS mx,
        any_value(my) AS my
    FROM pts GROUP BY area_code HAVING count(*) >= 5
)
SELECT area_code, slope, my + slope * (2024 - mx) AS fitted_2024,
    (SELECT CAST(min(y) AS INTEGER) FROM range(2024, 2101) r(y) WHERE my + slope * (y - mx) >= 99) AS target_year
FROM fit
"""
