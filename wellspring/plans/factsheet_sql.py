"""Reference SQL for the area factsheets: the figures of the findings jobs, joined by area."""

from wellspring.plans.findings_sql import GAP_CHANGE_SQL, POINT_CHANGE_SQL, SECTOR_RANKING_SQL, STRESS_PEAK_PERIOD_SQL
from wellspring.plans.ingest_sql import ACCESS_WIDE_SQL

AREA_FACTSHEET_SQL = f"""
WITH points AS ({POINT_CHANGE_SQL}), gaps AS ({GAP_CHANGE_SQL}), peaks AS ({STRESS_PEAK_PERIOD_SQL}), ranking AS ({SECTOR_RANKING_SQL}),
sectors AS (SELECT * FROM ranking WHERE sector_rank = 1 QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY year DESC, sector) = 1),
charts AS (
    SELECT area_code, list({{'year': CAST(year(year) AS INTEGER), 'rural': rural, 'urban': urban}} ORDER BY year) AS access_series
    FROM ({ACCESS_WIDE_SQL}) GROUP BY area_code
)
SELECT a.area_code, a.area_name, r.area_name AS region_name, p.start_value AS rural_2000, p.end_value AS rural_2022,
    p.point_change AS rural_point_change, g.gap_change_percent, k.peak_value AS peak_stress, k.last_peak_year,
    k.latest_value AS latest_stress, s.sector AS top_sector, s.share AS top_sector_share, coalesce(c.access_series, []) AS access_series
FROM geo_areas a
LEFT JOIN geo_areas r ON r.area_code = a.parent_code
LEFT JOIN points p ON p.area_code = a.area_code AND p.area_type = 'rural'
LEFT JOIN gaps g ON g.area_code = a.area_code
LEFT JOIN peaks k ON k.area_code = a.area_code
LEFT JOIN sectors s ON s.area_code = a.area_code
LEFT JOIN charts c ON c.area_code = a.area_code
WHERE a.area_kind <> 'region'
"""
