"""Reference SQL for the point-in-time series and the incremental tables, over the landed tables."""

from wellspring.plans.ingest_sql import UNIFIED_SERIES_SQL, WITHDRAWAL_TABLE_SQL

# The long series from exports produced up to 2024-07-01 00:00 UTC only.
SERIES_AS_OF_SQL = UNIFIED_SERIES_SQL.replace(
    "JOIN export_files f ON",
    "JOIN (SELECT * FROM export_files WHERE exported_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00') f ON")

# Incremental maintenance converges to the full rebuild.
MERGE_EXPORT_BATCHES_SQL = UNIFIED_SERIES_SQL
OVERWRITE_CHANGED_YEARS_SQL = WITHDRAWAL_TABLE_SQL

# Cells added or revised since 2024-07-01 00:00 UTC: the series now against the series then.
SERIES_CHANGES_SINCE_SQL = "WITH now AS (" + UNIFIED_SERIES_SQL + "), then_ AS (" + SERIES_AS_OF_SQL + """)
SELECT n.family, n.area_code, n.category, n.year,
    CASE WHEN t.family IS NULL THEN 'added' ELSE 'revised' END AS change,
    t.value AS value_then, n.value AS value_now, n.record_id AS record_id_now
FROM now n LEFT JOIN then_ t
  ON n.family = t.family AND n.area_code = t.area_code AND n.category = t.category AND n.year = t.year
WHERE t.family IS NULL OR n.value IS DISTINCT FROM t.value
"""
