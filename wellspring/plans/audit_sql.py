"""Reference SQL for the landing audits and typed staging, over the landed tables."""

from wellspring.plans.ingest_sql import CELLS_CTE

# All landed records with the name of their family table.
LANDED_CTE = """
WITH landed AS (
    SELECT 'access' AS family, * FROM access_raw
    UNION ALL BY NAME SELECT 'service' AS family, * FROM service_raw
    UNION ALL BY NAME SELECT 'stress' AS family, * FROM stress_raw
    UNION ALL BY NAME SELECT 'withdrawal' AS family, * FROM withdrawal_raw
),
data_records AS (
    SELECT * FROM landed
    WHERE NOT (geo_area_code IS NULL AND geo_area_name IS NULL AND year IS NULL AND value IS NULL)
)
"""

_PLAIN = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"
_TRIM_YEAR = r"regexp_replace(year, '^\s+|\s+$', '', 'g')"
_TRIM_VALUE = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"

TYPED_STAGING_SQL = LANDED_CTE + f"""
SELECT family, record_id, area_code, year_int, value_num,
    year_int IS NOT NULL AS year_ok, value_num IS NOT NULL AS value_ok
FROM (
    SELECT DISTINCT family, record_id, geo_area_code AS area_code,
        CASE WHEN regexp_matches({_TRIM_YEAR}, {_PLAIN})
             THEN TRY_CAST(trunc(TRY_CAST({_TRIM_YEAR} AS DOUBLE)) AS INTEGER) END AS year_int,
        CASE WHEN {_TRIM_VALUE} = 'NaN' THEN CAST('NaN' AS DOUBLE)
             WHEN regexp_matches({_TRIM_VALUE}, {_PLAIN}) THEN TRY_CAST({_TRIM_VALUE} AS DOUBLE) END AS value_num
    FROM data_records
)
"""

DEDUPE_LANDED_RECORDS_SQL = LANDED_CTE + """
SELECT DISTINCT family, record_id, file_name, line_no, sdg_indicator, indicator_name, geo_area_code, geo_area_name,
    year, value, units, portal_level, footnote
FROM landed
"""

RELANDED_RECORDS_SQL = LANDED_CTE + """
SELECT family, record_id, min(file_name) AS file_name, min(line_no) AS line_no, count(*) AS copies
FROM landed GROUP BY family, record_id HAVING count(*) > 1
"""

FILE_INVENTORY_SQL = LANDED_CTE + """,
per_record AS (
    SELECT family, file_name, record_id, count(*) AS n, min(line_no) AS line_no,
        bool_and(geo_area_code IS NULL AND geo_area_name IS NULL AND year IS NULL AND value IS NULL) AS trailer
    FROM landed GROUP BY family, file_name, record_id
),
per_file AS (
    SELECT family, file_name, sum(n) AS landed_rows, count(*) AS distinct_records,
        count(*) FILTER (WHERE NOT trailer) AS data_records, count(*) FILTER (WHERE trailer) AS trailer_records,
        max(line_no) FILTER (WHERE NOT trailer) AS last_data_line,
        min(line_no) FILTER (WHERE trailer) AS first_trailer
    FROM per_record GROUP BY family, file_name
)
SELECT f.file_id, f.file_name, f.family,
    CAST(coalesce(p.landed_rows, 0) AS BIGINT) AS landed_rows,
    CAST(coalesce(p.distinct_records, 0) AS BIGINT) AS distinct_records,
    CAST(coalesce(p.data_records, 0) AS BIGINT) AS data_records,
    CAST(coalesce(p.trailer_records, 0) AS BIGINT) AS trailer_records,
    p.last_data_line,
    (p.first_trailer IS NULL OR p.last_data_line IS NULL OR p.first_trailer > p.last_data_line) AS trailer_at_end
FROM export_files f LEFT JOIN per_file p ON f.family = p.family AND f.file_name = p.file_name
"""

HEADER_LAYOUT_CHECK_SQL = """
WITH expected AS (
    SELECT ['SDG indicator', 'Indicator name', 'Geographical area code', 'Geographical area name', 'Year',
            'Value', 'Units', 'SDG 6 Data portal level', 'Footnote'] AS e
)
SELECT file_id, file_name,
    CAST(len(list_filter(range(1, greatest(len(header), len(e)) + 1),
                         lambda i: header[i] IS DISTINCT FROM e[i])) AS INTEGER) AS misplaced,
    list_filter(header, lambda x: contains(x, 'SDG') AND contains(lower(x), 'level'))[1] AS level_field
FROM export_files, expected
WHERE header IS DISTINCT FROM e
"""

AREA_REFERENCE_CHECK_SQL = LANDED_CTE + """,
recs AS (SELECT DISTINCT family, record_id, geo_area_code, geo_area_name FROM data_records
         WHERE geo_area_code IS NOT NULL),
pairs AS (SELECT geo_area_code, geo_area_name, count(*) AS n_records FROM recs GROUP BY ALL)
SELECT p.geo_area_code, p.geo_area_name, g.area_code IS NOT NULL AS known,
    coalesce(g.area_code IS NOT NULL AND p.geo_area_name IS NOT NULL
             AND lower(trim(nfc_normalize(p.geo_area_name))) = lower(trim(nfc_normalize(g.area_name))), false)
        AS name_matches,
    p.n_records
FROM pairs p LEFT JOIN geo_areas g ON p.geo_area_code = g.area_code
"""

_TEXT_COLUMNS = ("sdg_indicator", "indicator_name", "geo_area_code", "geo_area_name", "year", "value", "units",
                 "portal_level", "footnote")


def _column_profile() -> str:
    parts = []
    for fam in ("access", "service", "stress", "withdrawal"):
        for c in _TEXT_COLUMNS:
            parts.append(f"SELECT '{fam}_raw' AS table_name, '{c}' AS column_name, count({c}) AS filled, "
                         f"count(*) AS total FROM (SELECT DISTINCT * FROM data_records WHERE family = '{fam}')")
    return LANDED_CTE + "SELECT *, filled = 0 AS empty FROM (\n" + "\nUNION ALL ".join(parts) + "\n)\n"


COLUMN_PROFILE_SQL = _column_profile()

FILE_ORDER_POSITIONS_SQL = LANDED_CTE + """
SELECT r.family, r.record_id,
    row_number() OVER (PARTITION BY r.family ORDER BY f.exported_at, r.file_name, r.line_no, r.record_id) AS position,
    r.file_name, r.line_no AS file_position
FROM (SELECT DISTINCT family, record_id, file_name, line_no FROM landed) r
JOIN export_files f ON r.file_name = f.file_name
"""

DROP_FILE_ROW_RANGE_SQL = """
SELECT 'service' AS family, record_id, file_name, line_no FROM service_raw WHERE line_no NOT BETWEEN 24 AND 59
UNION ALL
SELECT 'withdrawal', record_id, file_name, line_no FROM withdrawal_raw WHERE line_no NOT BETWEEN 93 AND 128
"""

LANDING_ORDER_CONFLICTS_SQL = CELLS_CTE + """,
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY family, area_code, category, year
                           ORDER BY exported_at DESC, line_no DESC, record_id DESC) AS win_rank,
        row_number() OVER (PARTITION BY family, area_code, category, year
                           ORDER BY landed_at DESC, exported_at DESC, line_no DESC, record_id DESC) AS land_rank
    FROM competing
),
w AS (SELECT * FROM ranked WHERE win_rank = 1),
l AS (SELECT * FROM ranked WHERE land_rank = 1)
SELECT w.family, w.area_code, w.category, w.year, w.record_id AS winner_record_id, w.value AS winner_value,
    l.record_id AS last_landed_record_id, l.value AS last_landed_value
FROM w JOIN l ON w.family = l.family AND w.area_code = l.area_code AND w.category = l.category AND w.year = l.year
WHERE w.record_id <> l.record_id AND w.value IS DISTINCT FROM l.value
"""

REVISION_AUDIT_SQL = CELLS_CTE + """,
cand AS (
    SELECT DISTINCT family, area_code, category, year, record_id, exported_at, line_no, parsed_value
    FROM competing WHERE parsed_value IS NOT NULL AND NOT isnan(parsed_value)
)
SELECT family, area_code, category, year,
    arg_min(parsed_value, (exported_at, line_no, record_id)) AS first_value,
    arg_max(parsed_value, (exported_at, line_no, record_id)) AS latest_value,
    count(*) AS n_records, count(DISTINCT parsed_value) AS n_distinct_values
FROM cand GROUP BY family, area_code, category, year
HAVING count(DISTINCT parsed_value) > 1
"""

QUARANTINE_BAD_RECORDS_SQL = LANDED_CTE + f"""
SELECT DISTINCT family, record_id, file_name, line_no, reason FROM (
    SELECT *, CASE
        WHEN geo_area_code IS NULL THEN 'missing_area_code'
        WHEN NOT coalesce(regexp_matches({_TRIM_YEAR}, {_PLAIN}), false) THEN 'bad_year'
        WHEN NOT coalesce(regexp_matches({_TRIM_VALUE}, {_PLAIN}), false) THEN 'bad_value'
        WHEN family = 'withdrawal' AND coalesce(lower(trim(indicator_name)), '') NOT IN (
            'total water withdrawal', 'agricultural water withdrawal', 'industrial water withdrawal',
            'municipal water withdrawal') THEN 'unknown_indicator'
        END AS reason
    FROM data_records
) WHERE reason IS NOT NULL
"""

BUSIEST_AREAS_SQL = LANDED_CTE + """,
per_area AS (
    SELECT family, geo_area_code, count(DISTINCT record_id) AS n_records
    FROM data_records WHERE geo_area_code IS NOT NULL GROUP BY family, geo_area_code
)
SELECT family, position, geo_area_code, n_records, share FROM (
    SELECT family, CAST(row_number() OVER (PARTITION BY family ORDER BY n_records DESC, geo_area_code) AS INTEGER)
            AS position,
        geo_area_code, n_records, n_records / sum(n_records) OVER (PARTITION BY family) AS share
    FROM per_area
) WHERE position <= 10
"""

EXPORT_SUMMARY_SQL = LANDED_CTE + """,
exports AS (
    SELECT export_id, max(exported_at) AS exported_at, count(*) AS files, min(landed_at) AS first_landed,
        max(landed_at) AS last_landed
    FROM export_files GROUP BY export_id
),
recs AS (
    SELECT DISTINCT f.export_id, d.family, d.record_id, d.geo_area_code
    FROM data_records d JOIN export_files f ON d.file_name = f.file_name
),
per_export AS (
    SELECT export_id, count(*) AS data_records, count(DISTINCT geo_area_code) AS areas FROM recs GROUP BY export_id
)
SELECT e.export_id, e.exported_at, e.files, e.first_landed, e.last_landed,
    CAST(coalesce(p.data_records, 0) AS BIGINT) AS data_records, CAST(coalesce(p.areas, 0) AS BIGINT) AS areas
FROM exports e LEFT JOIN per_export p ON e.export_id = p.export_id
"""

# Per export: records opening a new cell, repeating the previous value of their cell, or revising it.
EXPORT_REVISION_RATES_SQL = CELLS_CTE + """,
recs AS (
    SELECT DISTINCT family, area_code, category, year, record_id, export_id, exported_at, line_no, value
    FROM competing
),
marked AS (
    SELECT *,
        row_number() OVER w AS rn,
        lag(value) OVER w AS prev
    FROM recs
    WINDOW w AS (PARTITION BY family, area_code, category, year ORDER BY exported_at, line_no, record_id)
)
SELECT export_id, count(*) AS records,
    count(*) FILTER (WHERE rn = 1) AS new_cells,
    count(*) FILTER (WHERE rn > 1 AND value IS NOT DISTINCT FROM prev) AS repeated,
    count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM prev) AS revised,
    count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM prev) / count(*) AS revised_share
FROM marked GROUP BY export_id
"""
