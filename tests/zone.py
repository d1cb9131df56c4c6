"""A tiny landing zone written by the tests, with the dirt the real exports carry.

All areas, values and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from wellspring.sources.landing import RECORD_SCHEMA

HEADER = ["SDG indicator", "Indicator name", "Geographical area code", "Geographical area name", "Year", "Value",
          "Units", "SDG 6 Data portal level", "Footnote"]

FILES = [  # file_id, export_id, file_name, family, exported_at, landed_at
    (1, 1, "landing/export_0000000001/rural_improved.csv", "access", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
    (2, 1, "landing/export_0000000001/urban_improved.csv", "access", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
    (3, 1, "landing/export_0000000001/national_improved.csv", "access", dt.datetime(2024, 1, 1),
     dt.datetime(2024, 1, 20)),
    (4, 1, "landing/export_0000000001/population_using_water_safely_overall.csv", "service",
     dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
    (5, 1, "landing/export_0000000001/stress_freshwater_withdrawl_proportion.csv", "stress",
     dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
    (6, 1, "landing/export_0000000001/water_withdrawl_raw.csv", "withdrawal", dt.datetime(2024, 1, 1),
     dt.datetime(2024, 1, 2)),
    # A newer export of rural access that lands before the older national file.
    (7, 2, "landing/export_0000000002/rural_improved.csv", "access", dt.datetime(2024, 3, 1),
     dt.datetime(2024, 3, 1, 6)),
    # An older export that lands last: it must not displace newer values.
    (8, 3, "landing/export_0000000003/water_withdrawl_raw.csv", "withdrawal", dt.datetime(2023, 12, 1),
     dt.datetime(2024, 4, 1)),
]


def _rec(rid, fid, line, code, name, year, value, ind=None, level=None, units="%"):
    return (rid, FILES[fid - 1][2], line, "W-6.x", ind, code, name, year, value, units, level, None)


ACCESS = [
    _rec(1, 1, 1, "AA", "Alpha", "2000", "40.125"), _rec(2, 1, 2, "AA", "alpha ", " 2001 ", "50"),
    _rec(3, 1, 3, "AA", "Alpha", "2002.0", "4,5"), _rec(4, 1, 4, None, None, None, None),
    _rec(5, 2, 1, "AA", "Alpha", "2000", "80"), _rec(6, 2, 2, "AA", "Alpha", "2001", "NaN"),
    _rec(7, 2, 3, "BB", "Beta", "2000", "..", level="Location > Urban"),
    _rec(8, 3, 1, "AA", "Alpha", "2000", "60"), _rec(9, 3, 2, None, "Nowhere", "2000", "1"),
    _rec(10, 7, 1, "AA", "Alpha", "2000", "41.5"), _rec(11, 7, 2, "AA", "Alpha", "2000", "42"),
]
ACCESS_COPIES = [ACCESS[0], ACCESS[9]]

SERVICE = [
    _rec(20, 4, 1, "AA", "Alpha", "2000", "50"), _rec(21, 4, 2, "AA", "Alpha", "2001", "NaN"),
    _rec(22, 4, 3, "AA", "Alpha", "", "60"), _rec(23, 4, 4, None, None, None, None),
]
STRESS = [
    _rec(30, 5, 1, "AA", "Alpha", "2000", "40", level="Sector > Agriculture, forestry and fishing"),
    _rec(31, 5, 2, "AA", "Alpha", "2000", "2", level="Sector > Industry"),
    _rec(32, 5, 3, "AA", "Alpha", "2000", "50", level="Sector > Total (all sectors)"),
    _rec(33, 5, 4, "AA", "Alpha", "2001", ">99", level="sector > services"),
    _rec(34, 5, 5, "AA", "Alpha", "2001", "7", level="Sector > Services and Industry"),
]
WITHDRAWAL = [
    _rec(40, 6, 1, "AA", "Alpha", "2000", "10", ind="Total water withdrawal", units="10^9 m3/year"),
    _rec(41, 6, 2, "AA", "Alpha", "2000", "8", ind=" agricultural water withdrawal", units="10^9 m3/year"),
    _rec(42, 6, 3, "AA", "Alpha", "2000", "NaN", ind="Industrial water withdrawal", units="10^9 m3/year"),
    _rec(43, 6, 4, "AA", "Alpha", "2000", "1", ind="Domestic water withdrawal", units="10^9 m3/year"),
    _rec(44, 8, 1, "AA", "Alpha", "2000", "99", ind="Total water withdrawal", units="10^9 m3/year"),
    _rec(45, 8, 2, "AA", "Alpha", "2001", "5", ind="Total water withdrawal", units="10^9 m3/year"),
    _rec(46, 6, 5, "AA", "Alpha", "2002", "3", ind="Total water withdrawal", units="10^9 m3/year"),
]


def write_zone(spark, root: str) -> str:
    """Write the landing zone below ``root`` and return ``root``."""
    tables = {"access_raw": ACCESS + ACCESS_COPIES, "service_raw": SERVICE, "stress_raw": STRESS,
              "withdrawal_raw": WITHDRAWAL}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    files = [(fid, eid, name, fam, exp, land, HEADER, 100) for fid, eid, name, fam, exp, land in FILES]
    schema = ("file_id bigint, export_id bigint, file_name string, family string, exported_at timestamp, "
              "landed_at timestamp, header array<string>, size_bytes bigint")
    spark.createDataFrame(files, schema).write.mode("overwrite").parquet(f"{root}/export_files.parquet")
    areas = [(1, "R1", "Region", "region", None, None), (2, "AA", "Alpha", "country", "R1", 1000),
             (3, "BB", "Beta", "country", "R1", None)]
    spark.createDataFrame(areas, "area_id bigint, area_code string, area_name string, area_kind string, "
                                 "parent_code string, population bigint").write.mode("overwrite") \
        .parquet(f"{root}/geo_areas.parquet")
    return root
