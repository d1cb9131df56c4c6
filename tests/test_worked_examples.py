"""Small worked examples with values computed by hand from the analysis formulas.

Each example has a second area with other values, to show that series do not leak into each other.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspring.plans.analysis import (
    access_analysis_from, service_analysis_from, stress_analysis_from, withdrawal_analysis_from,
)
from wellspring.plans.findings import peak_of, sector_ranking_from
from wellspring.plans.ingest import stress_wide, with_withdrawal_shares, withdrawal_wide

approx = pytest.approx


def _d(y):
    return dt.date(y, 1, 1)


@pytest.fixture
def access(spark):
    rows = [("A", "national", 2001, 69.0), ("A", "rural", 2000, 40.0), ("A", "rural", 2001, 50.0),
            ("A", "rural", 2021, 60.0), ("A", "rural", 2022, 70.0), ("A", "urban", 2000, 80.0),
            ("A", "urban", 2001, 88.0), ("A", "urban", 2022, 90.0),
            ("B", "rural", 2000, 10.0), ("B", "urban", 2000, 15.0), ("B", "rural", 2022, 0.0)]
    df = spark.createDataFrame(rows, "area_code string, area_type string, y int, access_percentage double")
    return df.select("area_code", "area_type", F.make_date("y", F.lit(1), F.lit(1)).alias("year"), "access_percentage")


def test_access_example(access):
    out = {(r.area_code, r.area_type, r.year.year): r for r in access_analysis_from(access).collect()}
    assert len(out) == 11
    expect = {  # previous, growth, gap
        ("national", 2001): (None, None, 38.0), ("rural", 2000): (None, None, 40.0),
        ("rural", 2001): (40.0, 25.0, 38.0), ("rural", 2021): (50.0, 20.0, None),
        ("rural", 2022): (60.0, 16.666667, 20.0), ("urban", 2000): (None, None, 40.0),
        ("urban", 2001): (80.0, 10.0, 38.0), ("urban", 2022): (88.0, 2.272727, 20.0),
    }
    for (kind, year), (prev, growth, gap) in expect.items():
        r = out[("A", kind, year)]
        assert r.prev_year_access == prev
        assert (r.yoy_growth_rate is None) == (growth is None)
        if growth is not None:
            assert r.yoy_growth_rate == approx(growth, abs=1e-6)
        assert r.urban_rural_gap == gap
    assert out[("A", "rural", 2021)].rural_access is None
    stats = {  # overall, mean, median, min, max, variance, stddev
        "national": (None, 69, 69, 69, 69, None, None),
        "rural": (75, 55, 50, 40, 70, 166.666667, 12.909944),
        "urban": (12.5, 86, 88, 80, 90, 28, 5.291503),
    }
    for kind, (overall, mean, median, lo, hi, var, sd) in stats.items():
        r = out[("A", kind, 2022 if kind != "national" else 2001)]
        got = (r.overall_growth_rate, r.mean_access, r.median_access, r.min_access, r.max_access,
               r.variance_access, r.stddev_access)
        for g, e in zip(got, (overall, mean, median, lo, hi, var, sd)):
            assert (g is None and e is None) or g == approx(e, abs=1e-6)
    b = out[("B", "rural", 2022)]
    assert b.overall_growth_rate == approx(-100.0) and b.yoy_growth_rate == approx(-100.0)
    assert out[("B", "urban", 2000)].urban_rural_gap == 5.0


def test_service_example(spark):
    rows = [("A", 2000, 50.0), ("A", 2001, 52.0), ("A", 2002, 49.0), ("A", 2022, 75.0),
            ("B", 2000, None), ("B", 2001, 10.0), ("C", 2000, 0.0), ("C", 2022, 5.0)]
    df = spark.createDataFrame(rows, "area_code string, year int, value double")
    out = {(r.area_code, r.year.year): r for r in service_analysis_from(df).collect()}
    changes = [out[("A", y)].yoy_change for y in (2000, 2001, 2002, 2022)]
    assert changes == [None, 2.0, -3.0, 26.0]
    growth = [out[("A", y)].avg_annual_growth_rate for y in (2000, 2001, 2002, 2022)]
    assert growth == approx([0.0, 0.178435, -0.091788, 1.860112], abs=1e-6)
    assert out[("A", 2000)].overall_percentage_change == approx(50.0)
    # A null or zero first value leaves compound growth null on every row of the series.
    assert out[("B", 2001)].avg_annual_growth_rate is None and out[("C", 2022)].avg_annual_growth_rate is None
    assert out[("B", 2001)].yoy_change is None and out[("C", 2000)].overall_percentage_change is None


def test_stress_example(spark):
    cells = [("A", 2000, "Agriculture", 40.0), ("A", 2000, "Industry", 2.0), ("A", 2000, "Services", 8.0),
             ("A", 2000, "Unknown", 50.0), ("A", 2001, "Agriculture", 45.0), ("A", 2001, "Services", 8.0),
             ("A", 2002, "Unknown", 51.0), ("A", 2021, "Agriculture", 30.0), ("A", 2021, "Industry", 4.0),
             ("A", 2021, "Services", 6.0), ("B", 2000, "Industry", 7.0)]
    df = spark.createDataFrame(cells, "area_code string, year int, category string, value double")
    wide = stress_wide(df)
    out = {(r.area_code, r.year): r for r in stress_analysis_from(wide).collect()}
    assert [out[("A", y)].total_water_stress for y in (2000, 2001, 2002, 2021)] == [50.0, 53.0, 0.0, 40.0]
    assert [out[("A", y)].total_water_stress_yoy_change for y in (2000, 2001, 2002, 2021)] == [None, 3.0, -53.0, 40.0]
    shares = [out[("A", y)].agriculture_water_stress_percentage for y in (2000, 2001, 2002, 2021)]
    assert shares[0] == approx(80) and shares[1] == approx(84.905660) and shares[2] is None and shares[3] == approx(75)
    r = out[("A", 2000)]
    assert r.agriculture_water_stress_overall_change == approx(-25)
    assert r.industry_water_stress_overall_change == approx(100)
    assert r.services_water_stress_overall_change == approx(-25)
    assert r.total_water_stress_overall_change == approx(-20)
    assert r.total_water_stress_mean == approx(35.75)
    assert r.unknown == 50.0 and out[("A", 2002)].unknown == 51.0
    assert out[("B", 2000)].total_water_stress == 7.0 and out[("B", 2000)].total_water_stress_stddev is None


def test_withdrawal_example(spark):
    names = ["Total water withdrawal", "Agricultural water withdrawal", "Industrial water withdrawal",
             "Municipal water withdrawal"]
    table = {2000: (10, 8, 0.5, 1), 2001: (0, 0, 0, 0), 2002: (12, 9, None, 1.5), 2023: (12, 6, 3, 3)}
    cells = [("A", y, n, float(v)) for y, vals in table.items() for n, v in zip(names, vals) if v is not None]
    cells.append(("B", 2000, names[0], 5.0))
    df = spark.createDataFrame(cells, "area_code string, year int, category string, value double")
    shares = with_withdrawal_shares(withdrawal_wide(df))
    stamp = dt.datetime(2024, 1, 1)
    out = {(r.area_code, r.year): r for r in withdrawal_analysis_from(shares, stamp).collect()}
    got = [(out[("A", y)].agricultural_percentage, out[("A", y)].industrial_percentage,
            out[("A", y)].municipal_percentage) for y in (2000, 2001, 2002, 2023)]
    assert got == [(80.0, 5.0, 10.0), (None, None, None), (75.0, None, 12.5), (50.0, 25.0, 25.0)]
    assert [out[("A", y)].total_change_from_previous_year for y in (2000, 2001, 2002, 2023)] == [None, -10.0, 12.0, 0.0]
    assert [out[("A", y)].total_percent_change_from_previous_year for y in (2000, 2001, 2002, 2023)] == [
        None, -100.0, None, 0.0]
    assert {r.loaded_at for r in out.values()} == {stamp}
    peak = peak_of(shares, ["area_code"], "year", "total_water_withdrawal").filter("area_code = 'A'").first()
    assert (peak.peak_value, peak.first_peak_year, peak.last_peak_year, peak.latest_year) == (12.0, 2002, 2023, 2023)
    ranks = {(r.year, r.sector): r for r in sector_ranking_from(shares).filter("area_code = 'A'").collect()}
    assert [ranks[(2023, s)].sector_rank for s in ("agricultural", "industrial", "municipal")] == [1, 2, 2]
    assert ranks[(2023, "industrial")].min_share == 5.0 and (2001, "agricultural") not in ranks
