"""Cell rules on a tiny landing zone: filters, labels, newest-wins, copies and late files."""

import datetime as dt
import math

import pytest

from tests.zone import write_zone
from wellspring.functions.labels import canonical_indicator
from wellspring.functions.measures import year_to_date
from wellspring.plans import audit, ingest, staging


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    return write_zone(spark, str(tmp_path_factory.mktemp("zone")))


def test_access_cells(spark, zone):
    rows = {(r.area_code, r.area_type, r.year.year): r.access_percentage
            for r in ingest.ingest_access(spark, zone).collect()}
    # Newest export wins (41.5 then 42 on a later line); 4,5 and NaN are missing; copies collapse.
    assert rows == {("AA", "rural", 2000): 42.0, ("AA", "rural", 2001): 50.0, ("AA", "urban", 2000): 80.0,
                    ("AA", "national", 2000): 60.0}
    wide = {(r.area_code, r.year.year): (r.rural, r.urban) for r in ingest.ingest_access_wide(spark, zone).collect()}
    assert wide == {("AA", 2000): (42.0, 80.0), ("AA", 2001): (50.0, None)}


def test_service_keeps_missing_values(spark, zone):
    rows = {(r.area_code, r.year): r.value for r in ingest.ingest_service(spark, zone).collect()}
    assert rows == {("AA", 2000): 50.0, ("AA", 2001): None}


def test_stress_sectors_and_total(spark, zone):
    (r,) = ingest.ingest_stress(spark, zone).filter("year = 2000").collect()
    assert (r.agriculture_water_stress, r.industry_water_stress, r.services_water_stress) == (40.0, 2.0, None)
    assert r.unknown == 50.0 and r.total_water_stress == 42.0
    (s,) = ingest.ingest_stress(spark, zone).filter("year = 2001").collect()
    # 'sector > services' is Unknown (case-sensitive); the Industry rule catches 'Services and Industry'.
    assert s.unknown is None and s.industry_water_stress == 7.0 and s.total_water_stress == 7.0


def test_withdrawal_old_export_landing_late_does_not_win(spark, zone):
    rows = {r.year: r for r in ingest.ingest_withdrawal(spark, zone).collect()}
    assert rows[2000].total_water_withdrawal == 10.0
    assert rows[2000].agricultural_water_withdrawal == 8.0
    assert math.isnan(rows[2000].industrial_water_withdrawal) and math.isnan(rows[2000].industrial_percentage)
    assert rows[2000].municipal_water_withdrawal is None
    assert rows[2001].total_water_withdrawal == 5.0


def test_conflicts_and_revisions(spark, zone):
    conflicts = {(r.family, r.category, r.year): r for r in audit.landing_order_conflicts(spark, zone).collect()}
    w = conflicts[("withdrawal", "Total water withdrawal", 2000)]
    assert (w.winner_value, w.last_landed_value) == (10.0, 99.0)
    revs = {(r.family, r.category, r.year): r for r in audit.revision_audit(spark, zone).collect()}
    r = revs[("access", "rural", 2000)]
    assert (r.first_value, r.latest_value, r.n_records, r.n_distinct_values) == (40.125, 42.0, 3, 3)


def test_quarantine_reasons(spark, zone):
    reasons = {(r.family, r.record_id): r.reason for r in audit.quarantine_bad_records(spark, zone).collect()}
    assert reasons[("access", 3)] == "bad_value" and reasons[("access", 9)] == "missing_area_code"
    assert reasons[("service", 22)] == "bad_year" and reasons[("withdrawal", 43)] == "unknown_indicator"
    assert reasons[("withdrawal", 42)] == "bad_value" and ("access", 4) not in reasons


def test_staging_and_copies(spark, zone):
    typed = {(r.family, r.record_id): r for r in staging.typed_staging(spark, zone).collect()}
    assert ("access", 4) not in typed and typed[("access", 3)].year_int == 2002
    assert math.isnan(typed[("access", 6)].value_num) and typed[("access", 6)].value_ok
    copies = {(r.family, r.record_id): r.copies for r in audit.relanded_records(spark, zone).collect()}
    assert copies == {("access", 1): 2, ("access", 10): 2}
    inv = {r.file_id: r for r in audit.file_inventory(spark, zone).collect()}
    assert (inv[1].landed_rows, inv[1].distinct_records, inv[1].data_records, inv[1].trailer_records) == (5, 4, 3, 1)
    assert inv[1].trailer_at_end


def test_area_spellings_ignore_case_padding_and_unicode_form(spark):
    import unicodedata

    from pyspark.sql import functions as F

    from wellspring.plans.audit import same_name

    canonical = "Confederación Meridiana"
    names = [canonical, "  confederación meridiana ", unicodedata.normalize("NFD", canonical).upper(),
             "Confederacion Meridiana", "Confederación"]
    df = spark.createDataFrame([(n, canonical) for n in names], "n string, c string")
    got = [r.m for r in df.select(same_name(F.col("n"), F.col("c")).alias("m")).collect()]
    assert got == [True, True, True, False, False]


def test_dirty_text_beyond_the_usual(spark):
    """Made-up labels, years and names with white space, numbers and Unicode forms that are easy to get wrong."""
    rows = [("\tTotal water WITHDRAWAL\n", 2_000_000_000, "\u00a0A\u030angermanland ", "ångermanland"), ("Total", 2001, "\uff46in", "fin")]
    df = spark.createDataFrame(rows, "label string, year int, name string, canonical string")
    got = df.select(canonical_indicator("label"), year_to_date("year"), audit.same_name(df.name, df.canonical)).collect()
    assert [tuple(r) for r in got] == [("Total water withdrawal", None, True), (None, dt.date(2001, 1, 1), False)]
