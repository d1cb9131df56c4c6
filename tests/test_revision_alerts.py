"""Revision alerts: the same rows however the stream is cut or stopped, judged as decimal numbers."""

import datetime as dt

import pandas as pd
import pytest

from tests.zone import HEADER
from wellspring.sources.landing import RECORD_SCHEMA
from wellspring.streaming.alerts import moved, revisions, stream_revision_alerts
from wellspring.streaming.landings import EXPORT_FILES_SCHEMA

# All files and values are made up: the day of export, and the value of one area and year, by file in landing order.
SERVICE = [(1, "50.3"), (2, "52.3"), (3, "54.31"), (1, "99"), (4, ".."), (5, "10"), (6, "20"), (6, "23")]
EXPECTED = [(3, 52.3, 54.31), (7, 10.0, 20.0), (8, 20.0, 23.0)]


@pytest.fixture
def land(spark, scratch):
    names = [f"landing/export_{i:010d}/population_using_water_safely_overall.csv" for i in range(1, 9)]
    files = [(i, i, names[i - 1], "service", dt.datetime(2024, 1, day), dt.datetime(2024, 2, i), HEADER, 1) for i, (day, _) in enumerate(SERVICE, 1)]

    def write(first, last, together):
        rows = [("service", 10 * i + line, names[i - 1], line, "W", "", area, area, "2001", value, "%", "", None)
                for i, (_, value) in enumerate(SERVICE, 1) if first <= i <= last for line, area in ((1 + (i == 8), "AA"), (9, None))]
        for part in [rows] if together else [rows[k:k + 2] for k in range(0, len(rows), 2)]:
            spark.createDataFrame(part * 2, "family string, " + RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    return spark.createDataFrame(files, EXPORT_FILES_SCHEMA), write


@pytest.mark.parametrize("together, stop, per_batch", [(True, 8, None), (False, 8, 1), (False, 3, 2)])
def test_alerts_do_not_depend_on_batches_or_stops(spark, scratch, land, together, stop, per_batch):
    files, write = land
    args = (spark, f"{scratch}/landing", files, f"{scratch}/sink", f"{scratch}/checkpoint", per_batch)
    write(1, stop, together)
    got = stream_revision_alerts(*args)
    if stop < 8:
        assert got.count() == 1
        write(stop + 1, 8, together)
        stream_revision_alerts(*args)
    got = stream_revision_alerts(*args).toPandas().sort_values("file_id")
    assert [tuple(r) for r in got[["file_id", "old_value", "new_value"]].itertuples(index=False)] == EXPECTED
    assert set(got.family) == {"service"} and set(got.area_code) == {"AA"} and set(got.year) == {2001} and set(got.category) == {"overall"}


def test_moves_are_judged_as_decimals():
    assert not moved(6.3, 8.3, 2) and not moved(8.3, 6.3, 2) and moved(6.3, 8.300001, 2)
    assert not moved(None, 9.0, 2) and not moved(9.0, None, 2) and not pd.isna(moved(1.0, 1.0, 2))


def test_files_are_applied_in_landing_order():
    # Landing time, file, export time, line, record, category, year and value; made up, out of order and with a copy.
    first, late, last = (1, 7, 10, 1, 1, "overall", 2001, 50.0), (2, 5, 5, 1, 2, "overall", 2001, 90.0), (3, 6, 20, 1, 3, "overall", 2001, 60.0)
    winners = {}
    assert revisions([last, late, first, last, (3, 6, 20, 0, 4, "overall", 2001, 99.0)], winners, 2) == [("overall", 2001, 6, 50.0, 60.0)]
    assert winners == {"2001 overall": [20, 1, 3, 60.0]}
    assert revisions([(4, 8, 30, 1, 5, "overall", 2001, float("nan"))], winners, 2) == [] and winners["2001 overall"][3] is None
