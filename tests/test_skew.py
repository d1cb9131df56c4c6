"""A hot area re-sent in every export: winners stay right and collapse before the shuffle."""

import datetime as dt
import re

from tests.plans import plan_text
from wellspring.plans import ingest
from wellspring.sources.landing import RECORD_SCHEMA


def test_hot_area_resent_in_every_export(spark, scratch):
    # Made-up exports: area HOT is re-sent with a new value in each of 300 exports; COLD once.
    files, records = [], []
    base = dt.datetime(2024, 1, 1)
    for e in range(1, 301):
        name = f"landing/export_{e:010d}/population_using_water_safely_overall.csv"
        files.append((e, e, name, "service", base + dt.timedelta(hours=e), base + dt.timedelta(hours=e, minutes=5),
                      [], 1))
        for y in range(2000, 2004):
            records.append((e * 100 + y - 2000, name, y - 1999, "W", "x", "HOT", "Hot", str(y), f"{e}.5", "%",
                            None, None))
    records.append((10**9, files[0][2], 9, "W", "x", "COLD", "Cold", "2000", "1", "%", None, None))
    spark.createDataFrame(records * 3, RECORD_SCHEMA).repartition(8).write.parquet(f"{scratch}/service_raw.parquet")
    schema = ("file_id bigint, export_id bigint, file_name string, family string, exported_at timestamp, "
              "landed_at timestamp, header array<string>, size_bytes bigint")
    spark.createDataFrame(files, schema).write.parquet(f"{scratch}/export_files.parquet")
    out = {(r.area_code, r.year): r.value for r in ingest.ingest_service(spark, scratch).collect()}
    assert out == {**{("HOT", y): 300.5 for y in range(2000, 2004)}, ("COLD", 2000): 1.0}
    # The partial aggregate (map side) comes before the first shuffle in the numbered plan.
    text = plan_text(ingest.ingest_service(spark, scratch))
    details = re.split(r"^(?=\(\d+\) )", text, flags=re.M)
    partial = next(int(d.split(")")[0][1:]) for d in details if d.startswith("(") and "partial_max(" in d)
    exchange = min(int(d.split(")")[0][1:]) for d in details if re.match(r"\(\d+\) Exchange\n", d))
    assert partial < exchange
