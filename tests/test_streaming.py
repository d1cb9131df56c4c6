"""Streaming jobs: restarts neither lose nor double-count files, and the results equal the batch jobs."""

import pandas as pd
from pyspark.sql import functions as F

from tests.plans import plan_text
from tests.zone import write_zone
from wellspring.plans import ingest
from wellspring.plans.audit import quarantine_bad_records
from wellspring.sources.landing import FAMILIES, RECORD_COLUMNS, all_raw_records, raw_records
from wellspring.streaming import landings

KEYS = ["family", "area_code", "category", "year"]


def _land(spark, zone, landing_dir, names):
    """Land some files: each Parquet file holds whole landed files."""
    parts = [raw_records(spark, zone, f).select(F.lit(f).alias("family"), *RECORD_COLUMNS) for f in FAMILIES]
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    raw.filter(F.col("file_name").isin(names)).repartition(2, "file_name").write.mode("append").parquet(landing_dir)


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_ingest_stream_survives_restart(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    files = spark.read.parquet(f"{zone}/export_files.parquet")
    names = sorted(r.file_name for r in files.collect())
    args = dict(landing_dir=f"{scratch}/landing", files=files, store=f"{scratch}/store",
                quarantine=f"{scratch}/quarantine", checkpoint=f"{scratch}/ckpt", max_files_per_trigger=1)
    _land(spark, zone, args["landing_dir"], names[:4])
    landings.stream_ingest_exports(spark, **args)
    _land(spark, zone, args["landing_dir"], names[4:])
    out = landings.stream_ingest_exports(spark, **args)
    again = landings.stream_ingest_exports(spark, **args)
    expected = _sorted(ingest.unified_series(spark, zone), KEYS)
    pd.testing.assert_frame_equal(_sorted(out, KEYS), expected, check_dtype=False)
    pd.testing.assert_frame_equal(_sorted(again, KEYS), expected, check_dtype=False)
    rejected = spark.read.parquet(args["quarantine"]).select("family", "record_id").distinct().count()
    assert rejected == spark.read.parquet(args["quarantine"]).count() > 0


def test_rejected_records_take_one_scan_of_the_batch(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    records = all_raw_records(spark, zone)
    # Made-up records of no known family are nobody's rejects, and copies count once.
    strays = records.limit(2).withColumn("family", F.lit(None).cast("string")).union(records.limit(2).withColumn("family", F.lit("other")))
    batch = records.union(records).union(strays).localCheckpoint()
    batch.persist()
    rejected = landings.rejected_records(batch)
    assert plan_text(rejected, "simple").count("Scan") == plan_text(batch, "simple").count("Scan")
    expected = quarantine_bad_records(spark, zone)
    assert {"missing_area_code", "bad_value", "unknown_indicator"} <= {r.reason for r in expected.collect()}
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, expected.collect()))
    batch.unpersist()


def test_records_wait_for_their_file_to_be_registered(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    files = spark.read.parquet(f"{zone}/export_files.parquet")
    args = dict(landing_dir=f"{scratch}/landing", store=f"{scratch}/store", quarantine=f"{scratch}/quarantine",
                checkpoint=f"{scratch}/ckpt")
    _land(spark, zone, args["landing_dir"], [r.file_name for r in files.collect()])
    landings.stream_ingest_exports(spark, files=files.filter("file_id > 3"), **args)
    out = landings.stream_ingest_exports(spark, files=files, **args)
    pd.testing.assert_frame_equal(_sorted(out, KEYS), _sorted(ingest.unified_series(spark, zone), KEYS), check_dtype=False)


def test_daily_landings_count_each_file_once(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    files = spark.read.parquet(f"{zone}/export_files.parquet")
    names = sorted(r.file_name for r in files.collect())
    args = dict(landing_dir=f"{scratch}/landing", files=files, sink=f"{scratch}/sink",
                checkpoint=f"{scratch}/ckpt", max_files_per_trigger=1)
    _land(spark, zone, args["landing_dir"], names[:3])
    landings.stream_daily_landings(spark, **args)
    _land(spark, zone, args["landing_dir"], names[3:])
    landings.stream_daily_landings(spark, **args)
    out = {(r.family, str(r.day)): (r.files, r.data_records) for r in landings.stream_daily_landings(spark, **args).collect()}
    # Brute force: per landed file its distinct non-trailer records, summed by family and landing day.
    expect = {}
    for f in files.collect():
        raw = raw_records(spark, zone, f.family).filter(F.col("file_name") == f.file_name)
        data = raw.filter(~(F.col("geo_area_code").isNull() & F.col("geo_area_name").isNull()
                            & F.col("year").isNull() & F.col("value").isNull()))
        key = (f.family, str(f.landed_at.date()))
        n, d = expect.get(key, (0, 0))
        expect[key] = (n + 1, d + data.select("record_id").distinct().count())
    assert out == expect


def test_daily_landings_count_registered_files_without_records(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    files = spark.read.parquet(f"{zone}/export_files.parquet")
    args = dict(landing_dir=f"{scratch}/landing", files=files, sink=f"{scratch}/sink", checkpoint=f"{scratch}/ckpt",
                register_dir=f"{scratch}/register")
    _land(spark, zone, args["landing_dir"], [])
    for part in (files.filter("file_id <= 4"), files.filter("file_id > 4")):
        part.write.mode("append").parquet(args["register_dir"])
        landings.stream_daily_landings(spark, **args)
    out = landings.stream_daily_landings(spark, **args).collect()
    expect = files.groupBy("family", F.to_date("landed_at").alias("day")).count().collect()
    assert sorted(map(tuple, out)) == sorted((*r, 0) for r in expect)


def test_late_file_alerts_once(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    files = spark.read.parquet(f"{zone}/export_files.parquet")
    reg = f"{scratch}/register"
    files.filter("file_id <= 4").write.mode("append").parquet(reg)
    landings.stream_late_file_alerts(spark, reg, f"{scratch}/sink", checkpoint=f"{scratch}/ckpt")
    files.filter("file_id > 4").write.mode("append").parquet(reg)
    landings.stream_late_file_alerts(spark, reg, f"{scratch}/sink", checkpoint=f"{scratch}/ckpt")
    out = landings.stream_late_file_alerts(spark, reg, f"{scratch}/sink", checkpoint=f"{scratch}/ckpt")
    got = {r.file_id: round(r.delay_hours, 6) for r in out.collect()}
    assert got == {3: 19 * 24.0, 8: 122 * 24.0}
