"""Layer writes: full refresh, reruns, partition replacement, publishing by path and name."""

import datetime as dt
import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.plans import plan_text
from tests.zone import write_zone
from wellspring.plans import layers
from wellspring.sources import catalog, commits
from wellspring.sources.catalog import ensure_layer, overwrite_partitions, publish, read_path, write_path, write_table


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_refresh_twice_gives_the_same_tables(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    stamp = dt.datetime(2024, 5, 1)
    first = layers.refresh_layers(spark, zone, f"{scratch}/p", f"{scratch}/q", loaded_at=stamp)
    snap = {t: _rows(spark.table(f"{db}.{t}"))
            for db, names in (("processed", layers.PROCESSED_TABLES), ("presentation", layers.PRESENTATION_TABLES))
            for t in names}
    second = layers.refresh_layers(spark, zone, f"{scratch}/p", f"{scratch}/q", loaded_at=stamp)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.count() == 11
    for t, rows in snap.items():
        db = "processed" if t in layers.PROCESSED_TABLES else "presentation"
        assert _rows(spark.table(f"{db}.{t}")) == rows
    # Empty columns and the label columns never reach the service table.
    cols = spark.table("processed.overall_table").columns
    assert "footnote" not in cols and "sdg_indicator" not in cols and "portal_level" not in cols


def test_cells_are_chosen_without_names_of_files(spark, scratch, monkeypatch):
    zone = write_zone(spark, f"{scratch}/zone")
    choices, write = [], layers._write

    def watched(spark, df, *args, **options):
        choices.extend(line for line in plan_text(df).splitlines() if "partial_max(struct(exported_at" in line)
        return write(spark, df, *args, **options)

    monkeypatch.setattr(layers, "_write", watched)
    layers.refresh_layers(spark, zone, f"{scratch}/p", f"{scratch}/q")
    assert len(choices) == 4 and not any("file_name" in line for line in choices)


def test_partitioned_overwrite_drops_missing_years(spark, scratch):
    ensure_layer(spark, "scratch_db", f"{scratch}/db")
    df = spark.createDataFrame([(1, 2000), (2, 2001)], "v int, year int")
    write_table(df, "scratch_db.t", f"{scratch}/db/t", partition_by=["year"])
    write_table(df.filter("year = 2000"), "scratch_db.t", f"{scratch}/db/t", partition_by=["year"])
    assert [r.year for r in spark.table("scratch_db.t").collect()] == [2000]


def test_publish_is_readable_by_path_and_name(spark, scratch):
    ensure_layer(spark, "scratch_pub", f"{scratch}/pub")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    publish(df, "scratch_pub.table", f"{scratch}/pub/table")
    assert read_path(spark, f"{scratch}/pub/table").count() == 5
    assert spark.table("scratch_pub.table").count() == 5
    publish(df.limit(2), "scratch_pub.table", f"{scratch}/pub/table")
    assert spark.table("scratch_pub.table").count() == 2


def test_overlapping_runs_all_succeed(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    lay = layers.Layers(f"{scratch}/p", f"{scratch}/q", "overlap_p", "overlap_q")
    stamp = dt.datetime(2024, 5, 1)
    jobs = [layers.publish_access_analysis, lambda *args: layers.publish_withdrawal_analysis(*args, loaded_at=stamp),
            layers.publish_service_analysis, layers.publish_stress_analysis, layers.land_access_wide]
    alone = [_rows(job(spark, zone, lay)) for job in jobs]
    early = spark.table("overlap_q.water_access_analysis")
    with ThreadPoolExecutor(len(jobs) * 2) as pool:
        together = list(pool.map(lambda job: _rows(job(spark, zone, lay)), jobs * 2))
    assert together == alone * 2
    # A reader that planned its query before those runs still finds its files.
    assert _rows(early) == alone[0] == _rows(spark.table("overlap_q.water_access_analysis"))


def test_table_is_pointed_again_when_another_write_replaces_it(monkeypatch):
    answers = [AnalysisException("[TABLE_OR_VIEW_NOT_FOUND] The table or view `a`.`t` cannot be found."), None]

    class Session:
        def sql(self, statement):
            if answer := answers.pop(0):
                raise answer

    monkeypatch.setattr(catalog, "latest", lambda *args: (1, "{}"))
    monkeypatch.setattr(catalog, "_statement", lambda current: "SELECT 1")
    catalog._point_table(Session(), "a.t", "unused")
    assert not answers


def test_failed_write_leaves_the_table(spark, scratch):
    ensure_layer(spark, "scratch_stop", f"{scratch}/stop")
    good = spark.range(3).withColumn("year", F.lit(2000))
    write_table(good, "scratch_stop.t", f"{scratch}/stop/t", partition_by=["year"])
    try:
        write_table(good.withColumn("id", F.raise_error(F.lit("stopped")).cast("long")), "scratch_stop.t", f"{scratch}/stop/t")
    except Exception as exc:
        assert "stopped" in str(exc)
    assert spark.table("scratch_stop.t").count() == read_path(spark, f"{scratch}/stop/t").count() == 3


def test_partitions_are_replaced_side_by_side(spark, scratch):
    ensure_layer(spark, "scratch_side", f"{scratch}/side")
    path = f"{scratch}/side/t"
    rows = lambda v, *years: spark.createDataFrame([(v, f"it's {y}" if y else None) for y in years], "v int, part string")
    write_table(rows(0, 1, 2, 3, None), "scratch_side.t", path, partition_by=["part"])
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: overwrite_partitions(rows(*job), "scratch_side.t", path, ["part"]), [(1, 1), (2, 2), (3, None), (4, 4)]))
    expected = sorted([(1, "it's 1"), (2, "it's 2"), (0, "it's 3"), (3, None), (4, "it's 4")], key=repr)
    assert _rows(spark.table("scratch_side.t")) == _rows(read_path(spark, path)) == expected


def test_empty_and_changed_tables(spark, scratch):
    df = spark.range(4).selectExpr("id", "cast(id as string) as name", "'007' as code")
    path = f"{scratch}/t"
    assert write_path(df.limit(0), path, partition_by=["code"]).columns == ["id", "name", "code"]
    assert read_path(spark, path).count() == 0
    with pytest.raises(ValueError, match="code"):
        write_path(df, path, partition_by=["code"])
    write_path(df, path)
    assert {r.code for r in read_path(spark, path).collect()} == {"007"}
    write_path(df.select("name"), path)
    assert read_path(spark, path).columns == ["name"]


def test_every_commit_builds_on_the_one_before(spark, scratch):
    add = lambda i: commits.commit(spark, f"{scratch}/c", lambda last: json.dumps(json.loads(last or "[]") + [i]))
    with ThreadPoolExecutor(8) as pool:
        numbers = [n for n, _ in pool.map(add, range(24))]
    number, content = commits.latest(spark, f"{scratch}/c")
    assert sorted(numbers) == list(range(24)) and number == 23 and sorted(json.loads(content)) == list(range(24))
