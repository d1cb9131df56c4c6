"""Operator edge cases: positions, row ranges, column search, pivots, endpoints, null handling."""

import pytest
from pyspark.sql import functions as F

from wellspring.operators.clean import (
    cast_columns, drop_columns, drop_empty_columns, drop_null_rows, is_level_column, keep_equal, keep_in,
    non_null_counts, project, rename, require_value, select_matching, sort_series, union_all,
)
from wellspring.operators.series import significant_changes, with_change, with_growth
from wellspring.operators.summary import category_counts, endpoint_change, group_summary, pivot_first, wide_summary


def test_column_search(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], "Year int, `sdg level` string, `SDG Level A` string, "
                                                     "`SDG level B` string")
    assert select_matching(df, ["Year"], is_level_column, "level").columns == ["Year", "level"]
    assert select_matching(df, ["Year"], is_level_column, "level").first().level == "y"
    assert select_matching(df.drop("SDG Level A", "SDG level B"), ["Year"], is_level_column, "level").columns == ["Year"]


def test_projection_and_renames(spark):
    df = spark.createDataFrame([(1, "a", None)], "a int, b string, c string")
    assert project(df, {"b": "B", "a": "A"}).columns == ["B", "A"]
    assert rename(df, {"a": "x", "missing": "y"}).columns == ["x", "b", "c"]
    assert drop_columns(df, ["c", "missing"]).columns == ["a", "b"]
    assert drop_empty_columns(df).columns == ["a", "b"]
    assert drop_empty_columns(df.filter("a = 2")).columns == []
    assert non_null_counts(df).first().asDict() == {"a": 1, "b": 1, "c": 0}


def test_nan_handling(spark, ansi):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert drop_null_rows(df).count() == 1 and require_value(df, "v").count() == 2
    casted = cast_columns(spark.createDataFrame([(" 7 ", "x")], "a string, b string"), {"a": "int", "b": "double"})
    assert casted.first().asDict() == {"a": 7, "b": None}


def test_filters_sort_union(spark):
    df = spark.createDataFrame([("x", 2), ("y", None), ("x", 1)], "k string, v int")
    assert keep_equal(df, "k", "x").count() == 2 and keep_in(df, "v", [1, 2]).count() == 2
    assert [r.v for r in sort_series(df, ["v"]).collect()] == [None, 1, 2]
    assert union_all([df, df]).count() == 6 and union_all([df, df.select("v", "k")], by_name=True).count() == 6


def test_pivot_first_respects_order(spark):
    df = spark.createDataFrame([("k", "a", 7.0, 1), ("k", "a", 5.0, 2), ("k", "b", 1.0, 1)],
                               "key string, cat string, v double, o int")
    assert pivot_first(df, ["key"], "cat", "v", ["a", "b", "c"], order_by="o").first().asDict() == {
        "key": "k", "a": 7.0, "b": 1.0, "c": None}
    assert pivot_first(df, ["key"], "cat", "v", ["a"]).first().a == 5.0


def test_endpoints(spark):
    df = spark.createDataFrame([("k", 2000, 10.0), ("k", 2022, 15.0), ("z", 2000, 0.0), ("z", 2022, 1.0)],
                               "key string, year int, v double")
    rows = {r.key: r.v_overall_change for r in endpoint_change(df, ["key"], "year", ["v"], 2000, 2022).collect()}
    assert rows == {"k": 50.0, "z": None}
    none = endpoint_change(df, [], "year", ["v"], 1990, 1991).collect()
    assert len(none) == 1 and none[0].v_overall_change is None


def test_summaries_and_changes(spark):
    df = spark.createDataFrame([("k", 1, 1.0), ("k", 2, 2.0), ("k", 3, 3.0), ("k", 4, 4.0), ("j", 1, 5.0)],
                               "key string, t int, v double")
    s = {r.key: r for r in group_summary(df, ["key"], "v").collect()}
    assert s["k"].median_v == 2.0 and s["j"].variance_v is None and s["k"].mean_v == 2.5
    w = wide_summary(df, ["key"], ["v"]).filter("key = 'k'").first()
    assert (w.v_min, w.v_max) == (1.0, 4.0)
    ch = with_change(with_growth(df, ["key"], "t", ["v"]), ["key"], "t", ["v"])
    total = ch.groupBy("key").agg(F.sum("v_yoy_change").alias("s")).filter("key = 'k'").first().s
    assert total == 3.0  # changes add up to last minus first
    assert significant_changes(ch, "v_yoy_change", 1.0).count() == 0
    exact = spark.createDataFrame([(8.3 - 6.3,), (6.3 - 8.3,), (2.000001,), (None,)], "d double")
    assert [r.d for r in significant_changes(exact, "d", 2).collect()] == [2.000001]
    assert category_counts(df, ["key"]).filter("key = 'k'").first()["count"] == 4


@pytest.mark.parametrize("parts", [1, 3])
def test_results_do_not_depend_on_partitioning(spark, test_data, parts):
    from wellspring.plans import analysis
    from wellspring.sources import landing

    root = f"{test_data}/sf0.001"
    base = sorted(map(tuple, analysis.access_analysis(spark, root).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(4096 * parts))
    try:
        again = sorted(map(tuple, analysis.access_analysis(spark, root).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == again and landing.FAMILIES


def test_joins_and_series_helpers(spark):
    from wellspring.functions import with_shares
    from wellspring.operators.joins import attach_scalars, category_gap, enrich, join_small
    from wellspring.operators.series import with_baseline, with_compound_growth, with_previous
    from wellspring.operators.summary import approx_median

    df = spark.createDataFrame([("a", "urban", 1, 9.0), ("a", "rural", 1, 4.0), ("a", "rural", 2, 5.0)],
                               "k string, t string, p int, v double")
    gap = category_gap(df, ["k"], "p", "t", "v", gap="g").collect()
    assert [(r.p, r.g) for r in gap] == [(1, 5.0)]
    stats = df.groupBy("k").agg(approx_median("v").alias("m"))
    enriched = enrich(df, [(stats, "k"), (category_gap(df, ["k"], "p", "t", "v", gap="g"), ["k", "p"])])
    assert {(r.p, r.t, r.g, r.m) for r in enriched.collect()} == {(1, "urban", 5.0, 5.0), (1, "rural", 5.0, 5.0),
                                                                  (2, "rural", None, 5.0)}
    one = df.agg(F.max("v").alias("top"))
    assert {r.top for r in attach_scalars(df, one).collect()} == {9.0}
    assert join_small(df, stats, "k", max_rows=0).count() == 3
    rural = df.filter("t = 'rural'")
    prev = with_previous(with_baseline(rural, ["k"], "p", "v"), ["k"], "p", "v").orderBy("p").collect()
    assert [(r.prev_v, r.first_v) for r in prev] == [(None, 4.0), (4.0, 4.0)]
    cg = with_compound_growth(rural, ["k"], "p", "v", 1).orderBy("p").collect()
    assert [round(r.avg_annual_growth_rate, 6) for r in cg] == [0.0, 25.0]
    shares = with_shares(spark.createDataFrame([(1.0, 4.0, 0.0)], "a double, t double, z double"), ["a"], "t")
    assert shares.first().a_percentage == 25.0


def test_keyed_run_equals_per_area_runs(spark, test_data):
    from wellspring.plans.analysis import access_analysis_from
    from wellspring.plans.ingest import ingest_access

    long = ingest_access(spark, f"{test_data}/sf0.001").cache()
    full = access_analysis_from(long)
    areas = [r.area_code for r in long.select("area_code").distinct().orderBy("area_code").limit(3).collect()]
    for area in areas:
        alone = sorted(map(tuple, access_analysis_from(long.filter(F.col("area_code") == area)).collect()))
        keyed = sorted(map(tuple, full.filter(F.col("area_code") == area).collect()))
        assert alone == keyed
    long.unpersist()
