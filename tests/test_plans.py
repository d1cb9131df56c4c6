"""Physical plans: native expressions only, bounded shuffles, pushed filters and pruned partitions."""

import re

from tests.plans import plan_text
from wellspring.plans import analysis, findings, ingest, layers


def _no_slow_paths(text):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in text, bad


def test_keyed_analyses_stay_native(spark, test_data):
    root = f"{test_data}/sf0.001"
    for job in (analysis.access_analysis, analysis.service_analysis, analysis.stress_analysis,
                analysis.withdrawal_analysis):
        text = plan_text(job(spark, root))
        _no_slow_paths(text)
        # One shuffle to pick cell winners and one to cluster the series by area.
        assert len(re.findall(r"Exchange hashpartitioning|\(\d+\) Exchange\n", text)) <= 3


def test_scans_prune_columns_and_push_filters(spark, test_data):
    text = plan_text(ingest.ingest_access(spark, f"{test_data}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(geo_area_code)" in line for line in pushed)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    raw = next(line for line in schemas if "geo_area_code" in line)
    assert "footnote" not in raw and "indicator_name" not in raw and "portal_level" not in raw


def test_top_k_limits_before_the_shuffle(spark, test_data):
    text = plan_text(findings.top_access_areas(spark, f"{test_data}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_period_report_prunes_year_partitions(spark, test_data):
    df = layers.withdrawal_period_report(spark, f"{test_data}/sf0.001")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text and ">= 2000" in text
    years = [r.year for r in df.collect()]
    assert years and min(years) >= 2000 and max(years) <= 2022
    rows = [(r.area_code, r.year) for r in df.collect()]
    assert rows == sorted(rows)


def test_file_register_broadcast_only_within_its_limit(spark, test_data):
    root = f"{test_data}/sf0.001"
    assert "BroadcastHashJoin" in plan_text(ingest.unified_series(spark, root))
    spark.conf.set("wellspring.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(ingest.unified_series(spark, root))
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        assert ingest.unified_series(spark, root).count() > 0
    finally:
        spark.conf.unset("wellspring.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
