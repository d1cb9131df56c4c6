"""Findings and dashboard reports over the processed tables.

These turn the published analyses into the figures a reader looks for: how the
urban–rural gap and access moved between two years, when a series peaked, how
sectors rank, which areas lead, and the latest value of every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.labels import classify as sector_of
from wellspring.functions.measures import safe_pct_change
from wellspring.functions.parse import parse_number
from wellspring.operators.clean import is_counted
from wellspring.operators.joins import category_gap
from wellspring.operators.ranking import rank_within, top_k, top_k_per_group, unpivot
from wellspring.operators.series import significant_changes
from wellspring.plans.analysis import service_analysis, stress_analysis
from wellspring.plans.ingest import ingest_access, ingest_service, ingest_stress, ingest_withdrawal, unified_series
from wellspring.sources.landing import raw_records

GAP_START, GAP_END = 2000, 2022


def _with_int_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("year"))


def access_gaps(long: DataFrame) -> DataFrame:
    """Per (area_code, integer year) with both urban and rural rows: the two values and their gap."""
    gaps = category_gap(_with_int_year(long), ["area_code"], "year", "area_type", "access_percentage",
                        gap="gap")
    return gaps


def gap_change(spark: SparkSession, root: str, start: int = GAP_START, end: int = GAP_END) -> DataFrame:
    """Per area: the urban–rural gap at ``start`` and ``end`` and its percentage change.

    One aggregate per area: a gap exists for a year only when both sides do.
    """
    long = ingest_access(spark, root)
    yr, t, v = F.year("year"), F.col("area_type"), F.col("access_percentage")

    def at(kind: str, year: int):
        return F.max(F.when((t == kind) & (yr == year), v))

    out = long.groupBy("area_code").agg(
        (at("urban", start) - at("rural", start)).alias("gap_start"),
        (at("urban", end) - at("rural", end)).alias("gap_end"),
    )
    return out.withColumn("gap_change_percent", safe_pct_change(F.col("gap_end"), F.col("gap_start")))


def point_change_from(long: DataFrame, start: int = GAP_START, end: int = GAP_END) -> DataFrame:
    yr = F.year("year")
    out = long.groupBy("area_code", "area_type").agg(
        F.max(F.when(yr == start, F.col("access_percentage"))).alias("start_value"),
        F.max(F.when(yr == end, F.col("access_percentage"))).alias("end_value"),
    )
    return out.withColumn("point_change", F.col("end_value") - F.col("start_value"))


def point_change(spark: SparkSession, root: str, start: int = GAP_START, end: int = GAP_END) -> DataFrame:
    """Per (area_code, area_type): access at ``start`` and ``end`` and the difference in points."""
    return point_change_from(ingest_access(spark, root), start, end)


def peak_of(df: DataFrame, keys, period: str, value: str) -> DataFrame:
    """Per group: the peak value, the first and last period at the peak, and the latest period and value.

    One aggregate of struct maxima; no window and no join back.
    """
    v, p = F.col(value), F.col(period)
    out = df.groupBy(*keys).agg(
        F.max(F.struct(v.alias("v"), (-p).alias("np"))).alias("_first"),
        F.max(F.struct(v.alias("v"), p.alias("p"))).alias("_last"),
        F.max(F.struct(p.alias("p"), v.alias("v"))).alias("_latest"),
    )
    return out.select(
        *keys,
        F.col("_first.v").alias("peak_value"),
        (-F.col("_first.np")).cast("int").alias("first_peak_year"),
        F.col("_last.p").cast("int").alias("last_peak_year"),
        F.col("_latest.p").cast("int").alias("latest_year"),
        F.col("_latest.v").alias("latest_value"),
    )


def peak_period(spark: SparkSession, root: str) -> DataFrame:
    """Per area: peak total water withdrawal, first and last year at the peak, latest total."""
    w = ingest_withdrawal(spark, root).filter(is_counted("total_water_withdrawal"))
    return peak_of(w, ["area_code"], "year", "total_water_withdrawal")


def stress_peak_period(spark: SparkSession, root: str) -> DataFrame:
    """Per area: peak total water stress (zeros count), first and last year at the peak, latest total."""
    return peak_of(ingest_stress(spark, root), ["area_code"], "year", "total_water_stress")


def sector_ranking_from(shares: DataFrame) -> DataFrame:
    long = unpivot(shares.repartition("area_code"), ["area_code", "year"], {
        "agricultural_percentage": "agricultural",
        "industrial_percentage": "industrial",
        "municipal_percentage": "municipal",
    }, "sector", "share").filter(is_counted("share"))
    ranked = rank_within(long, ["area_code", "year"], [F.col("share").desc()], "sector_rank")
    lowest = F.min("share").over(Window.partitionBy("area_code", "sector"))
    return ranked.select("area_code", "year", "sector", "share", F.col("sector_rank").cast("int"),
                         lowest.alias("min_share"))


def sector_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank the three withdrawal sectors by share per area and year, with each sector's lowest share."""
    return sector_ranking_from(ingest_withdrawal(spark, root))


def top_access_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per year, the ``k`` areas with the highest national access."""
    nat = _with_int_year(ingest_access(spark, root).filter(F.col("area_type") == "national"))
    top = top_k_per_group(nat, ["year"], [F.col("access_percentage").desc(), F.col("area_code").asc()], k)
    return top.select("year", F.col("position").cast("int"), "area_code", "access_percentage")


def widest_gaps(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per year, the ``k`` areas with the widest urban–rural access gap."""
    gaps = access_gaps(ingest_access(spark, root))
    top = top_k_per_group(gaps, ["year"], [F.col("gap").desc(), F.col("area_code").asc()], k)
    return top.select("year", F.col("position").cast("int"), "area_code", "urban_access", "rural_access", "gap")


def top_rural_gainers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` areas whose rural access rose most in points from 2000 to 2022."""
    pc = point_change(spark, root).filter((F.col("area_type") == "rural") & F.col("point_change").isNotNull())
    top = top_k(pc, [F.col("point_change").desc(), F.col("area_code").asc()], k)
    return top.select(F.col("position").cast("int"), "area_code", "start_value", "end_value", "point_change")


def service_growth_leaders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` areas with the highest 2000→2022 percentage change in safely managed service."""
    per_area = (service_analysis(spark, root)
                .groupBy("area_code").agg(F.max("overall_percentage_change").alias("overall_percentage_change"))
                .filter(F.col("overall_percentage_change").isNotNull()))
    top = top_k(per_area, [F.col("overall_percentage_change").desc(), F.col("area_code").asc()], k)
    return top.select(F.col("position").cast("int"), "area_code", "overall_percentage_change")


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Per series of every family: the latest year with a counted value, that value and the number of years."""
    cells = unified_series(spark, root).filter(is_counted("value"))
    out = cells.groupBy("family", "area_code", "category").agg(
        F.max(F.struct("year", "value")).alias("_l"), F.count(F.lit(1)).alias("n_years"))
    return out.select("family", "area_code", "category", F.col("_l.year").alias("latest_year"),
                      F.col("_l.value").alias("latest_value"), "n_years")


def service_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per area: mean, sample standard deviation, minimum and maximum of safely managed service."""
    return ingest_service(spark, root).groupBy("area_code").agg(
        F.avg("value").alias("mean_service_percentage"),
        F.stddev_samp("value").alias("stddev_service_percentage"),
        F.min("value").alias("min_service_percentage"),
        F.max("value").alias("max_service_percentage"),
    )


def service_significant_changes(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Years in which safely managed service moved by more than ``threshold`` points from the previous row."""
    sa = service_analysis(spark, root)
    return significant_changes(sa, "yoy_change", threshold).select(
        "area_code", "year", "service_percentage", "yoy_change")


def stress_significant_changes(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Years in which total water stress moved by more than ``threshold`` points from the previous row."""
    sa = stress_analysis(spark, root)
    return significant_changes(sa, "total_water_stress_yoy_change", threshold).select(
        "area_code", "year", "total_water_stress_yoy_change")


def stress_sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed stress data records per classified sector, each record once."""
    raw = raw_records(spark, root, "stress")
    data = raw.filter(F.col("geo_area_code").isNotNull() & parse_number("year").isNotNull())
    recs = data.select("record_id", sector_of("portal_level").alias("sector")).dropDuplicates(["record_id"])
    return recs.groupBy("sector").agg(F.count(F.lit(1)).alias("record_count"))
