"""Consistency checks, coverage, regional roll-ups, trends, distributions and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.operators.clean import is_counted
from wellspring.operators.joins import join_small
from wellspring.plans.ingest import ingest_access, ingest_service, ingest_stress, ingest_withdrawal, unified_series
from wellspring.sources.landing import FAMILIES, geo_areas

TARGET_YEAR = 2030
SERVICE_TARGET = 99.0
SEARCH_FROM, SEARCH_TO = 2024, 2100
TREND_START, TREND_END, TREND_MIN_ROWS = 2000, 2022, 5


def _national(spark: SparkSession, root: str) -> DataFrame:
    long = ingest_access(spark, root).filter(F.col("area_type") == "national")
    return long.select("area_code", F.year("year").alias("year"), "access_percentage")


def sector_sum_mismatch(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Area-years whose three sector withdrawals differ from the reported total by more than 1 %."""
    w = ingest_withdrawal(spark, root)
    vols = ["total_water_withdrawal", "agricultural_water_withdrawal", "industrial_water_withdrawal",
            "municipal_water_withdrawal"]
    ok = F.lit(True)
    for v in vols:
        ok = ok & is_counted(v)
    w = w.filter(ok & (F.col("total_water_withdrawal") > 0))
    s = F.col("agricultural_water_withdrawal") + F.col("industrial_water_withdrawal") + F.col("municipal_water_withdrawal")
    out = w.select("area_code", "year", "total_water_withdrawal", s.alias("sector_sum"))
    out = out.withColumn("difference", F.col("sector_sum") - F.col("total_water_withdrawal"))
    return out.filter(F.abs("difference") > F.lit(tolerance) * F.col("total_water_withdrawal"))


def national_between_check(spark: SparkSession, root: str) -> DataFrame:
    """Area-years where national access lies strictly outside the rural–urban interval."""
    long = ingest_access(spark, root)
    t, v = F.col("area_type"), F.col("access_percentage")
    wide = long.groupBy("area_code", F.year("year").alias("year")).agg(
        F.max(F.when(t == "rural", v)).alias("rural"), F.max(F.when(t == "urban", v)).alias("urban"),
        F.max(F.when(t == "national", v)).alias("national"))
    lo, hi = F.least("rural", "urban"), F.greatest("rural", "urban")
    full = F.col("rural").isNotNull() & F.col("urban").isNotNull() & F.col("national").isNotNull()
    return wide.filter(full & ((F.col("national") < lo) | (F.col("national") > hi)))


def percent_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Access and service cells whose percentage lies outside 0–100."""
    cells = unified_series(spark, root, families=["access", "service"]).filter(is_counted("value"))
    bad = cells.filter((F.col("value") < 0) | (F.col("value") > 100))
    return bad.select("family", "area_code", "category", "year", "value")


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per series: first and last year with a value and how many years inside that span are missing."""
    cells = unified_series(spark, root).filter(is_counted("value"))
    out = cells.groupBy("family", "area_code", "category").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("n_years"))
    return out.withColumn("missing_years",
                          (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("bigint"))


def cross_family_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year: which indicator families report a value."""
    cells = unified_series(spark, root).filter(is_counted("value"))
    flags = {f"has_{fam}": F.max(F.col("family") == fam) for fam in FAMILIES}
    out = cells.groupBy("area_code", "year").agg(*[c.alias(n) for n, c in flags.items()])
    n = sum(F.col(c).cast("int") for c in flags)
    return out.withColumn("n_families", n.cast("int"))


def _with_region(df: DataFrame, spark: SparkSession, root: str, cols=("parent_code",)) -> DataFrame:
    areas = geo_areas(spark, root).select("area_code", *cols)
    return join_small(df, areas, "area_code").filter(F.col("parent_code").isNotNull())


def regional_access_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: spread of member areas' national access and its population-weighted mean."""
    nat = _with_region(_national(spark, root), spark, root, ("parent_code", "population"))
    v, pop = F.col("access_percentage"), F.col("population")
    weighted = pop.isNotNull() & (pop > 0)
    out = nat.groupBy(F.col("parent_code").alias("region_code"), "year").agg(
        F.count(F.lit(1)).alias("n_areas"), F.avg(v).alias("mean_access"), F.min(v).alias("min_access"),
        F.max(v).alias("max_access"),
        F.sum(F.when(weighted, v * pop)).alias("_vp"), F.sum(F.when(weighted, pop)).alias("_p"))
    return out.withColumn("weighted_access", F.try_divide(F.col("_vp"), F.col("_p").cast("double"))) \
        .drop("_vp", "_p")


def regional_withdrawal_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: summed total withdrawal of member areas and how many areas report it."""
    w = ingest_withdrawal(spark, root).filter(is_counted("total_water_withdrawal"))
    w = _with_region(w.select("area_code", "year", "total_water_withdrawal"), spark, root)
    return w.groupBy(F.col("parent_code").alias("region_code"), "year").agg(
        F.sum("total_water_withdrawal").alias("total_withdrawal"), F.count(F.lit(1)).alias("n_areas"))


def withdrawal_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Per area: latest total withdrawal per person in cubic metres."""
    w = ingest_withdrawal(spark, root).filter(is_counted("total_water_withdrawal"))
    latest = w.groupBy("area_code").agg(F.max(F.struct("year", "total_water_withdrawal")).alias("_l"))
    latest = latest.select("area_code", F.col("_l.year").alias("latest_year"),
                           F.col("_l.total_water_withdrawal").alias("total_water_withdrawal"))
    areas = geo_areas(spark, root).select("area_code", "population")
    out = join_small(latest, areas, "area_code").filter(F.col("population").isNotNull() & (F.col("population") > 0))
    return out.withColumn("m3_per_person", F.col("total_water_withdrawal") * 1e9 / F.col("population"))


def service_vs_access(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year: improved-source access against safely managed service and their difference."""
    nat = _national(spark, root).withColumnRenamed("access_percentage", "improved_access")
    svc = ingest_service(spark, root).filter(F.col("value").isNotNull()) \
        .select("area_code", "year", F.col("value").alias("safely_managed"))
    out = nat.join(svc, ["area_code", "year"])
    return out.withColumn("difference", F.col("improved_access") - F.col("safely_managed"))


def stress_anomalies(spark: SparkSession, root: str, z: float = 2.0) -> DataFrame:
    """Years where an area's total stress lies more than ``z`` sample standard deviations from its mean."""
    s = ingest_stress(spark, root).select("area_code", "year", "total_water_stress")
    w = Window.partitionBy("area_code")
    out = s.withColumns({"mean_total": F.avg("total_water_stress").over(w),
                         "stddev_total": F.stddev_samp("total_water_stress").over(w)})
    out = out.filter(F.col("stddev_total").isNotNull() & (F.col("stddev_total") > 0))
    out = out.withColumn("z_score", (F.col("total_water_stress") - F.col("mean_total")) / F.col("stddev_total"))
    return out.filter(F.abs("z_score") > z)


def filled_series(access: DataFrame) -> DataFrame:
    """Every year of each access series' span; missing years filled by straight-line interpolation.

    Each present row looks ahead to the next one in a single window and emits itself plus the
    years up to it, so no year grid is joined back.
    """
    long = access.select("area_code", "area_type", F.year("year").alias("y1"), F.col("access_percentage").alias("v1"))
    w = Window.partitionBy("area_code", "area_type").orderBy("y1")
    nxt = long.withColumns({"y2": F.lead("y1").over(w), "v2": F.lead("v1").over(w)})
    last = F.coalesce(F.col("y2") - 1, F.col("y1"))
    out = nxt.withColumn("year", F.explode(F.sequence(F.col("y1"), last)))
    frac = (F.col("year") - F.col("y1")) / (F.col("y2") - F.col("y1"))
    filled = F.col("year") != F.col("y1")
    value = F.when(filled, F.col("v1") + (F.col("v2") - F.col("v1")) * frac).otherwise(F.col("v1"))
    return out.select("area_code", "area_type", F.col("year").cast("int"), value.alias("access_percentage"),
                      filled.alias("filled"))


def gap_fill_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """The access series of all areas without gaps, for charts; see :func:`filled_series`."""
    return filled_series(ingest_access(spark, root))


def _line(df: DataFrame, keys, x: str, y: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(F.col(y), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x).cast("double")).alias("intercept"))


def access_trend_projection(spark: SparkSession, root: str, target: int = TARGET_YEAR) -> DataFrame:
    """Per access series with enough years: least-squares trend, its 2022 value and its projection to ``target``."""
    long = ingest_access(spark, root).withColumn("yr", F.year("year"))
    long = long.filter(F.col("yr").between(TREND_START, TREND_END))
    fit = _line(long, ["area_code", "area_type"], "yr", "access_percentage").filter(F.col("n_years") >= TREND_MIN_ROWS)
    return fit.select("area_code", "area_type", "n_years", "slope",
                      (F.col("intercept") + F.col("slope") * TREND_END).alias("fitted_2022"),
                      (F.col("intercept") + F.col("slope") * target).alias("projected_2030"))


def service_target_year(spark: SparkSession, root: str, target: float = SERVICE_TARGET) -> DataFrame:
    """Per area: linear trend of safely managed service and the first year it reaches ``target`` percent."""
    svc = ingest_service(spark, root).filter(F.col("value").isNotNull())
    fit = _line(svc, ["area_code"], "year", "value").filter(F.col("n_years") >= TREND_MIN_ROWS)
    years = F.sequence(F.lit(SEARCH_FROM), F.lit(SEARCH_TO))
    reached = F.filter(years, lambda y: F.col("intercept") + F.col("slope") * y >= target)
    return fit.select("area_code", "slope", (F.col("intercept") + F.col("slope") * SEARCH_FROM).alias("fitted_2024"),
                      F.array_min(reached).cast("int").alias("target_year"))


def access_year_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per year: approximate quartiles of national access across areas (mergeable sketches, one pass)."""
    nat = _national(spark, root)
    q = F.percentile_approx("access_percentage", [0.25, 0.5, 0.75], accuracy)
    out = nat.groupBy("year").agg(F.count(F.lit(1)).alias("n_areas"), q.alias("_q"))
    return out.select("year", "n_areas", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def stress_year_median(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Per year: approximate median of total water stress across areas."""
    s = ingest_stress(spark, root)
    return s.groupBy("year").agg(F.count(F.lit(1)).alias("n_areas"),
                                 F.percentile_approx("total_water_stress", 0.5, accuracy).alias("median_total"))


def approx_reporting_areas(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per family and year: approximate number of distinct areas reporting a value.

    HyperLogLog sketches merge map-side; small counts stay exact because the sketch keeps
    individual hashes until it fills.
    """
    cells = unified_series(spark, root).filter(is_counted("value"))
    est = F.expr(f"hll_sketch_estimate(hll_sketch_agg(area_code, {lg_k}))")
    return cells.groupBy("family", "year").agg(est.cast("bigint").alias("approx_areas"))
