"""Analyses of the processed tables: changes, growth, gaps, shares and summary statistics.

Each analysis repartitions the processed rows once by ``area_code`` and computes
every series window and per-area statistic as window functions over that one
partitioning, instead of aggregating separately and joining back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.measures import safe_pct_change, share_of_total, year_to_date
from wellspring.operators.series import baseline, compound_growth
from wellspring.plans.ingest import STRESS_MEASURES, ingest_access, ingest_service, ingest_stress, ingest_withdrawal

ACCESS_START, ACCESS_END = 2000, 2022
SERVICE_START, SERVICE_END = 2000, 2022
STRESS_START, STRESS_END = 2000, 2021
# Compound growth uses the same number of periods on every row.
SERVICE_PERIODS = 22

STRESS_ALL = STRESS_MEASURES + ("total_water_stress",)


def _at(year_col, year: int, value: str, w) -> F.Column:
    return F.max(F.when(year_col == year, F.col(value))).over(w)


def access_analysis_from(long: DataFrame, start: int = ACCESS_START, end: int = ACCESS_END) -> DataFrame:
    """Per (area_code, area_type, year): previous value, growth, urban–rural gap, endpoint growth, statistics.

    ``long`` has one row per (area_code, area_type, year) with ``year`` a date.
    """
    v = "access_percentage"
    df = long.repartition("area_code")
    series = Window.partitionBy("area_code", "area_type")
    ordered = series.orderBy("year")
    same_year = Window.partitionBy("area_code", "year")
    yr = F.year("year")
    urban = F.max(F.when(F.col("area_type") == "urban", F.col(v))).over(same_year)
    rural = F.max(F.when(F.col("area_type") == "rural", F.col(v))).over(same_year)
    both = urban.isNotNull() & rural.isNotNull()
    out = df.withColumns({
        "prev_year_access": F.lag(v).over(ordered),
        "urban_access": F.when(both, urban),
        "rural_access": F.when(both, rural),
        "_v0": _at(yr, start, v, series),
        "_v1": _at(yr, end, v, series),
        "mean_access": F.avg(v).over(series),
        "median_access": F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {v})").over(series),
        "min_access": F.min(v).over(series),
        "max_access": F.max(v).over(series),
        "variance_access": F.var_samp(v).over(series),
        "stddev_access": F.stddev_samp(v).over(series),
    })
    return out.select(
        "area_code", "area_type", "year", v, "prev_year_access",
        safe_pct_change(F.col(v), F.col("prev_year_access")).alias("yoy_growth_rate"),
        "urban_access", "rural_access",
        (F.col("urban_access") - F.col("rural_access")).alias("urban_rural_gap"),
        safe_pct_change(F.col("_v1"), F.col("_v0")).alias("overall_growth_rate"),
        "mean_access", "median_access", "min_access", "max_access", "variance_access", "stddev_access",
    )


def access_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The flagship access analysis over the processed long access table."""
    return access_analysis_from(ingest_access(spark, root))


def service_analysis_from(service: DataFrame, start: int = SERVICE_START, end: int = SERVICE_END,
                          periods: float = SERVICE_PERIODS) -> DataFrame:
    """Per (area_code, year): change, compound growth from the first row, endpoint percentage change."""
    series = Window.partitionBy("area_code")
    ordered = series.orderBy("year")
    df = service.repartition("area_code")
    v = F.col("value")
    out = df.withColumns({
        "_prev": F.lag("value").over(ordered),
        "_first": baseline(["area_code"], "year", "value"),
        "_v0": _at(F.col("year"), start, "value", series),
        "_v1": _at(F.col("year"), end, "value", series),
    })
    return out.select(
        "area_code",
        year_to_date("year").alias("year"),
        v.alias("service_percentage"),
        (v - F.col("_prev")).alias("yoy_change"),
        compound_growth(v, F.col("_first"), periods).alias("avg_annual_growth_rate"),
        safe_pct_change(F.col("_v1"), F.col("_v0")).alias("overall_percentage_change"),
    )


def service_analysis(spark: SparkSession, root: str) -> DataFrame:
    return service_analysis_from(ingest_service(spark, root))


def stress_analysis_from(stress: DataFrame, start: int = STRESS_START, end: int = STRESS_END,
                         clustered: bool = False) -> DataFrame:
    """Per (area_code, year): four changes, three sector shares, per-area endpoint changes and statistics.

    ``clustered`` says the rows are already hash-partitioned by ``area_code`` (as the processed
    stress table is when computed in the same job), so no further shuffle is needed.
    """
    series = Window.partitionBy("area_code")
    ordered = series.orderBy("year")
    df = stress if clustered else stress.repartition("area_code")
    cols = {}
    for m in STRESS_ALL:
        cols[f"{m}_yoy_change"] = F.col(m) - F.lag(m).over(ordered)
    for m in STRESS_MEASURES:
        cols[f"{m}_percentage"] = share_of_total(m, "total_water_stress")
    for m in STRESS_ALL:
        cols[f"{m}_overall_change"] = safe_pct_change(_at(F.col("year"), end, m, series),
                                                      _at(F.col("year"), start, m, series))
        cols[f"{m}_mean"] = F.avg(m).over(series)
        cols[f"{m}_stddev"] = F.stddev_samp(m).over(series)
        cols[f"{m}_min"] = F.min(m).over(series)
        cols[f"{m}_max"] = F.max(m).over(series)
    return df.withColumns(cols).select(
        "area_code", "year", *STRESS_MEASURES, "unknown", "total_water_stress",
        *[f"{m}_yoy_change" for m in STRESS_ALL],
        *[f"{m}_percentage" for m in STRESS_MEASURES],
        *[f"{m}_{s}" for m in STRESS_ALL for s in ("overall_change", "mean", "stddev", "min", "max")],
    )


def stress_analysis(spark: SparkSession, root: str) -> DataFrame:
    return stress_analysis_from(ingest_stress(spark, root), clustered=True)


WITHDRAWAL_ANALYSIS_COLUMNS = (
    "area_code", "year", "total_water_withdrawal", "agricultural_water_withdrawal",
    "industrial_water_withdrawal", "municipal_water_withdrawal", "agricultural_percentage",
    "industrial_percentage", "municipal_percentage", "total_change_from_previous_year",
    "total_percent_change_from_previous_year", "loaded_at",
)


def withdrawal_analysis_from(shares: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Per (area_code, year): volumes, shares, change of the total from the previous row, and a load time."""
    ordered = Window.partitionBy("area_code").orderBy("year")
    prev = F.lag("total_water_withdrawal").over(ordered)
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    out = shares.withColumn("_prev", prev).withColumns({
        "total_change_from_previous_year": F.col("total_water_withdrawal") - F.col("_prev"),
        "loaded_at": stamp,
    })
    pct = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != 0),
                 F.try_divide(F.col("total_change_from_previous_year"), F.col("_prev")) * 100)
    return out.withColumn("total_percent_change_from_previous_year", pct).select(*WITHDRAWAL_ANALYSIS_COLUMNS)


def withdrawal_analysis(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    return withdrawal_analysis_from(ingest_withdrawal(spark, root), loaded_at)


def world_water_stress(spark: SparkSession, root: str) -> DataFrame:
    """Worldwide water stress per year, with its overall change and summary statistics beside every year.

    An area's available water follows from its withdrawal and its stress. Areas count in the years in which they
    report all three sectors and a total withdrawal. The windows hold one row per year.
    """
    stress = ingest_stress(spark, root).dropna(subset=list(STRESS_MEASURES)).filter("total_water_stress > 0")
    taken = ingest_withdrawal(spark, root).filter("total_water_withdrawal > 0 and not isnan(total_water_withdrawal)")
    available = F.col("total_water_withdrawal") / F.col("total_water_stress") * 100
    years = stress.join(taken, ["area_code", "year"]).groupBy("year").agg(
        F.count("*").alias("areas"), F.sum("total_water_withdrawal").alias("withdrawal"), F.sum(available).alias("available"))
    years = years.withColumn("stress_percent", F.col("withdrawal") / F.col("available") * 100)
    world, value = Window.partitionBy(), F.col("stress_percent")
    start, end = (F.max(F.when(F.col("year") == y, value)).over(world) for y in (STRESS_START, STRESS_END))
    return years.select(
        "*", (value - F.lag(value).over(Window.orderBy("year"))).alias("yoy_change"), (F.try_divide(end - start, start) * 100).alias("overall_change"),
        F.avg(value).over(world).alias("mean_stress"), F.stddev_samp(value).over(world).alias("stddev_stress"),
        F.min(value).over(world).alias("min_stress"), F.max(value).over(world).alias("max_stress"))
