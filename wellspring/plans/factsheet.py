"""Area factsheets for the country dashboards: every headline figure and the access chart of an area in one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.labels import SECTORS, WITHDRAWAL_INDICATORS
from wellspring.functions.measures import component_total, safe_pct_change, share_of_total
from wellspring.operators.clean import is_counted
from wellspring.operators.joins import join_small
from wellspring.plans.findings import GAP_END, GAP_START
from wellspring.plans.ingest import winning_cells
from wellspring.plans.staging import competing_records
from wellspring.sources.landing import geo_areas

#: Sectors in the order in which equal shares rank, and their withdrawal indicators.
SHARES = dict(zip(("agricultural", "industrial", "municipal"), WITHDRAWAL_INDICATORS[1:]))


def yearly_figures(cells: DataFrame) -> DataFrame:
    """Access, total stress and the largest withdrawal share of each area and year, from the winning cells."""
    def of(family: str, category: str) -> Column:
        return F.max(F.when((F.col("family") == family) & (F.col("category") == category), F.col("value")))

    known = SECTORS[:3]
    wide = cells.repartition("area_code").groupBy("area_code", "year").agg(
        of("access", "rural").alias("rural"), of("access", "urban").alias("urban"),
        *(of("stress", s).alias(s) for s in known), F.max(F.col("family") == "stress").alias("has_stress"),
        *(of("withdrawal", i).alias(i) for i in WITHDRAWAL_INDICATORS))
    # The largest struct has the largest share and, among equals, the first sector.
    ranked = F.array(*(F.struct(share_of_total(F.col(i), F.col(WITHDRAWAL_INDICATORS[0])).alias("share"), F.lit(-place).alias("place"), F.lit(sector).alias("sector"))
                       for place, (sector, i) in enumerate(SHARES.items())))
    return wide.select(
        "area_code", "year", "rural", "urban", F.when(F.col("has_stress"), component_total([F.col(s) for s in known])).alias("stress"),
        F.array_max(F.filter(ranked, lambda s: is_counted(s["share"]))).alias("top"))


def area_factsheet(spark: SparkSession, root: str, start: int = GAP_START, end: int = GAP_END) -> DataFrame:
    """One record for each country and territory, also without data: access, gap, stress peak, top sector, access chart.

    The figures are those of the findings jobs. All families are clustered by area once, and an area's years become its
    figures and the nested series there, so nothing is joined but the area register.
    """
    years = yearly_figures(winning_cells(competing_records(spark, root, ("access", "stress", "withdrawal"))))
    year, stress = F.col("year"), F.col("stress")

    def at(column: str, y: int) -> Column:
        return F.max(F.when(year == y, F.col(column)))

    charted = F.col("rural").isNotNull() | F.col("urban").isNotNull()
    figures = years.groupBy("area_code").agg(
        at("rural", start).alias("r0"), at("rural", end).alias("r1"), at("urban", start).alias("u0"), at("urban", end).alias("u1"),
        F.max(F.when(stress.isNotNull(), F.struct(stress.alias("value"), "year"))).alias("peak"),
        F.max(F.when(stress.isNotNull(), F.struct("year", stress.alias("value")))).alias("latest"),
        F.max(F.when(F.col("top").isNotNull(), F.struct("year", "top"))).alias("sector"),
        F.sort_array(F.collect_list(F.when(charted, F.struct("year", "rural", "urban")))).alias("chart"))
    areas = geo_areas(spark, root)
    regions = areas.select(F.col("area_code").alias("parent_code"), F.col("area_name").alias("region_name"))
    listed = join_small(areas.filter("area_kind <> 'region'").select("area_code", "area_name", "parent_code"), regions, "parent_code", "left")
    return listed.join(figures, "area_code", "left").select(
        "area_code", "area_name", "region_name", F.col("r0").alias(f"rural_{start}"), F.col("r1").alias(f"rural_{end}"),
        (F.col("r1") - F.col("r0")).alias("rural_point_change"),
        safe_pct_change(F.col("u1") - F.col("r1"), F.col("u0") - F.col("r0")).alias("gap_change_percent"),
        F.col("peak.value").alias("peak_stress"), F.col("peak.year").alias("last_peak_year"), F.col("latest.value").alias("latest_stress"),
        F.col("sector.top.sector").alias("top_sector"), F.col("sector.top.share").alias("top_sector_share"),
        F.coalesce("chart", F.array().cast("array<struct<year:int,rural:double,urban:double>>")).alias("access_series"))
