"""Ingestion: from landed records to the processed long and wide tables.

Every ingestion keeps the newest record of each cell (latest export time of its
file, then the later line, then the larger record id), so re-sent and revised
values resolve the same way whatever order files arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.labels import SECTORS, WITHDRAWAL_INDICATORS
from wellspring.functions.measures import component_total, share_of_total, year_to_date
from wellspring.operators.cells import WINNER_ORDER, newest_wins
from wellspring.operators.summary import pivot_first
from wellspring.plans.staging import CELL_KEYS, competing_records
from wellspring.sources.landing import FAMILIES

UNIFIED_COLUMNS: tuple[str, ...] = (
    "family", "area_code", "category", "year", "value", "record_id", "file_name", "exported_at",
)

STRESS_MEASURES: tuple[str, ...] = (
    "agriculture_water_stress", "industry_water_stress", "services_water_stress",
)
STRESS_COLUMNS: dict[str, str] = {
    "Agriculture": "agriculture_water_stress",
    "Industry": "industry_water_stress",
    "Services": "services_water_stress",
    "Unknown": "unknown",
}
WITHDRAWAL_COLUMNS: dict[str, str] = {
    "Total water withdrawal": "total_water_withdrawal",
    "Agricultural water withdrawal": "agricultural_water_withdrawal",
    "Industrial water withdrawal": "industrial_water_withdrawal",
    "Municipal water withdrawal": "municipal_water_withdrawal",
}
WITHDRAWAL_SHARES: dict[str, str] = {
    "agricultural_percentage": "agricultural_water_withdrawal",
    "industrial_percentage": "industrial_water_withdrawal",
    "municipal_percentage": "municipal_water_withdrawal",
}


def winning_cells(competing: DataFrame, payload: Sequence[str] = ("value", "file_name")) -> DataFrame:
    """Newest record per (family, area_code, category, year)."""
    return newest_wins(competing, CELL_KEYS, WINNER_ORDER, payload)


def unified_series(spark: SparkSession, root: str, families: Sequence[str] = FAMILIES,
                   as_of=None) -> DataFrame:
    """Every winning indicator cell of the four families in one long table, with provenance.

    With ``as_of``, only exports produced up to that moment take part (the series as
    they stood then).
    """
    cells = winning_cells(competing_records(spark, root, families, as_of=as_of))
    return cells.select(*UNIFIED_COLUMNS)


def series_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value each cell has had, with the period in which it was current.

    The last record of an export decides what the export says about a cell. A version starts where that
    differs from the export before; the rows current at a moment are the series as they stood then.
    """
    said = newest_wins(competing_records(spark, root, FAMILIES), (*CELL_KEYS, "exported_at"), ("line_no", "record_id"), ("value",))
    exports = Window.partitionBy(*CELL_KEYS).orderBy("exported_at")
    first = F.lag(F.lit(True)).over(exports).isNull()
    versions = said.withColumn("starts", first | ~F.col("value").eqNullSafe(F.lag("value").over(exports))).filter("starts")
    return versions.select(
        *CELL_KEYS, F.row_number().over(exports).cast("long").alias("version"), "value",
        F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(exports).alias("valid_to"))


def family_cells(spark: SparkSession, root: str, family: str, payload: Sequence[str] = ("value", "file_name")) -> DataFrame:
    return winning_cells(competing_records(spark, root, [family]), payload)


def ingest_access(spark: SparkSession, root: str) -> DataFrame:
    """Processed long access table: one row per (area_code, area_type, year), year as 1 January."""
    cells = family_cells(spark, root, "access")
    return cells.select(
        "area_code", F.col("category").alias("area_type"), year_to_date("year").alias("year"),
        F.col("value").alias("access_percentage"),
    )


def access_wide(long: DataFrame) -> DataFrame:
    """Rural and urban access side by side per (area_code, year); national rows play no part."""
    src = long.filter(F.col("area_type").isin("rural", "urban")).repartition("area_code")
    return pivot_first(src, ["area_code", "year"], "area_type", "access_percentage", values=["rural", "urban"])


def ingest_access_wide(spark: SparkSession, root: str) -> DataFrame:
    """Processed wide access table: one row per (area_code, year) with rural and urban columns."""
    return access_wide(ingest_access(spark, root))


def ingest_service(spark: SparkSession, root: str) -> DataFrame:
    """Processed service table: one row per (area_code, year); a missing value stays null."""
    cells = family_cells(spark, root, "service")
    return cells.select("area_code", "year", "value")


def stress_wide(cells: DataFrame) -> DataFrame:
    """Sector values side by side per (area_code, year), with the total of the three known sectors.

    The total treats a missing sector as 0 and leaves ``unknown`` out, so a year
    without any known sector has a total of 0.
    """
    # Clustered by area: the pivot and any later per-area window need no further shuffle.
    wide = pivot_first(cells.repartition("area_code"), ["area_code", "year"], "category", "value",
                       values=list(SECTORS))
    wide = wide.withColumnsRenamed(STRESS_COLUMNS)
    total = component_total([F.col(c) for c in STRESS_MEASURES])
    return wide.select("area_code", "year", *STRESS_COLUMNS.values(), total.alias("total_water_stress"))


def ingest_stress(spark: SparkSession, root: str) -> DataFrame:
    """Processed stress table: sector values and total per (area_code, year)."""
    return stress_wide(family_cells(spark, root, "stress"))


def withdrawal_wide(cells: DataFrame) -> DataFrame:
    """The four withdrawal volumes per (area_code, year), null where an indicator is absent."""
    wide = pivot_first(cells.repartition("area_code"), ["area_code", "year"], "category", "value",
                       values=list(WITHDRAWAL_INDICATORS))
    return wide.withColumnsRenamed(WITHDRAWAL_COLUMNS)


def with_withdrawal_shares(wide: DataFrame) -> DataFrame:
    """Sector volumes as percentages of the reported total (they need not add up to 100)."""
    return wide.withColumns({
        share: share_of_total(vol, "total_water_withdrawal") for share, vol in WITHDRAWAL_SHARES.items()
    })


def ingest_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Processed withdrawal table: four volumes and three shares per (area_code, year)."""
    return with_withdrawal_shares(withdrawal_wide(family_cells(spark, root, "withdrawal")))
