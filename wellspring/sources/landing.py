"""The landing zone: raw record tables per indicator family, the file register and the area register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.session import table_path

FAMILIES: tuple[str, ...] = ("access", "service", "stress", "withdrawal")

# Text columns of a landed record, in export layout order.
RECORD_TEXT_COLUMNS: tuple[str, ...] = (
    "sdg_indicator", "indicator_name", "geo_area_code", "geo_area_name", "year", "value",
    "units", "portal_level", "footnote",
)
RECORD_COLUMNS: tuple[str, ...] = ("record_id", "file_name", "line_no") + RECORD_TEXT_COLUMNS

RECORD_SCHEMA = (
    "record_id bigint, file_name string, line_no bigint, sdg_indicator string, indicator_name string, "
    "geo_area_code string, geo_area_name string, year string, value string, units string, "
    "portal_level string, footnote string"
)


def raw_records(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Landed records of one family (``<family>_raw``), as text, copies included."""
    if family not in FAMILIES:
        raise ValueError(f"unknown family {family!r}; expected one of {FAMILIES}")
    return spark.read.parquet(table_path(root, f"{family}_raw"))


def all_raw_records(spark: SparkSession, root: str, families=FAMILIES) -> DataFrame:
    """Records of several families stacked by name, with a ``family`` column naming each source table."""
    out = None
    for fam in families:
        df = raw_records(spark, root, fam).select(F.lit(fam).alias("family"), *RECORD_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """The register of landed files: export, family, export and landing times, header, size."""
    return spark.read.parquet(table_path(root, "export_files"))


def geo_areas(spark: SparkSession, root: str) -> DataFrame:
    """The area register: code, canonical name, kind, parent region and population."""
    return spark.read.parquet(table_path(root, "geo_areas"))


def indicator_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "indicator_catalog"))


def is_trailer() -> Column:
    """A trailer record carries no area code, area name, year or value (export footer text, blank lines)."""
    return (F.col("geo_area_code").isNull() & F.col("geo_area_name").isNull()
            & F.col("year").isNull() & F.col("value").isNull())
