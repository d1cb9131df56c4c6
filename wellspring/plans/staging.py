"""Typed staging of landed records and the competing records of every indicator cell.

Each family has its own rule for which records may compete for a cell and what
the cell's category is:

* access: records with an area code, a year and a plain numeric value; the
  category is the area type named by the file (rural, urban, national); the
  value is rounded to two decimals on its decimal text.
* service: records with an area code and a year; the value may be missing
  (NaN too) and the record still competes; one category, ``overall``.
* stress: like service; the category is the sector classified from the portal level.
* withdrawal: records with an area code, a year, a value (NaN counts) and one of
  the four withdrawal indicators, matched ignoring case and padding.

Competing records carry their file's export time; the newest record wins a cell
(see :mod:`wellspring.operators.cells`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.labels import canonical_indicator, classify, file_label
from wellspring.functions.parse import parse_number, parse_value, parse_year, round_measure
from wellspring.operators.joins import join_small
from wellspring.sources.landing import FAMILIES, all_raw_records, export_files, is_trailer, raw_records

CELL_KEYS: tuple[str, ...] = ("family", "area_code", "category", "year")
COMPETING_COLUMNS: tuple[str, ...] = (
    "family", "area_code", "category", "year", "value", "parsed_value", "record_id", "file_name", "line_no",
)
SERVICE_CATEGORY = "overall"


def typed_staging(spark: SparkSession, root: str, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Every distinct landed data record with typed year and value and parse flags.

    Trailers are left out; copies of a record collapse to one row. ``value_num`` keeps NaN.
    """
    raw = all_raw_records(spark, root, families).filter(~is_trailer())
    typed = raw.select(
        "family", "record_id",
        F.col("geo_area_code").alias("area_code"),
        parse_year("year").alias("year_int"),
        parse_value("value", keep_nan=True).alias("value_num"),
    ).distinct()  # copies of a record are equal in every column
    return typed.withColumns({
        "year_ok": F.col("year_int").isNotNull(),
        "value_ok": F.col("value_num").isNotNull(),
    })


def dedupe_landed_records(spark: SparkSession, root: str, families: Sequence[str] = FAMILIES) -> DataFrame:
    """One row per (family, record_id) with all raw columns; copies of a landed record are identical."""
    return all_raw_records(spark, root, families).dropDuplicates(["family", "record_id"])


def _family_rule(raw: DataFrame, family: str, extra: Sequence[str] = ()) -> DataFrame:
    """Records of one family that may compete for a cell, in the common competing layout."""
    code = F.col("geo_area_code")
    year = parse_year("year")
    if family == "access":
        # The area type is a property of the file; it is taken from the file register after the join.
        category = F.lit(None).cast("string")
        parsed = parse_number("value")
        value = round_measure("value")
        keep = code.isNotNull() & year.isNotNull() & parsed.isNotNull()
    elif family == "service":
        category = F.lit(SERVICE_CATEGORY)
        parsed = parse_value("value")
        value = parsed
        keep = code.isNotNull() & year.isNotNull()
    elif family == "stress":
        category = classify("portal_level")
        parsed = parse_value("value")
        value = parsed
        keep = code.isNotNull() & year.isNotNull()
    elif family == "withdrawal":
        category = canonical_indicator("indicator_name")
        parsed = parse_value("value", keep_nan=True)
        value = parsed
        keep = code.isNotNull() & year.isNotNull() & parsed.isNotNull() & category.isNotNull()
    else:
        raise ValueError(f"unknown family {family!r}")
    return raw.filter(keep).select(
        F.lit(family).alias("family"), code.alias("area_code"), category.alias("category"),
        year.alias("year"), value.alias("value"), parsed.alias("parsed_value"),
        "record_id", "file_name", "line_no", *extra,
    )


def file_times(spark: SparkSession, root: str, as_of=None, files: DataFrame | None = None) -> DataFrame:
    """``file_name`` with its export id, export time, landing time and area-type label; optionally only
    exports up to ``as_of``."""
    reg = files if files is not None else export_files(spark, root)
    reg = reg.select("file_name", "export_id", "exported_at", "landed_at", file_label("file_name").alias("file_label"))
    if as_of is not None:
        reg = reg.filter(F.col("exported_at") <= F.lit(as_of).cast("timestamp"))
    return reg


def competing_records(spark: SparkSession, root: str, families: Sequence[str] = FAMILIES,
                      as_of=None, files: DataFrame | None = None, raw: DataFrame | None = None,
                      files_bounded: bool = False, extra: Sequence[str] = (),
                      file_names: Sequence[str] | None = None) -> DataFrame:
    """Records that compete for cells, with their file's export and landing times.

    ``files`` restricts the job to some landed files (for example one export); ``raw``
    supplies landed records directly (for example a streaming micro-batch) with a
    ``family`` column. ``files_bounded`` says the caller knows ``files`` is small (the
    files of a few exports), so it is broadcast without counting it first. ``extra`` names
    landed text columns to carry along. ``file_names`` (a short list) is pushed into the raw
    scans as an ``IN`` filter, so row groups of other files are skipped.
    """
    parts = []
    for fam in families:
        src = raw.filter(F.col("family") == fam) if raw is not None else raw_records(spark, root, fam)
        if file_names is not None:
            src = src.filter(F.col("file_name").isin(list(file_names)))
        parts.append(_family_rule(src, fam, extra))
    comp = parts[0]
    for p in parts[1:]:
        comp = comp.unionByName(p)
    times = file_times(spark, root, as_of=as_of, files=files)
    if files_bounded:
        timed = comp.join(F.broadcast(times), "file_name")
    else:
        timed = join_small(comp, times, "file_name")
    is_access = F.col("family") == "access"
    timed = timed.filter(~is_access | (F.col("file_label") != ""))
    timed = timed.withColumn("category", F.when(is_access, F.col("file_label")).otherwise(F.col("category")))
    return timed.drop("file_label")
