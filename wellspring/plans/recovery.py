"""Rescue of landed records that ingestion drops for want of an area code."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.joins import join_small
from wellspring.plans.staging import CELL_KEYS, competing_records
from wellspring.session import reliable_checkpoint
from wellspring.sources.landing import all_raw_records, geo_areas, is_trailer


def plain_name(name: Column | str) -> Column:
    """A name in Unicode composed form, trimmed and case-folded; use it on distinct names, since it runs in Arrow batches."""
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC").str.strip().str.casefold()

    return plain(name)


def recover_area_codes(spark: SparkSession, root: str) -> DataFrame:
    """The area of each record without a code, if its name and file leave one choice, and whether it fills a new cell.

    Candidates are registered areas of that name that another record of the same file carries, so an area that the
    export doesn't cover is never chosen. ``candidates`` counts them; a record with none or several gets no code.
    ``new_cell`` tells whether the record would pass ingestion with its code and bring a cell that the series lacks.
    Only the few records without a code, and what matches them, are shuffled.
    """
    raw = all_raw_records(spark, root)
    lost = reliable_checkpoint(raw.filter(F.col("geo_area_code").isNull() & ~is_trailer()).dropDuplicates(["family", "record_id"]))
    names = lost.select("geo_area_name").distinct().withColumn("plain", plain_name("geo_area_name"))
    areas = geo_areas(spark, root).select("area_code", plain_name("area_name").alias("plain"))
    named = join_small(areas, names, "plain").select("geo_area_name", "area_code")
    options = reliable_checkpoint(lost.select("family", "record_id", "file_name", "geo_area_name").join(named, "geo_area_name"))
    coded = raw.filter(F.col("geo_area_code").isNotNull()).select("file_name", F.col("geo_area_code").alias("area_code"))
    carried = join_small(coded, options.select("file_name", "area_code").distinct(), ["file_name", "area_code"]).distinct()
    matches = options.join(carried, ["file_name", "area_code"]).groupBy("family", "record_id").agg(
        F.count_distinct("area_code").alias("candidates"), F.min("area_code").alias("only"))
    found = reliable_checkpoint(lost.join(matches, ["family", "record_id"], "left").withColumns({
        "candidates": F.coalesce("candidates", F.lit(0)), "only": F.when(F.col("candidates") == 1, F.col("only"))}))

    rescued = found.filter(F.col("only").isNotNull()).withColumn("geo_area_code", F.col("only")).drop("candidates", "only")
    cells = reliable_checkpoint(competing_records(spark, root, raw=rescued).select("record_id", *CELL_KEYS))
    known = join_small(competing_records(spark, root).select(*CELL_KEYS), cells.select(*CELL_KEYS).distinct(), list(CELL_KEYS)).distinct()
    new = cells.join(known, list(CELL_KEYS), "left_anti").select("family", "record_id", F.lit(True).alias("new_cell"))
    return found.join(new, ["family", "record_id"], "left").select(
        "family", "record_id", "candidates", F.col("only").alias("area_code"), F.coalesce("new_cell", F.lit(False)).alias("new_cell"))
