"""Refresh of the published analyses after new exports, for the areas whose values changed and no others.

A change travels from file to cell to area: the new files name the areas they touch, the cells of those areas are
judged before and after the new files, and an area is analysed again if one of its cells is new or has another value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.measures import year_to_date
from wellspring.operators.cells import WINNER_ORDER
from wellspring.operators.joins import join_small
from wellspring.plans.analysis import access_analysis_from, service_analysis_from, stress_analysis_from, withdrawal_analysis_from
from wellspring.plans.ingest import stress_wide, with_withdrawal_shares, withdrawal_wide
from wellspring.plans.layers import Layers
from wellspring.plans.staging import CELL_KEYS, competing_records
from wellspring.session import reliable_checkpoint
from wellspring.sources.catalog import read_path, replace_rows, write_path, write_table
from wellspring.sources.commits import latest
from wellspring.sources.landing import export_files

RESULT_SCHEMA = "table_name string, area_code string, changed_cells bigint, rows_before bigint, rows_after bigint"


def analyses(loaded_at: dt.datetime) -> dict[str, tuple[str, Callable[[DataFrame], DataFrame], tuple[str, ...]]]:
    """By family: its published table, the analysis of its cells, and the columns that partition the table."""
    def access(cells: DataFrame) -> DataFrame:
        return access_analysis_from(cells.select("area_code", F.col("category").alias("area_type"), year_to_date("year").alias("year"),
                                                 F.col("value").alias("access_percentage")))

    return {
        "access": ("water_access_analysis", access, ()),
        "service": ("water_service_analysis", service_analysis_from, ()),
        "stress": ("water_stress_analysis", lambda cells: stress_analysis_from(stress_wide(cells), clustered=True), ()),
        "withdrawal": ("withdrawl_analysis", lambda cells: withdrawal_analysis_from(with_withdrawal_shares(withdrawal_wide(cells)), loaded_at), ("year",)),
    }


def refresh_changed_areas(spark: SparkSession, root: str, layers: Layers | None = None, files: DataFrame | None = None,
                          loaded_at: dt.datetime | None = None) -> DataFrame:
    """Bring the four published analyses up to date with ``files``, by default all that have landed.

    Returns a row for each table and area that changed: ``changed_cells``, and the area's rows before and after. The
    first run builds the tables. Which files the tables hold is noted last, so a run after a stop does the whole step
    again, and a run without new files does nothing. Areas whose values stay the same keep their rows and load time.
    """
    lay = layers or Layers.from_session(spark)
    lay.ensure(spark)
    noted = f"{lay.presentation_dir.rstrip('/')}/applied_files"
    files = export_files(spark, root) if files is None else files
    first = latest(spark, noted)[1] is None
    applied = files.select("file_name").filter(F.lit(False)) if first else read_path(spark, noted)
    fresh = reliable_checkpoint(files.join(applied, "file_name", "left_anti"))
    if fresh.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)

    records = competing_records(spark, root, files=files.join(applied, "file_name", "left_semi").unionByName(fresh))
    if not first:
        touched = reliable_checkpoint(competing_records(spark, root, files=fresh).select("family", "area_code").distinct())
        records = join_small(records, touched, ["family", "area_code"])
    records = join_small(records, fresh.select("file_name", F.lit(True).alias("fresh")), "file_name", "left")
    candidate = F.struct(*WINNER_ORDER, "value")
    cells = reliable_checkpoint(records.groupBy(*CELL_KEYS).agg(
        F.max(candidate).alias("now"), F.max(F.when(F.col("fresh").isNull(), candidate)).alias("before")))
    differs = F.col("before").isNull() | ~F.col("now.value").eqNullSafe(F.col("before.value"))
    changes = reliable_checkpoint(cells.groupBy("family", "area_code").agg(F.count_if(differs).alias("changed_cells")).filter("changed_cells > 0"))
    current = join_small(cells.select(*CELL_KEYS, "now.value"), changes.select("family", "area_code"), ["family", "area_code"])

    results, writes = [], []
    for family, (table, analyse, partition_by) in analyses(loaded_at or dt.datetime.now(dt.timezone.utc)).items():
        areas = changes.filter(F.col("family") == family).select("area_code", "changed_cells")
        name, path = lay.presentation(table)
        rows = reliable_checkpoint(analyse(current.filter(F.col("family") == family)))
        after = rows.groupBy("area_code").agg(F.count("*").alias("rows_after"))
        before = after.select("area_code", F.lit(0).cast("long").alias("rows_before"))
        if not first:
            before = join_small(spark.table(name).select("area_code"), areas.select("area_code"), "area_code").groupBy("area_code").agg(F.count("*").alias("rows_before"))
        result = areas.join(before, "area_code", "left").join(after, "area_code", "left").na.fill(0, ["rows_before", "rows_after"])
        results.append(result.select(F.lit(table).alias("table_name"), "area_code", "changed_cells", "rows_before", "rows_after"))
        writes.append((rows, name, path, areas.select("area_code"), partition_by))
    report = reliable_checkpoint(reduce(DataFrame.unionByName, results))
    for rows, name, path, areas, partition_by in writes:
        if first:
            write_table(rows, name, path, partition_by, lay.format)
        elif not areas.isEmpty():
            replace_rows(rows, name, path, areas, partition_by, lay.format)
    write_path(applied.unionByName(fresh.select("file_name")), noted)
    return report
