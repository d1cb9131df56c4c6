"""Audits of the landing zone: copies, file contents, headers, area spellings, column fill,
record positions, rejected records, revisions and arrival-order conflicts.

All counts treat copies of a landed record (same record id) as one record unless
they say otherwise, and every grouping first collapses records map-side so a hot
area, file or export does not pile up in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.labels import canonical_indicator
from wellspring.functions.parse import clean_text, parse_number
from wellspring.operators.joins import join_small
from wellspring.operators.positions import drop_row_range, with_position
from wellspring.operators.ranking import top_k_per_group
from wellspring.plans.staging import CELL_KEYS, competing_records
from wellspring.session import reliable_checkpoint
from wellspring.sources.landing import (
    FAMILIES, RECORD_TEXT_COLUMNS, all_raw_records, export_files, geo_areas, is_trailer, raw_records,
)

# Header fields of the export layout, in order.
EXPECTED_HEADER: tuple[str, ...] = (
    "SDG indicator", "Indicator name", "Geographical area code", "Geographical area name", "Year",
    "Value", "Units", "SDG 6 Data portal level", "Footnote",
)

# Positions removed from each file by the fixed trailer ranges of the original exports (inclusive, 1-based).
TRAILER_RANGES: dict[str, tuple[int, int]] = {"service": (24, 59), "withdrawal": (93, 128)}


def relanded_records(spark: SparkSession, root: str) -> DataFrame:
    """Records landed more than once, with the number of copies."""
    raw = all_raw_records(spark, root).select("family", "record_id", "file_name", "line_no")
    counted = raw.groupBy("family", "record_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("file_name").alias("file_name"),
        F.first("line_no").alias("line_no"))
    return counted.filter(F.col("copies") > 1).select("family", "record_id", "file_name", "line_no", "copies")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per registered file: rows, distinct records, data and trailer records, and whether the trailer is last."""
    raw = all_raw_records(spark, root).select("family", "file_name", "record_id", "line_no",
                                              is_trailer().alias("trailer"))
    per_record = raw.groupBy("family", "file_name", "record_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("trailer").alias("trailer"), F.first("line_no").alias("line_no"))
    data_line = F.when(~F.col("trailer"), F.col("line_no"))
    trailer_line = F.when(F.col("trailer"), F.col("line_no"))
    per_file = per_record.groupBy("family", "file_name").agg(
        F.sum("rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count(data_line).alias("data_records"),
        F.count(trailer_line).alias("trailer_records"),
        F.max(data_line).alias("last_data_line"),
        F.min(trailer_line).alias("_first_trailer"),
    )
    files = export_files(spark, root).select("file_id", "file_name", "family")
    out = files.join(per_file, ["family", "file_name"], "left")
    at_end = (F.col("_first_trailer").isNull() | F.col("last_data_line").isNull()
              | (F.col("_first_trailer") > F.col("last_data_line")))
    return out.select(
        "file_id", "file_name", "family",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("distinct_records", F.lit(0)).alias("distinct_records"),
        F.coalesce("data_records", F.lit(0)).alias("data_records"),
        F.coalesce("trailer_records", F.lit(0)).alias("trailer_records"),
        "last_data_line", at_end.alias("trailer_at_end"),
    )


def _expected_header() -> Column:
    return F.array(*[F.lit(h) for h in EXPECTED_HEADER])


def header_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Registered files whose header differs from the export layout, with misplaced fields and the level field."""
    files = export_files(spark, root).select("file_id", "file_name", "header")
    expected = _expected_header()
    n = F.greatest(F.size("header"), F.lit(len(EXPECTED_HEADER)))
    misplaced = F.size(F.filter(
        F.sequence(F.lit(1), n),
        lambda i: ~F.try_element_at(F.col("header"), i).eqNullSafe(F.try_element_at(expected, i))))
    level = F.try_element_at(F.filter("header", lambda x: x.contains("SDG") & F.lower(x).contains("level")),
                             F.lit(1))
    out = files.filter(~(F.col("header") == expected))
    return out.select("file_id", "file_name", misplaced.cast("int").alias("misplaced"), level.alias("level_field"))


def same_name(name: Column, canonical: Column) -> Column:
    """Names equal in Unicode composed form (NFC), trimmed of surrounding white space and case-folded.

    Spark has no function for Unicode forms, so this compares in Arrow batches; use it on distinct names.
    """
    @F.pandas_udf("boolean")
    def same(a: pd.Series, b: pd.Series) -> pd.Series:
        plain = lambda names: names.fillna("").str.normalize("NFC").str.strip().map(str.casefold)
        return plain(a) == plain(b)

    return same(name, canonical)


def area_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Each (area code, area name) spelling in the data: whether the code is registered and the name matches."""
    raw = all_raw_records(spark, root).filter(~is_trailer() & F.col("geo_area_code").isNotNull())
    recs = raw.select("family", "record_id", "geo_area_code", "geo_area_name").dropDuplicates(["family", "record_id"])
    pairs = recs.groupBy("geo_area_code", "geo_area_name").agg(F.count(F.lit(1)).alias("n_records"))
    areas = geo_areas(spark, root).select(F.col("area_code").alias("geo_area_code"),
                                          F.col("area_name").alias("_canonical"))
    joined = join_small(pairs, areas, "geo_area_code", "left")
    known = F.col("_canonical").isNotNull()
    same = known & F.col("geo_area_name").isNotNull() & same_name(F.col("geo_area_name"), F.col("_canonical"))
    return joined.select("geo_area_code", "geo_area_name", known.alias("known"),
                         F.coalesce(same, F.lit(False)).alias("name_matches"), "n_records")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and text column: how many data records fill it, out of how many.

    One pass over all four tables: texts become flags, copies collapse, then one grouped
    count per family gives every column's fill.
    """
    filled = [F.when(F.col(c).isNotNull(), 1).alias(c) for c in RECORD_TEXT_COLUMNS]
    recs = all_raw_records(spark, root).filter(~is_trailer()).select("family", "record_id", *filled).distinct()
    counts = recs.groupBy("family").agg(F.count(F.lit(1)).alias("total"),
                                        *[F.count(F.col(c)).alias(c) for c in RECORD_TEXT_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in RECORD_TEXT_COLUMNS)
    long = counts.select(F.concat("family", F.lit("_raw")).alias("table_name"), "total",
                         F.expr(f"stack({len(RECORD_TEXT_COLUMNS)}, {pairs}) AS (column_name, filled)"))
    return long.select("table_name", "column_name", "filled", "total", (F.col("filled") == 0).alias("empty"))


def file_order_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record of a family numbered in one global file order (export time, file, line)."""
    files = with_position(export_files(spark, root).select("file_name", "exported_at"), ["exported_at", "file_name"], name="file_number")
    # Records carry the number of their file through the sort, since names take most of its memory.
    recs = join_small(all_raw_records(spark, root), files.select("file_name", "file_number"), "file_name")
    recs = recs.select("family", "record_id", "file_number", "line_no").dropDuplicates(["family", "record_id"])
    pos = with_position(recs, ["file_number", "line_no", "record_id"], partition_by=["family"])
    return join_small(pos, files.select("file_number", "file_name"), "file_number").select(
        "family", "record_id", "position", "file_name", F.col("line_no").alias("file_position"))


def drop_file_row_range(spark: SparkSession, root: str,
                        ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Raw rows whose position in their file lies outside the family's removed range; copies stay."""
    parts = []
    for fam, (start, end) in (ranges or TRAILER_RANGES).items():
        raw = raw_records(spark, root, fam).select(F.lit(fam).alias("family"), "record_id", "file_name", "line_no")
        parts.append(drop_row_range(raw, start, end, "line_no"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose newest record by export time differs from the last-landed record, with different values."""
    comp = competing_records(spark, root)
    win = F.max(F.struct("exported_at", "line_no", "record_id", "value"))
    last = F.max(F.struct("landed_at", "exported_at", "line_no", "record_id", "value"))
    cells = comp.groupBy(*CELL_KEYS).agg(win.alias("w"), last.alias("l"))
    differ = (F.col("w.record_id") != F.col("l.record_id")) & ~F.col("w.value").eqNullSafe(F.col("l.value"))
    return cells.filter(differ).select(
        *CELL_KEYS, F.col("w.record_id").alias("winner_record_id"), F.col("w.value").alias("winner_value"),
        F.col("l.record_id").alias("last_landed_record_id"), F.col("l.value").alias("last_landed_value"))


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose competing records carry more than one distinct value, with the first and latest value."""
    comp = competing_records(spark, root)
    cand = comp.filter(F.col("parsed_value").isNotNull() & ~F.isnan("parsed_value"))
    cand = cand.select(*CELL_KEYS, "record_id", "exported_at", "line_no", "parsed_value") \
        .dropDuplicates(["family", "record_id"])
    order = F.struct("exported_at", "line_no", "record_id", "parsed_value")
    cells = cand.groupBy(*CELL_KEYS).agg(
        F.min(order).alias("f"), F.max(order).alias("l"), F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("parsed_value").alias("n_distinct_values"))
    return cells.filter(F.col("n_distinct_values") > 1).select(
        *CELL_KEYS, F.col("f.parsed_value").alias("first_value"), F.col("l.parsed_value").alias("latest_value"),
        "n_records", "n_distinct_values")


def rejection_reason(family: Column | None = None, fam: str | None = None) -> Column:
    """The first rule a data record fails, or null when it passes."""
    reason = (F.when(F.col("geo_area_code").isNull(), "missing_area_code")
              .when(parse_number("year").isNull(), "bad_year")
              .when(parse_number("value").isNull(), "bad_value"))
    if fam == "withdrawal":
        reason = reason.when(canonical_indicator("indicator_name").isNull(), "unknown_indicator")
    return reason


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Data records that cannot enter the processed tables, each with the first rule it fails."""
    parts = []
    for fam in FAMILIES:
        raw = raw_records(spark, root, fam).filter(~is_trailer())
        checked = raw.select(F.lit(fam).alias("family"), "record_id", "file_name", "line_no",
                             rejection_reason(fam=fam).alias("reason"))
        parts.append(checked.filter(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["family", "record_id"])


def busiest_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per family, the ``k`` area codes with the most landed data records and their share of the family."""
    raw = all_raw_records(spark, root).filter(F.col("geo_area_code").isNotNull() & ~is_trailer())
    recs = raw.select("family", "record_id", "geo_area_code").dropDuplicates(["family", "record_id"])
    # Written once to the checkpoint folder: both the ranking and the family totals read it.
    per_area = reliable_checkpoint(recs.groupBy("family", "geo_area_code").agg(F.count(F.lit(1)).alias("n_records")))
    totals = per_area.groupBy("family").agg(F.sum("n_records").alias("_total"))
    top = top_k_per_group(per_area, ["family"], [F.col("n_records").desc(), F.col("geo_area_code").asc()], k)
    # One row per family: a bounded broadcast.
    out = top.join(F.broadcast(totals), "family")
    return out.select("family", F.col("position").cast("int"), "geo_area_code", "n_records",
                      (F.col("n_records") / F.col("_total")).alias("share"))


def export_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export: time, files landed, first and last landing, data records and distinct areas."""
    files = export_files(spark, root)
    per_export = files.groupBy("export_id").agg(
        F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("files"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    raw = all_raw_records(spark, root).filter(~is_trailer()).select("family", "record_id", "file_name",
                                                                     "geo_area_code")
    recs = join_small(raw, files.select("file_name", "export_id"), "file_name") \
        .dropDuplicates(["export_id", "family", "record_id"])
    per_area = recs.groupBy("export_id", "geo_area_code").agg(F.count(F.lit(1)).alias("n"))
    per_export_recs = per_area.groupBy("export_id").agg(
        F.sum("n").alias("data_records"), F.count("geo_area_code").alias("areas"))
    out = per_export.join(per_export_recs, "export_id", "left")
    return out.select("export_id", "exported_at", "files", "first_landed", "last_landed",
                      F.coalesce("data_records", F.lit(0)).cast("bigint").alias("data_records"),
                      F.coalesce("areas", F.lit(0)).cast("bigint").alias("areas"))


def export_revision_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per export: how many of its competing records open a new cell, repeat the cell's previous value, or revise it.

    Each cell's records are ordered like the winners (export time, line, record id); a record is
    compared with the one before it in its cell, values null-safely with NaN equal to NaN. A
    cell holds at most one record per export file, so its window grows with the number of
    exports, not with the data.
    """
    comp = competing_records(spark, root).select(*CELL_KEYS, "record_id", "export_id", "exported_at", "line_no",
                                                 "value").dropDuplicates(["family", "record_id"])
    w = Window.partitionBy(*CELL_KEYS).orderBy("exported_at", "line_no", "record_id")
    prev = F.lag("value").over(w)
    first = F.row_number().over(w) == 1
    kind = F.when(first, "new").when(F.col("value").eqNullSafe(prev), "same").otherwise("revised")
    marked = comp.withColumn("kind", kind)
    out = marked.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("kind") == "new", 1)).alias("new_cells"),
        F.count(F.when(F.col("kind") == "same", 1)).alias("repeated"),
        F.count(F.when(F.col("kind") == "revised", 1)).alias("revised"))
    return out.withColumn("revised_share", F.col("revised") / F.col("records"))
