"""The processed and presentation layers: landing jobs, published analyses and the full refresh.

Layout (names kept from the original warehouse so existing readers keep working):

processed layer
    improved_transformed, improved_pivoted, overall_table, stress_processed_table,
    stress_pivoted, withdrawl_perc (by year), withdrawl_pivoted (by year)
presentation layer
    water_access_analysis, water_service_analysis, water_stress_analysis,
    withdrawl_analysis (by year)

Every table lives below ``<layer folder>/<table name>`` and every write adds a version
that replaces the one before (see :mod:`wellspring.sources.catalog`), so runs may overlap
and a run that stops leaves the tables as they were. Downstream steps read the versions
that their own run wrote, which cuts lineage and lets each step recover from the last one.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.measures import year_to_date
from wellspring.operators.clean import non_null_counts
from wellspring.plans.analysis import (
    access_analysis_from, service_analysis_from, stress_analysis_from, withdrawal_analysis_from,
)
from wellspring.plans.findings import stress_sector_counts
from wellspring.plans.ingest import (
    access_wide, family_cells, stress_wide, winning_cells, with_withdrawal_shares, withdrawal_wide,
)
from wellspring.plans.staging import competing_records
from wellspring.session import PRESENTATION_DB, PROCESSED_DB, layer_locations
from wellspring.sources.catalog import ensure_layer, write_table
from wellspring.sources.landing import RECORD_TEXT_COLUMNS

log = logging.getLogger(__name__)

PROCESSED_TABLES = ("improved_transformed", "improved_pivoted", "overall_table", "stress_processed_table",
                    "stress_pivoted", "withdrawl_perc", "withdrawl_pivoted")
PRESENTATION_TABLES = ("water_access_analysis", "water_service_analysis", "water_stress_analysis",
                       "withdrawl_analysis")
# What a record carries through the shuffle to its cell. The processed tables don't say which file a value came from.
CELL_PAYLOAD = ("value",)
# Columns of the landed service records that never reach the processed service table.
SERVICE_LABEL_COLUMNS = ("sdg_indicator", "portal_level")


@dataclass(frozen=True)
class Layers:
    """Where the two layers live and how their tables are stored."""

    processed_dir: str
    presentation_dir: str
    processed_db: str = PROCESSED_DB
    presentation_db: str = PRESENTATION_DB
    format: str = "parquet"

    @classmethod
    def from_session(cls, spark: SparkSession) -> Layers:
        processed, presentation = layer_locations(spark)
        return cls(processed, presentation)

    def ensure(self, spark: SparkSession) -> None:
        ensure_layer(spark, self.processed_db, self.processed_dir)
        ensure_layer(spark, self.presentation_db, self.presentation_dir)

    def processed(self, table: str) -> tuple[str, str]:
        return f"{self.processed_db}.{table}", f"{self.processed_dir.rstrip('/')}/{table}"

    def presentation(self, table: str) -> tuple[str, str]:
        return f"{self.presentation_db}.{table}", f"{self.presentation_dir.rstrip('/')}/{table}"


def _layers(spark: SparkSession, layers: Layers | None) -> Layers:
    lay = layers or Layers.from_session(spark)
    lay.ensure(spark)
    return lay


def _write(spark: SparkSession, df: DataFrame, target: tuple[str, str], layers: Layers,
           partition_by=()) -> DataFrame:
    name, path = target
    return write_table(df, name, path, partition_by=partition_by, format=layers.format)


# Processed layer -----------------------------------------------------------------------------


def _land_access(spark: SparkSession, root: str, layers: Layers | None) -> tuple[DataFrame, DataFrame]:
    lay = _layers(spark, layers)
    cells = family_cells(spark, root, "access", CELL_PAYLOAD)
    long = cells.select("area_code", F.col("category").alias("area_type"),
                        year_to_date("year").alias("year"),
                        F.col("value").alias("access_percentage"))
    written = _write(spark, long, lay.processed("improved_transformed"), lay)
    return written, _write(spark, access_wide(written), lay.processed("improved_pivoted"), lay)


def land_access(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write the processed long and wide access tables; returns the long table as written."""
    return _land_access(spark, root, layers)[0]


def land_access_wide(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write both access tables; returns the wide rural/urban table as written."""
    return _land_access(spark, root, layers)[1]


def land_service(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write the processed service table; returns area_code, year and value as written.

    The written table also keeps the winning record's other landed columns, except
    the two label columns and any column that no data record fills.
    """
    lay = _layers(spark, layers)
    keep = [c for c in RECORD_TEXT_COLUMNS if c not in ("geo_area_code", "year", "value")]
    data = competing_records(spark, root, ["service"], extra=keep)
    counts = non_null_counts(data, keep).first()
    empty = [c for c in keep if counts is None or counts[c] == 0]
    # The winner carries its other landed columns, so no join back to the records is needed.
    carried = [c for c in keep if c not in SERVICE_LABEL_COLUMNS and c not in empty]
    comp = competing_records(spark, root, ["service"], extra=carried)
    cells = winning_cells(comp, payload=(*CELL_PAYLOAD, *carried))
    table = cells.select("area_code", "year", "value", *carried)
    written = _write(spark, table, lay.processed("overall_table"), lay)
    return written.select("area_code", "year", "value")


def land_stress(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write the processed stress table (with total) and the wide sector table (without); report sector counts."""
    lay = _layers(spark, layers)
    counts = {r["sector"]: r["record_count"] for r in stress_sector_counts(spark, root).collect()}
    log.info("stress records per sector: %s", counts)
    written = _write(spark, stress_wide(family_cells(spark, root, "stress", CELL_PAYLOAD)),
                     lay.processed("stress_processed_table"), lay)
    _write(spark, written.drop("total_water_stress"), lay.processed("stress_pivoted"), lay)
    return written


def land_withdrawal(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write the withdrawal shares and volumes tables, both partitioned by year; returns the shares table."""
    lay = _layers(spark, layers)
    wide = withdrawal_wide(family_cells(spark, root, "withdrawal", CELL_PAYLOAD))
    shares = with_withdrawal_shares(wide)
    written = _write(spark, shares, lay.processed("withdrawl_perc"), lay, partition_by=("year",))
    vols = written.select(*[c for c in written.columns if not c.endswith("_percentage")])
    _write(spark, vols, lay.processed("withdrawl_pivoted"), lay, partition_by=("year",))
    return _ordered(written, WITHDRAWAL_TABLE_COLUMNS)


WITHDRAWAL_TABLE_COLUMNS = (
    "area_code", "year", "total_water_withdrawal", "agricultural_water_withdrawal", "industrial_water_withdrawal",
    "municipal_water_withdrawal", "agricultural_percentage", "industrial_percentage", "municipal_percentage",
)


def _ordered(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols)


# Presentation layer --------------------------------------------------------------------------


def publish_access_analysis(spark: SparkSession, root: str, layers: Layers | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Publish the access analysis at its path and in the catalog; returns the published table."""
    lay = _layers(spark, layers)
    long = source if source is not None else land_access(spark, root, lay)
    return _write(spark, access_analysis_from(long), lay.presentation("water_access_analysis"), lay)


def publish_service_analysis(spark: SparkSession, root: str, layers: Layers | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    lay = _layers(spark, layers)
    svc = source if source is not None else land_service(spark, root, lay)
    return _write(spark, service_analysis_from(svc.select("area_code", "year", "value")),
                  lay.presentation("water_service_analysis"), lay)


def publish_stress_analysis(spark: SparkSession, root: str, layers: Layers | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    lay = _layers(spark, layers)
    stress = source if source is not None else land_stress(spark, root, lay)
    return _write(spark, stress_analysis_from(stress), lay.presentation("water_stress_analysis"), lay)


def publish_withdrawal_analysis(spark: SparkSession, root: str, layers: Layers | None = None,
                                source: DataFrame | None = None,
                                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stamp one load time on every row and replace the year-partitioned withdrawal analysis."""
    lay = _layers(spark, layers)
    shares = source if source is not None else land_withdrawal(spark, root, lay)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    out = withdrawal_analysis_from(shares.select(*WITHDRAWAL_TABLE_COLUMNS), stamp)
    written = _write(spark, out, lay.presentation("withdrawl_analysis"), lay, partition_by=("year",))
    return written.select(*out.columns)


def period_report(spark: SparkSession, table: str, cols, period: str, start: int, end: int,
                  order=("area_code", "year")) -> DataFrame:
    """Rows of a published table with ``start <= period <= end``, ordered; prunes partitions of ``period``."""
    select = ", ".join(f"`{c}`" for c in cols)
    order_by = ", ".join(f"`{c}`" for c in order)
    return spark.sql(
        f"SELECT {select} FROM IDENTIFIER(:table) WHERE `{period}` BETWEEN :start AND :end ORDER BY {order_by}",
        args={"table": table, "start": start, "end": end})


WITHDRAWAL_REPORT_COLUMNS = ("area_code", "year", "agricultural_water_withdrawal", "industrial_water_withdrawal",
                             "municipal_percentage")


def withdrawal_period_report(spark: SparkSession, root: str, layers: Layers | None = None,
                             start: int = 2000, end: int = 2022) -> DataFrame:
    """The published withdrawal report: two sector volumes and the municipal share for ``start``–``end``.

    Publishes the withdrawal analysis of the landing zone at ``root`` first, then reads only the
    year partitions in range from the published table.
    """
    lay = _layers(spark, layers)
    name = lay.presentation("withdrawl_analysis")[0]
    publish_withdrawal_analysis(spark, root, lay)
    return period_report(spark, name, WITHDRAWAL_REPORT_COLUMNS, "year", start, end)


# Full refresh --------------------------------------------------------------------------------


def refresh_layers(spark: SparkSession, raw_root: str, processed_dir: str | None = None,
                   presentation_dir: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Create both layers, run the four ingestions, then the four analyses; one row per table written.

    Analyses start only after every ingestion has written its tables, and read them back
    from the processed layer.
    """
    if processed_dir is None or presentation_dir is None:
        default = Layers.from_session(spark)
        processed_dir = processed_dir or default.processed_dir
        presentation_dir = presentation_dir or default.presentation_dir
    lay = Layers(processed_dir, presentation_dir)
    lay.ensure(spark)
    access = land_access(spark, raw_root, lay)
    service = land_service(spark, raw_root, lay)
    stress = land_stress(spark, raw_root, lay)
    withdrawal = land_withdrawal(spark, raw_root, lay)
    publish_access_analysis(spark, raw_root, lay, source=access)
    publish_service_analysis(spark, raw_root, lay, source=service)
    publish_stress_analysis(spark, raw_root, lay, source=stress)
    publish_withdrawal_analysis(spark, raw_root, lay, source=withdrawal, loaded_at=loaded_at)
    rows = []
    for layer, tables, target in (("processed", PROCESSED_TABLES, lay.processed),
                                  ("presentation", PRESENTATION_TABLES, lay.presentation)):
        for t in tables:
            rows.append((layer, t, spark.table(target(t)[0]).count()))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


# Landing-zone tables ---------------------------------------------------------------------------


def land_deduped_records(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write the landed records with copies removed, one folder per family; returns the written rows."""
    from wellspring.plans.staging import dedupe_landed_records

    lay = _layers(spark, layers)
    return _write(spark, dedupe_landed_records(spark, root), lay.processed("landed_records"), lay,
                  partition_by=("family",)).select(*DEDUPED_COLUMNS)


def land_series_history(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write every value each cell has had with its period, one folder per family; returns the written rows."""
    from wellspring.plans.ingest import series_history

    lay = _layers(spark, layers)
    history = series_history(spark, root)
    return _write(spark, history, lay.processed("series_history"), lay, partition_by=("family",)).select(*history.columns)


DEDUPED_COLUMNS = ("family", "record_id", "file_name", "line_no") + RECORD_TEXT_COLUMNS


def land_quarantine(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Write the rejected records with their reasons; ingestion only ever sees records that pass."""
    from wellspring.plans.audit import quarantine_bad_records

    lay = _layers(spark, layers)
    return _write(spark, quarantine_bad_records(spark, root), lay.processed("quarantined_records"), lay)
