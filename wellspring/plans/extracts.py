"""Extracts for outside users: the series as CSV files, each value with its citation as the data terms ask."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.measures import utc_day
from wellspring.operators.joins import join_small
from wellspring.plans.ingest import winning_cells
from wellspring.plans.layers import Layers
from wellspring.plans.staging import CELL_KEYS, competing_records
from wellspring.sources.catalog import current_folder, write_path
from wellspring.sources.files import ROUND_TRIP, read_csv
from wellspring.sources.landing import geo_areas

log = logging.getLogger(__name__)

SOURCE_NOTE = "Based on data downloaded from the indicator portal on "
CHANGE_NOTE = " The data have been modified."
ROWS_PER_FILE = 1_000_000


def cited_series(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the series with its area's name, the footnote of its record and how to cite it.

    A value counts as modified if it is not the number that its record states. The footnote travels with the
    winning record, so the series is shuffled once.
    """
    records = competing_records(spark, root, extra=("footnote",))
    cells = winning_cells(records, payload=("value", "parsed_value", "footnote", "landed_at"))
    areas = geo_areas(spark, root).select("area_code", "area_name")
    stated = F.col("parsed_value")
    modified = F.coalesce((F.col("value") != stated) & ~F.isnan("value") & ~F.isnan(stated), F.lit(False))
    day = utc_day("landed_at")
    citation = F.concat(F.lit(SOURCE_NOTE), day.cast("string"), F.lit("."), F.when(modified, CHANGE_NOTE).otherwise(""))
    return join_small(cells, areas, "area_code", "left").select(
        *CELL_KEYS, "area_name", "value", F.nullif("footnote", F.lit("")).alias("footnote"), day.alias("downloaded_on"),
        modified.alias("modified"), citation.alias("citation"))


def differing_types(spark: SparkSession, path: str, published: DataFrame) -> dict[str, tuple[str, str]]:
    """Columns of a CSV extract that a reader who lets types be inferred gets differently: published and inferred type."""
    inferred = dict(read_csv(spark, current_folder(spark, path), infer=True).dtypes)
    return {name: (kind, inferred[name]) for name, kind in published.dtypes if inferred.get(name, kind) != kind}


def publish_cited_extract(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replace the extract at ``path`` by the current series; returns the rows as read back from the files.

    The files lie in a folder for each family, are compressed with gzip, have a header and hold a million rows at the most. Text comes back as it
    was, and null and NaN stay apart. Columns whose types a reader would infer otherwise are logged.
    """
    path = path or f"{Layers.from_session(spark).presentation_dir}/cited_extract"
    extract = write_path(cited_series(spark, root), path, "csv", ["family"], ROUND_TRIP | {"maxRecordsPerFile": ROWS_PER_FILE, "compression": "gzip"})
    for name, (kind, inferred) in differing_types(spark, path, extract).items():
        log.warning("%s is published as %s, but its text looks like %s", name, kind, inferred)
    return extract
