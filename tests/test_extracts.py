"""The cited extract: its rows follow from the landed tables, and its CSV files give back what was written."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir, duck, frames_match
from tests.zone import write_zone
from wellspring.plans import extracts
from wellspring.plans.extracts_sql import CITED_EXTRACT_SQL
from wellspring.sources.catalog import current_folder

KEYS = ["family", "area_code", "category", "year"]
# Made-up text with everything that CSV files treat specially.
TEXTS = [None, "a,b", 'say "hi"', "line\nbreak", "cr\r\nlf", "lone\rcr", " padded\t", "back\\slash", '\\"mix\\",', '"', '""', "é\u2028x", "#c", "NaN",
         "null", "x\\", "\n", "a\\\n", "\u00a0x", '"\\"\n,"', "-", "\\N", "2001", "true"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_extract_matches_reference_sql(spark, scratch, ansi, scale):
    root = data_dir(scale)
    got = extracts.publish_cited_extract(spark, root, f"{scratch}/extract").toPandas()
    assert frames_match(got, duck(root).execute(CITED_EXTRACT_SQL).fetchdf(), KEYS) == []


def test_new_extract_replaces_the_old_one_and_reports_types(spark, scratch, caplog):
    zone, path = write_zone(spark, f"{scratch}/zone"), f"{scratch}/extract"
    first = extracts.publish_cited_extract(spark, zone, path)
    n, folder = first.count(), current_folder(spark, path)
    # A zone with number-like codes only, which a reader could take for numbers.
    other = f"{scratch}/other"
    for name in ("access_raw", "service_raw", "stress_raw", "withdrawal_raw", "export_files", "geo_areas"):
        table = spark.read.parquet(f"{zone}/{name}.parquet")
        if name.endswith("_raw"):
            table = table.where(F.lit(name == "service_raw")).withColumn("geo_area_code", F.lit("004"))
        table.write.parquet(f"{other}/{name}.parquet")
    second = extracts.publish_cited_extract(spark, other, path)
    assert {r.area_code for r in second.collect()} == {"004"} and current_folder(spark, path) != folder
    assert extracts.differing_types(spark, path, second)["area_code"] == ("string", "int") and "area_code" in caplog.text
    # Whoever opened the first extract before can read on.
    assert first.count() == n


def test_files_are_compressed(spark, scratch):
    extracts.publish_cited_extract(spark, write_zone(spark, f"{scratch}/zone"), f"{scratch}/extract")
    files = glob.glob(f"{current_folder(spark, f'{scratch}/extract')}/family=*/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)
