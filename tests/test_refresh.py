"""Refreshing changed areas gives the tables of a full refresh and writes nothing else."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from wellspring.plans import layers, refresh
from wellspring.sources.catalog import current_folder
from wellspring.sources.commits import latest
from wellspring.sources.landing import export_files


def _rows(df):
    return sorted(map(repr, df.drop("loaded_at").collect()))


def test_tables_equal_a_full_refresh(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")
    step = layers.Layers(f"{scratch}/p", f"{scratch}/q", "step_p", "step_q")
    full = layers.Layers(f"{scratch}/fp", f"{scratch}/fq", "full_p", "full_q")
    files = export_files(spark, root)
    early, late = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)
    built = refresh.refresh_changed_areas(spark, root, step, files.filter(F.col("landed_at") < F.lit(early)), early)
    assert {r.rows_before for r in built.collect()} == {0}
    base = current_folder(spark, step.presentation("withdrawl_analysis")[1])

    # A stop after the first table was replaced: the next run does the rest.
    def stop(df, name, *rest):
        replace(df, name, *rest)
        raise KeyboardInterrupt

    replace = refresh.replace_rows
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(refresh, "replace_rows", stop)
        refresh.refresh_changed_areas(spark, root, step, loaded_at=late)
    changed = refresh.refresh_changed_areas(spark, root, step, loaded_at=late).collect()
    assert changed and all(r.changed_cells > 0 and r.rows_after >= r.rows_before for r in changed)

    jobs = (layers.publish_access_analysis, layers.publish_service_analysis, layers.publish_stress_analysis, layers.publish_withdrawal_analysis)
    for job, table in zip(jobs, layers.PRESENTATION_TABLES):
        assert _rows(spark.table(f"step_q.{table}")) == _rows(job(spark, root, full).select(spark.table(f"step_q.{table}").columns))
    # Areas without a change keep their rows as they were written first.
    moved = {r.area_code for r in changed if r.table_name == "withdrawl_analysis"}
    stamps = {(r.area_code in moved, r.loaded_at) for r in spark.table("step_q.withdrawl_analysis").select("area_code", "loaded_at").distinct().collect()}
    assert stamps == {(True, late), (False, early)}
    assert current_folder(spark, step.presentation("withdrawl_analysis")[1]) == base

    number = latest(spark, step.presentation("water_access_analysis")[1])[0]
    assert refresh.refresh_changed_areas(spark, root, step).count() == 0
    assert latest(spark, step.presentation("water_access_analysis")[1])[0] == number
