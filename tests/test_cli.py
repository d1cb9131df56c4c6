"""The command line runs a job against a landing zone and writes its result."""

from tests.zone import write_zone
from wellspring.__main__ import main


def test_run_job_writes_result(spark, scratch):
    zone = write_zone(spark, f"{scratch}/zone")
    assert main(["run", "plans.findings.point_change", zone, "--out", f"{scratch}/out"]) == 0
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert {(r.area_code, r.area_type) for r in rows} == {("AA", "rural"), ("AA", "urban"), ("AA", "national")}


def test_refresh(spark, scratch, capsys):
    zone = write_zone(spark, f"{scratch}/zone")
    assert main(["refresh", zone, f"{scratch}/p", f"{scratch}/q"]) == 0
    assert "withdrawl_analysis" in capsys.readouterr().out
