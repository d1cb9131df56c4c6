"""Approximate answers meet their stated error bounds, checked against exact answers from DuckDB."""

import numpy as np
import pytest

from tests.oracle import data_dir, duck
from wellspring.plans import checks, ingest_sql
from wellspring.plans.clustering import access_trajectory_clusters_stability, best_overlap, cluster_access_trajectories, stable_clusters, trajectories


def _rank_ok(values, v, q, e):
    values = np.asarray(values)
    n = len(values)
    return v in values and (values < v).sum() / n <= q + e and (values <= v).sum() / n >= q - e


@pytest.fixture(scope="module")
def mid():
    root = data_dir("sf0.01")
    return root, duck(root)


def test_access_quartiles(spark, mid):
    root, con = mid
    exact = con.execute(ingest_sql.CELLS_CTE + """
        SELECT year, list(value) AS vals FROM cells WHERE family = 'access' AND category = 'national'
        GROUP BY year""").fetchdf().set_index("year")["vals"].to_dict()
    out = checks.access_year_quantiles(spark, root).collect()
    assert len(out) == len(exact)
    for r in out:
        vals = exact[r.year]
        assert r.n_areas == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q, 0.01)


def test_stress_median(spark, mid):
    root, con = mid
    exact = con.execute(ingest_sql.STRESS_TABLE_SQL).fetchdf().groupby("year")["total_water_stress"].apply(list)
    out = checks.stress_year_median(spark, root).collect()
    assert len(out) == len(exact)
    for r in out:
        assert r.n_areas == len(exact[r.year]) and _rank_ok(exact[r.year], r.median_total, 0.5, 0.001)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reporting_areas(spark, scale):
    root = data_dir(scale)
    exact = duck(root).execute(ingest_sql.CELLS_CTE + """
        SELECT family, year, count(DISTINCT area_code) AS n FROM cells
        WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY family, year""").fetchdf()
    exact = {(f, y): n for f, y, n in exact.itertuples(index=False)}
    out = {(r.family, r.year): r.approx_areas for r in checks.approx_reporting_areas(spark, root).collect()}
    assert set(out) == set(exact)
    for k, n in exact.items():
        assert out[k] == n if n < 100 else abs(out[k] - n) <= 0.05 * n


def test_clusters_separate_distinct_paths(spark):
    # Made-up trajectories: three clearly different development paths.
    levels = {"low": 20.0, "mid": 60.0, "top": 95.0}
    rows = [(f"{name}{i}", [level + i * 0.1 + 0.2 * year for year in range(48)]) for name, level in levels.items() for i in range(20)]
    out = stable_clusters(spark.createDataFrame([*rows, ("none", None)], "area_code string, path array<double>")).collect()
    assert {r.area_code[:3]: r.cluster for r in out} == {"low": 1, "mid": 2, "top": 3, "non": None}
    assert all(r.stable and r.cluster == r.cluster_rerun == r.cluster_half for r in out if r.area_code != "none") and len(out) == 61


def test_labels_are_matched_by_overlap():
    assert best_overlap({(0, 2): 9, (1, 0): 5, (1, 2): 8, (2, 1): 1}, 3) == {0: 1, 1: 2, 2: 0}


def test_trajectories_fill_gaps_and_ends(spark):
    rows = [("A", t, y, v) for t, y, v in [("rural", 2001, 10.0), ("rural", 2003, 30.0), ("urban", 2002, 50.0), ("national", 2000, 1.0)]]
    long = spark.createDataFrame([*rows, ("B", "rural", 2000, 5.0)], "area_code string, area_type string, y int, access_percentage double")
    got = {r.area_code: r.path for r in trajectories(long.selectExpr("*", "make_date(y, 1, 1) AS year"), 2000, 2004).collect()}
    assert got == {"A": [10.0, 10.0, 20.0, 30.0, 30.0, 50.0, 50.0, 50.0, 50.0, 50.0], "B": None}


def test_clusters_on_landed_data_can_be_trusted(spark, mid):
    root, con = mid
    out = access_trajectory_clusters_stability(spark, root).toPandas()
    assert set(out.area_code) == {a for a, in con.execute(ingest_sql.CELLS_CTE + "SELECT DISTINCT area_code FROM cells WHERE family = 'access'").fetchall()}
    known = out.dropna(subset=["cluster"])
    assert len(known) >= 100 and known.stable.mean() >= 0.8 and known.cluster.nunique() >= 3
    groups = cluster_access_trajectories(spark, root).toPandas().dropna(subset=["cluster"])
    assert groups.set_index("area_code").cluster.to_dict() == known.set_index("area_code").cluster.to_dict()
    paths = np.array(groups.path.tolist())
    within = sum(((p - p.mean(axis=0)) ** 2).sum() for p in (paths[groups.cluster == c] for c in set(groups.cluster)))
    assert within <= 0.5 * ((paths - paths.mean(axis=0)) ** 2).sum()
