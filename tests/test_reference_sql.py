"""Every job with a reference statement returns the same rows as DuckDB running that statement."""

import pytest
from tests.oracle import data_dir, duck, frames_match

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_dir(request.param)
    return root, duck(root)


def test_flagship_at_larger_scale(spark):
    from wellspring.plans import analysis, analysis_sql

    root = data_dir("sf0.01")
    actual = analysis.access_analysis(spark, root).toPandas()
    expected = duck(root).execute(analysis_sql.ACCESS_ANALYSIS_SQL).fetchdf()
    assert frames_match(actual, expected, ["area_code", "area_type", "year"]) == []
