"""Parsing and labelling of exported text, under both ANSI settings."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wellspring.functions import (
    PLAIN_DECIMAL,
    canonical_indicator, classify, component_total, extract_label, parse_value, parse_year, round_measure,
    share_of_total, year_to_date,
)
from tests.plans import plan_text


def _one(spark, expr, rows, schema="t string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_year_text(spark, ansi):
    rows = [(" 7 ",), ("2000.7",), (">99",), ("2005.0",), ("",), (None,), ("-3.9",), ("99999999999",)]
    assert _one(spark, parse_year("t"), rows) == [7, 2000, None, 2005, None, None, -3, None]


def test_value_text(spark, ansi):
    rows = [(" 45.10 ",), ("..",), (">99",), ("<5",), ("4,5",), ("",), ("NaN",), ("1e3",), (".5",), ("-2",)]
    got = _one(spark, parse_value("t"), rows)
    assert got == [45.1, None, None, None, None, None, None, None, 0.5, -2.0]
    kept = _one(spark, parse_value("t", keep_nan=True), [("NaN",), ("nan",), (" NaN ",)])
    assert math.isnan(kept[0]) and kept[1] is None and math.isnan(kept[2])


def test_rounding_is_judged_on_the_text(spark, ansi):
    rows = [("45.125",), ("1.005",), ("-2.675",), ("3.14159",), ("10",), ("x",)]
    assert _one(spark, round_measure("t"), rows) == [45.13, 1.01, -2.68, 3.14, 10.0, None]


def test_sector_rules(spark):
    rows = [("Sector > Services and Industry",), ("sector > industry",), ("Sector > Agriculture, forestry and fishing",),
            (None,), ("Sector > Total (all sectors)",), ("Services",)]
    assert _one(spark, classify("t"), rows) == ["Industry", "Unknown", "Agriculture", "Unknown", "Unknown", "Services"]


def test_file_tag(spark):
    rows = [("landing/export_0000000001/rural_improved.csv",), ("other.csv",), ("x/national_improved.csv",)]
    assert _one(spark, extract_label("t"), rows) == ["rural", "", "national"]


def test_withdrawal_indicator_names(spark):
    rows = [(" total water withdrawal ",), ("Municipal water withdrawal",), ("Total water",), (None,)]
    assert _one(spark, canonical_indicator("t"), rows) == [
        "Total water withdrawal", "Municipal water withdrawal", None, None]


def test_measures(spark, ansi):
    df = spark.createDataFrame([(1.0, None, 4.0), (None, None, 0.0), (2.0, 2.0, float("nan"))], "a double, b double, t double")
    got = df.select(component_total(["a", "b"]).alias("s"), share_of_total("a", "t").alias("p")).collect()
    assert [r.s for r in got] == [1.0, 0.0, 4.0]
    assert got[0].p == 25.0 and got[1].p is None and math.isnan(got[2].p)
    years = spark.createDataFrame([(2000,), (None,)], "y int").select(year_to_date("y").alias("d")).collect()
    assert str(years[0].d) == "2000-01-01" and years[1].d is None


def test_trim_is_not_a_regular_expression(spark):
    df = spark.createDataFrame([(" 1 ",)], "t string").select(parse_value("t"))
    text = plan_text(df)
    assert "regexp_replace" not in text and "btrim" in text


def test_rounding_of_long_text(spark):
    rows = [("45.1249999999999999",), ("12345678901.125",), ("-0.005",), ("+7.5",)]
    assert _one(spark, round_measure("t"), rows) == [45.12, 12345678901.13, -0.01, 7.5]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE ,NaInf", max_size=8), min_size=1, max_size=30))
def test_numbers_follow_the_plain_decimal_grammar(spark, texts):
    got = _one(spark, parse_value("t"), [(t,) for t in texts])
    for text, value in zip(texts, got):
        plain = re.fullmatch(PLAIN_DECIMAL, text.strip(" "))
        assert (value is None) == (plain is None), text
        if plain:
            assert value == float(text.strip(" "))
