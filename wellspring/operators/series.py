"""Series windows: previous value, change, growth, baseline and compound growth.

A series is identified by ``keys`` and ordered by ``period``. "Previous" is the
previous row of the series, even across missing periods. Results are null
instead of failing on nulls or zero divisors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.measures import safe_pct_change


def series_window(keys: Sequence[str], period: str):
    return Window.partitionBy(*keys).orderBy(period)


def whole_series(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def with_previous(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  name: str | None = None) -> DataFrame:
    """The previous row's value, null on the first row."""
    return df.withColumn(name or f"prev_{value}", F.lag(value).over(series_window(keys, period)))


def with_change(df: DataFrame, keys: Sequence[str], period: str, values: Sequence[str],
                suffix: str = "_yoy_change") -> DataFrame:
    """``v - previous v`` for each measure, in one window."""
    w = series_window(keys, period)
    return df.withColumns({f"{v}{suffix}": F.col(v) - F.lag(v).over(w) for v in values})


def with_growth(df: DataFrame, keys: Sequence[str], period: str, values: Sequence[str],
                suffix: str = "_yoy_growth") -> DataFrame:
    """``(v - previous) / previous * 100``; null when the previous value is null or 0."""
    w = series_window(keys, period)
    return df.withColumns({f"{v}{suffix}": safe_pct_change(F.col(v), F.lag(v).over(w)) for v in values})


def baseline(keys: Sequence[str], period: str, value: str) -> Column:
    """The value of the series' earliest row, even when it is null."""
    w = series_window(keys, period).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.first(value, ignorenulls=False).over(w)


def with_baseline(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  name: str | None = None) -> DataFrame:
    return df.withColumn(name or f"first_{value}", baseline(keys, period, value))


def compound_growth(value: Column, base: Column, periods: float) -> Column:
    """``((v / base) ^ (1 / periods) - 1) * 100``; null when either is null or ``base`` is 0."""
    ok = value.isNotNull() & base.isNotNull() & (base != 0)
    return F.when(ok, (F.pow(F.try_divide(value, base), F.lit(1.0 / periods)) - 1) * 100)


def with_compound_growth(df: DataFrame, keys: Sequence[str], period: str, value: str, periods: float,
                         name: str = "avg_annual_growth_rate") -> DataFrame:
    """Compound growth from the series' first row, with the same ``periods`` on every row."""
    return df.withColumn(name, compound_growth(F.col(value), baseline(keys, period, value), periods))


def significant_changes(df: DataFrame, change: str, threshold: float, decimals: int = 9) -> DataFrame:
    """Rows whose change exceeds ``threshold`` in absolute value, strictly; null changes drop out.

    A change is judged on ``decimals`` decimals, more than any value has, so 8.3 - 6.3 is no more than 2.
    """
    return df.filter(F.round(F.abs(F.col(change)), decimals) > F.lit(threshold))
