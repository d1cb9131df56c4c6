"""Measure arithmetic that never fails on zero or null inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_to_date(c: Column | str) -> Column:
    """1 January of an integer (or integer-text) year; null for a number of more than four digits, which is no year."""
    year = _col(c).try_cast("int")
    return F.make_date(F.when(year.between(-9999, 9999), year), F.lit(1), F.lit(1))


def utc_day(moment: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(moment)) / 86400).cast("int"))


def component_total(cols: Sequence[Column | str]) -> Column:
    """Sum across a row with null as 0; all null gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return total


def share_of_total(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100``; null when either is null or the total is 0. NaN propagates."""
    p, t = _col(part), _col(total)
    return F.when(p.isNotNull() & t.isNotNull() & (t != 0), F.try_divide(p, t) * 100)


def safe_pct_change(new: Column | str, old: Column | str) -> Column:
    """``(new - old) / old * 100``; null when either is null or ``old`` is 0. NaN propagates."""
    n, o = _col(new), _col(old)
    return F.when(n.isNotNull() & o.isNotNull() & (o != 0), F.try_divide(n - o, o) * 100)


def load_stamp(df: DataFrame, at: dt.datetime | None = None, name: str = "loaded_at") -> DataFrame:
    """Add one load timestamp, equal on every row of the write."""
    return df.withColumn(name, F.current_timestamp() if at is None else F.lit(at).cast("timestamp"))


def with_shares(df: DataFrame, parts: Sequence[str], total: Column | str, suffix: str = "_percentage") -> DataFrame:
    """Add ``<part><suffix>`` = part / total * 100 for each part, null for a null part or a zero total."""
    return df.withColumns({f"{p}{suffix}": share_of_total(p, total) for p in parts})
