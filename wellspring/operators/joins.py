"""Joins: size-checked broadcast, category gaps, left enrichment and attached summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("wellspring.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_ROWS


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int | None = None) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it only when its row count is within ``max_rows``.

    The count is taken on the (projected) small side before the join. Beyond the limit
    the join is left to a shuffle join, which AQE may still convert once it sees real sizes.
    """
    limit = broadcast_limit(small) if max_rows is None else max_rows
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def category_gap(df: DataFrame, keys: Sequence[str], period: str, category: str, value: str,
                 left: str = "urban", right: str = "rural", gap: str = "urban_rural_gap") -> DataFrame:
    """Per (keys, period) with both categories: their values and ``left - right``.

    A conditional aggregate over one grouping, equivalent to the inner self-join of the two
    categories on (keys, period) when cells are unique, at the cost of one shuffle.
    """
    lv = F.max(F.when(F.col(category) == left, F.col(value)))
    rv = F.max(F.when(F.col(category) == right, F.col(value)))
    out = (df.filter(F.col(category).isin(left, right))
           .groupBy(*keys, period)
           .agg(lv.alias(f"{left}_access"), rv.alias(f"{right}_access"),
                F.count(F.when(F.col(category) == left, 1)).alias("_nl"),
                F.count(F.when(F.col(category) == right, 1)).alias("_nr")))
    out = out.filter((F.col("_nl") > 0) & (F.col("_nr") > 0)).drop("_nl", "_nr")
    return out.withColumn(gap, F.col(f"{left}_access") - F.col(f"{right}_access"))


def enrich(df: DataFrame, others: Sequence[tuple[DataFrame, Sequence[str] | str]]) -> DataFrame:
    """Chain left equi-joins onto detail rows; unmatched rows get nulls."""
    out = df
    for other, on in others:
        out = out.join(other, on, "left")
    return out


def attach_scalars(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Repeat one-row summaries on every detail row.

    Each summary is an aggregate without grouping keys, so it has exactly one row; that row
    is read once and its values become typed literals, so no join is needed at all.
    """
    out = df
    for s in summaries:
        row = s.first()
        values = {f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType) for f in s.schema.fields}
        out = out.withColumns(values)
    return out
