"""Aggregates: counts, pivots, endpoint changes and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.measures import safe_pct_change


def category_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per category; partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def pivot_first(df: DataFrame, keys: Sequence[str], category: str, value: str,
                values: Sequence[str] | None = None, order_by: str | None = None) -> DataFrame:
    """Long to wide: one column per category value, the cell's value, null where missing.

    With ``order_by`` a repeated cell takes the value of its smallest ``order_by``, otherwise the
    smallest value, so the result never depends on row order. The pivot is one grouping with a
    conditional aggregate per value (a single shuffle, none when the input is already clustered
    by a subset of ``keys``). Passing ``values`` avoids the extra job that discovers them.
    """
    if values is None:
        # Distinct category labels only, one small row each.
        values = sorted(r[0] for r in df.select(category).distinct().collect() if r[0] is not None)
    cat = F.col(category)
    aggs = []
    for v in values:
        hit = cat == F.lit(v)
        if order_by:
            agg = F.min_by(F.when(hit, F.col(value)), F.when(hit, F.struct(F.col(order_by), F.col(value))))
        else:
            agg = F.min(F.when(hit, F.col(value)))
        aggs.append(agg.alias(str(v)))
    return df.groupBy(*keys).agg(*aggs)


def point_at(period: str, at, value: str) -> Column:
    """Aggregate: the (largest) value at period ``at``."""
    return F.max(F.when(F.col(period) == F.lit(at), F.col(value)))


def endpoint_change(df: DataFrame, keys: Sequence[str], period: str, values: Sequence[str],
                    start, end, suffix: str = "_overall_change") -> DataFrame:
    """Per group, ``(v_end - v_start) / v_start * 100`` for each measure.

    Repeated periods resolve to their maximum; a missing endpoint or a zero start gives null
    and the group stays. Without keys the result is always one row.
    """
    src = df if keys else df.filter(F.col(period).isin(start, end))
    aggs = [safe_pct_change(point_at(period, end, v), point_at(period, start, v)).alias(f"{v}{suffix}")
            for v in values]
    return src.groupBy(*keys).agg(*aggs)


def lower_median(value: str) -> Column:
    """Exact median that is an observed value: the smallest v with at least half the values <= v."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")


def approx_median(value: str, accuracy: int = 10000) -> Column:
    """Approximate median that is an observed value (``percentile_approx``)."""
    return F.percentile_approx(value, 0.5, accuracy)


def summary_columns(value: str, prefix_names: dict[str, str] | None = None) -> list[Column]:
    names = prefix_names or {}
    return [
        F.avg(value).alias(names.get("mean", f"mean_{value}")),
        lower_median(value).alias(names.get("median", f"median_{value}")),
        F.min(value).alias(names.get("min", f"min_{value}")),
        F.max(value).alias(names.get("max", f"max_{value}")),
        F.var_samp(value).alias(names.get("variance", f"variance_{value}")),
        F.stddev_samp(value).alias(names.get("stddev", f"stddev_{value}")),
    ]


def group_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: mean, median, min, max, sample variance and sample standard deviation."""
    return df.groupBy(*keys).agg(*summary_columns(value))


def wide_summary(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 stats: Sequence[str] = ("mean", "stddev", "min", "max")) -> DataFrame:
    """Per group and measure: ``<measure>_<stat>`` columns over non-null values, in one aggregate."""
    fns = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max, "variance": F.var_samp}
    return df.groupBy(*keys).agg(*[fns[s](v).alias(f"{v}_{s}") for v in values for s in stats])


def with_window_summary(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                        stats: Sequence[str] = ("mean", "stddev", "min", "max")) -> DataFrame:
    """:func:`wide_summary` repeated on every detail row, computed as window aggregates.

    Shares the series shuffle with the other windows over ``keys`` instead of a join.
    """
    w = Window.partitionBy(*keys)
    fns = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max, "variance": F.var_samp}
    return df.withColumns({f"{v}_{s}": fns[s](v).over(w) for v in values for s in stats})
