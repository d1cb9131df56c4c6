"""Cleaning: projection, renaming, casts, null handling, filters, sorting and stacking."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Pick, order and alias columns: ``{source: target}``."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in items])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename some columns and keep the rest; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove named columns; names that are absent are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_matching(df: DataFrame, fixed: Sequence[str], predicate: Callable[[str], bool],
                    alias: str) -> DataFrame:
    """Keep ``fixed`` columns plus the first column whose name satisfies ``predicate``, aliased."""
    match = next((c for c in df.columns if predicate(c)), None)
    cols = [F.col(c) for c in fixed]
    if match is not None:
        cols.append(F.col(f"`{match}`").alias(alias))
    return df.select(*cols)


def is_level_column(name: str) -> bool:
    """Column names that hold the portal level: contain 'SDG' (exact case) and 'level' (any case)."""
    return "SDG" in name and "level" in name.lower()


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; text that does not parse becomes null in either ANSI mode."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def drop_null_rows(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """``how='any'`` drops rows with any null or NaN; ``how='all'`` drops rows where every column is null."""
    return df.dropna(how=how, subset=subset)


def require_value(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose column is not null; unlike :func:`drop_null_rows`, NaN stays."""
    return df.filter(F.col(col).isNotNull())


def keep_equal(df: DataFrame, col: str, value) -> DataFrame:
    return df.filter(F.col(col) == F.lit(value))


def keep_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def non_null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of non-null values of each column, in a single pass."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cols])


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove columns without any non-null value (all of them on empty input), except ``keep``.

    One aggregate job returns a single row of counts to the driver, never data rows.
    """
    counts = non_null_counts(df).first()
    empty = [c for c in df.columns if c not in keep and (counts is None or counts[c] == 0)]
    return df.drop(*empty)


def sort_series(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def union_all(dfs: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Concatenate tables keeping duplicates, by position or by column name."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def is_counted(c: Column | str) -> Column:
    """A value that is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)
