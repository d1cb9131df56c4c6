"""Labels derived from text: file-name tags, sector classes and canonical indicator names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.functions.parse import clean_text

# Sector rules for water-stress portal levels: substring (case-sensitive) and its sector,
# tried in this order; the first match wins.
SECTOR_RULES: tuple[tuple[str, str], ...] = (
    ("Agriculture, forestry and fishing", "Agriculture"),
    ("Industry", "Industry"),
    ("Services", "Services"),
)
SECTOR_DEFAULT = "Unknown"
SECTORS = ("Agriculture", "Industry", "Services", "Unknown")

# The four withdrawal indicators, canonical spelling, total first.
WITHDRAWAL_INDICATORS: tuple[str, ...] = (
    "Total water withdrawal",
    "Agricultural water withdrawal",
    "Industrial water withdrawal",
    "Municipal water withdrawal",
)

# Pattern tagging access files with their area type, e.g. rural_improved.csv -> rural.
ACCESS_FILE_PATTERN = r"(\w+)_improved\.csv$"


def extract_label(c: Column | str, pattern: str = ACCESS_FILE_PATTERN) -> Column:
    """Capture group 1 of ``pattern``; the empty string when it does not match."""
    return F.regexp_extract(F.col(c) if isinstance(c, str) else c, pattern, 1)


def file_label(path: Column | str, pattern: str = ACCESS_FILE_PATTERN) -> Column:
    """:func:`extract_label` on the last segment of a path.

    Equivalent for patterns that cannot match across ``/``, and cheaper on long paths.
    """
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(F.substring_index(col, "/", -1), pattern, 1)


def classify(c: Column | str, rules: Sequence[tuple[str, str]] = SECTOR_RULES,
             default: str = SECTOR_DEFAULT) -> Column:
    """First rule whose substring occurs in the text (case-sensitive); ``default`` otherwise, null included.

    A native CASE expression, so it stays inside whole-stage code generation.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for needle, label in rules:
        cond = col.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def canonical_indicator(c: Column | str, names: Sequence[str] = WITHDRAWAL_INDICATORS) -> Column:
    """The canonical name matching the text ignoring case and surrounding white space; null when none does."""
    col = F.lower(clean_text(c))
    expr = None
    for name in names:
        cond = col == name.lower()
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
