"""Parsing of exported text into typed values.

Portal exports carry numbers as text with padding, decimal commas, censored
values such as ``>99`` and placeholders such as ``..``. Only plain decimal
numbers are accepted; everything else becomes null, so no job fails on dirty
input whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Characters a plain decimal number is made of.
NUMBER_CHARS = "0123456789+-."
# White-space characters trimmed from both ends of exported text.
WHITE_SPACE = " \t\n\r\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text trimmed of surrounding white space (a character-set trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def only_number_chars(t: Column) -> Column:
    """True when the text consists of digits, signs and dots only (a character map, no regular expression).

    For such text the double cast accepts exactly the plain decimal numbers of ``PLAIN_DECIMAL``:
    without letters there is no exponent, suffix, infinity or NaN to accept.
    """
    return F.translate(t, NUMBER_CHARS, "") == ""


def parse_number(c: Column | str) -> Column:
    """A plain decimal number as double; any other text, NaN included, is null."""
    t = clean_text(c)
    return F.when(only_number_chars(t), t.try_cast("double"))


def parse_value(c: Column | str, keep_nan: bool = False) -> Column:
    """An observation as double. The text ``NaN`` gives NaN when ``keep_nan``, else null."""
    t = clean_text(c)
    parsed = F.when(only_number_chars(t), t.try_cast("double"))
    if keep_nan:
        parsed = F.when(t == "NaN", F.lit(float("nan"))).otherwise(parsed)
    return parsed


def parse_year(c: Column | str) -> Column:
    """A year as int: the number in the text truncated toward zero (``'2005.0'`` gives 2005)."""
    return parse_number(c).try_cast("int")


def round_measure(c: Column | str, scale: int = 2) -> Column:
    """Round the decimal text half away from zero, judged on the text itself (45.125 gives 45.13).

    The text is read as a decimal so binary floating point cannot move a tie; numbers
    too large for the decimal fall back to rounding the double.
    """
    t = clean_text(c)
    plain = only_number_chars(t)
    # Text that fits 10 integer and 8 fraction digits uses the fast 64-bit decimal; longer text the wide one.
    whole = F.length(F.translate(F.substring_index(t, ".", 1), "+-", ""))
    fraction = F.when(t.contains("."), F.length(F.substring_index(t, ".", -1))).otherwise(F.lit(0))
    fast = F.round(t.try_cast("decimal(18,8)"), scale)
    wide = F.round(t.try_cast("decimal(38,18)"), scale)
    exact = F.when((whole <= 10) & (fraction <= 8), fast).otherwise(wide).cast("double")
    return F.when(plain, F.coalesce(exact, F.round(t.try_cast("double"), scale)))
