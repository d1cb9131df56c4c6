"""Column expressions: text parsing, labels and measure arithmetic."""

from wellspring.functions.labels import (
    SECTOR_RULES,
    WITHDRAWAL_INDICATORS,
    canonical_indicator,
    classify,
    extract_label,
)
from wellspring.functions.measures import (
    component_total,
    load_stamp,
    safe_pct_change,
    share_of_total,
    with_shares,
    year_to_date,
)
from wellspring.functions.parse import (
    PLAIN_DECIMAL,
    clean_text,
    parse_number,
    parse_value,
    parse_year,
    round_measure,
)

__all__ = [
    "PLAIN_DECIMAL", "SECTOR_RULES", "WITHDRAWAL_INDICATORS", "canonical_indicator", "classify",
    "clean_text", "component_total", "extract_label", "load_stamp", "parse_number", "parse_value",
    "parse_year", "round_measure", "safe_pct_change", "share_of_total", "with_shares", "year_to_date",
]
