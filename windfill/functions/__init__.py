"""Column functions: strict date text, legacy repair, range resolution."""

from windfill.functions.dates import (
    add_years,
    date_text_reason,
    format_date,
    is_date_text,
    parse_date,
    parse_date_lenient,
    repair_legacy_date,
    text_range_prefilter,
    today_in,
)

__all__ = [
    "add_years",
    "date_text_reason",
    "format_date",
    "is_date_text",
    "parse_date",
    "parse_date_lenient",
    "repair_legacy_date",
    "text_range_prefilter",
    "today_in",
]
