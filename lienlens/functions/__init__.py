"""Column expressions: cleaning, parsing and scoring rules as built-in Spark functions."""

from lienlens.functions.dates import expiry_to_date, iso_to_mdy, mdy_to_date, utc_date_of
from lienlens.functions.numbers import fleet_units, lenient_long, pct_half_even, strict_long
from lienlens.functions.priority import (
    is_active, legacy_rank, priority_from_counts, priority_rank,
)
from lienlens.functions.text import (
    blank_to_null, format_census_date, format_phone, is_blank, match_key, py_strip,
    split_last, standardize_name, strip_or_null_empty,
)

__all__ = [
    "blank_to_null", "expiry_to_date", "fleet_units",
    "format_census_date", "format_phone", "is_active", "is_blank", "iso_to_mdy",
    "legacy_rank", "lenient_long", "match_key", "mdy_to_date", "pct_half_even",
    "priority_from_counts", "priority_rank", "py_strip", "split_last", "standardize_name",
    "strict_long", "strip_or_null_empty", "utc_date_of",
]
