"""Column expressions shared by the operators: rounding, ratios, parsing and text rules."""

from balcao.functions.dates import month_label, parse_strict_timestamp, path_date, period_label
from balcao.functions.numeric import ratio, round_half_away, share_pct
from balcao.functions.text import canonicalize, digit_count, is_one_of, leader_title

__all__ = [
    "canonicalize",
    "digit_count",
    "is_one_of",
    "leader_title",
    "month_label",
    "parse_strict_timestamp",
    "path_date",
    "period_label",
    "ratio",
    "round_half_away",
    "share_pct",
]
