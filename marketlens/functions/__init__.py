"""Column expressions shared by the operators: cleaning, time, ratios and rounding."""

from marketlens.functions.columns import (
    blank_to_null,
    id_list,
    exact_ratio,
    minute_field,
    elapsed_minutes,
    parse_day_first,
    strip_space,
    month_start_instant,
    period_start_instant,
    utc_date,
    utc_instant,
    utc_month_start,
)

__all__ = [
    "blank_to_null",
    "id_list",
    "exact_ratio",
    "minute_field",
    "elapsed_minutes",
    "parse_day_first",
    "strip_space",
    "month_start_instant",
    "period_start_instant",
    "utc_date",
    "utc_instant",
    "utc_month_start",
]
