"""Column-level functions: parsing of till text, money arithmetic and labels."""

from tillroll.functions.scalars import (
    age_in_year,
    calendar_date,
    count_matches,
    line_total,
    map_values,
    month_start,
    pad_seconds,
    parse_decimal_comma,
    parse_sale_time,
    parse_us_date,
    regex_label,
    replace_first,
    round_money,
    score_code,
    whole_days_between,
    yes_no_flag,
)

__all__ = [
    "age_in_year",
    "calendar_date",
    "count_matches",
    "line_total",
    "map_values",
    "month_start",
    "pad_seconds",
    "parse_decimal_comma",
    "parse_sale_time",
    "parse_us_date",
    "regex_label",
    "replace_first",
    "round_money",
    "score_code",
    "whole_days_between",
    "yes_no_flag",
]
