"""Column expressions shared by the operators. All are built-in Spark expressions."""

from fulltime.functions.columns import (
    MISSING_TOKENS,
    escape_html,
    half_up_ratio,
    match_points,
    month_start,
    parse_goals,
    parse_match_date,
    ppg_text,
    safe_ratio,
)

__all__ = [
    "MISSING_TOKENS", "escape_html", "half_up_ratio", "match_points", "month_start",
    "parse_goals", "parse_match_date", "ppg_text", "safe_ratio",
]
