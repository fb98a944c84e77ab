"""Column expressions shared by the operators: label tests, score repair,
exact decimal means, interval arithmetic and interval text."""

from martlet.functions.columns import (
    band_label,
    exact_half_away_div,
    global_row_number,
    interval_from_micros,
    interval_micros,
    is_closed,
    is_label,
    rounded_mean_cents,
    repaired_score,
    year_range,
)
from martlet.functions.intervals import format_interval, parse_interval
from martlet.functions.text import normalize_label

__all__ = [
    "band_label",
    "exact_half_away_div",
    "format_interval",
    "global_row_number",
    "interval_from_micros",
    "interval_micros",
    "is_closed",
    "is_label",
    "normalize_label",
    "parse_interval",
    "repaired_score",
    "rounded_mean_cents",
    "year_range",
]
