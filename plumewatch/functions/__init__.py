"""Column-level helpers built only from Spark's built-in expressions."""

from plumewatch.functions.scalar import (
    day_start,
    hour_start,
    miles_to_km,
    month_first_day,
    month_start,
    norm_text,
    percent_change,
    round_half_away,
    score_by_status,
    to_fixed,
    trend_label,
)

__all__ = [
    "day_start",
    "hour_start",
    "miles_to_km",
    "month_first_day",
    "month_start",
    "norm_text",
    "percent_change",
    "round_half_away",
    "score_by_status",
    "to_fixed",
    "trend_label",
]
