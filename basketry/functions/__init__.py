"""Column expressions shared across operators."""

from basketry.functions.calendar import day_name, dow_sunday0, weekday_monday0
from basketry.functions.numeric import pct, round_half_up
from basketry.functions.severity import deviation_pct, severity

__all__ = [
    "day_name",
    "deviation_pct",
    "dow_sunday0",
    "pct",
    "round_half_up",
    "severity",
    "weekday_monday0",
]
