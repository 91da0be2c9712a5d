"""Weekday scales and names.

Order exports number weekdays from Sunday = 0; the model features number them
from Monday = 0, with Saturday and Sunday as the weekend.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names indexed by the export's weekday number (Sunday = 0).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Short column names for a weekday pivot, Sunday = 0 first.
DAY_COLUMNS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def day_name(dow: Column | str) -> Column:
    """Weekday name for a Sunday-based weekday number; NULL outside 0-6."""
    return F.get(F.array(*map(F.lit, DAY_NAMES)), F.col(dow) if isinstance(dow, str) else dow)


def dow_sunday0(d: Column | str) -> Column:
    """Weekday of a date with Sunday = 0 .. Saturday = 6."""
    col = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(col) - 1


def weekday_monday0(d: Column | str) -> Column:
    """Weekday of a date with Monday = 0 .. Sunday = 6."""
    col = F.col(d) if isinstance(d, str) else d
    return F.weekday(col)
