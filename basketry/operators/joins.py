"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> DataFrame:
    """Mark a global (one-row) aggregate for broadcast; its size is fixed."""
    return F.broadcast(df)


def held_whole(df: DataFrame, rows: int = 5_000_000) -> DataFrame:
    """Mark a stored table of at most `rows` rows for broadcast.

    Spark by itself broadcasts only a few megabytes, and moves the other, far larger side
    of the join instead.  Five million narrow rows take some hundred megabytes in each executor.
    """
    return F.broadcast(df) if df.count() <= rows else df
