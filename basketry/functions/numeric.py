"""Numeric helpers that give the same doubles in every SQL engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round a non-negative double half up: ``floor(x * 10^d + 0.5) / 10^d``.

    Written with plain double arithmetic so that another engine evaluating the
    same formula returns bit-identical values (``round`` on doubles differs
    between engines on values such as 1.005).
    """
    scale = float(10**digits)
    col = F.col(c) if isinstance(c, str) else c
    return (F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` in doubles; NULL when ``whole`` is zero or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.when(w != 0, F.lit(100.0) * p.cast("double") / w.cast("double"))
