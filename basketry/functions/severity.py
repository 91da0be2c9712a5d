"""Deviation of actual demand from its forecast and the severity bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity bands: strictly above HIGH_ABOVE is HIGH, strictly above MEDIUM_ABOVE is MEDIUM.
HIGH_ABOVE = 25.0
MEDIUM_ABOVE = 15.0


def _unusable(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def deviation_pct(actual: Column | str, forecast: Column | str) -> Column:
    """``|actual - forecast| / forecast * 100``.

    A zero forecast gives 0 when the actual is also 0 and 100 otherwise; a
    NULL or NaN on either side gives NULL.
    """
    a = (F.col(actual) if isinstance(actual, str) else actual).cast("double")
    f = (F.col(forecast) if isinstance(forecast, str) else forecast).cast("double")
    return (
        F.when(_unusable(a) | _unusable(f), F.lit(None).cast("double"))
        .when(f == 0, F.when(a == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
        .otherwise(F.abs(a - f) / f * F.lit(100.0))
    )


def severity(dev: Column | str) -> Column:
    """HIGH above 25, MEDIUM above 15, else LOW; NULL or NaN stays NULL."""
    d = F.col(dev) if isinstance(dev, str) else dev
    return (
        F.when(_unusable(d), F.lit(None).cast("string"))
        .when(d > HIGH_ABOVE, F.lit("HIGH"))
        .when(d > MEDIUM_ABOVE, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
