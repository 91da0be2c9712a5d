"""Lasting changes of demand: each product's days cut into stretches of steady demand."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.timeseries import NotEnoughHistoryError


def cheapest_segments(y: np.ndarray, least: int, penalty: float) -> tuple[list[int], float]:
    """Starts of the segments of at least `least` days with the lowest sum of squares plus `penalty` for each cut.

    cost[t] is that of the best division of the first t days, found from the
    best ones of every earlier start.  A start is given up once its cost without a further
    penalty is above cost[t]: from then on a cut at t is never worse.  That holds for ends at least
    `least` days later, until when it stays.  Among equal costs the division with the fewest segments wins.
    """
    n = len(y)
    total, squares = np.concatenate([[0.0], np.cumsum(y)]), np.concatenate([[0.0], np.cumsum(y * y)])
    cost, cuts, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    starts, until = np.zeros(1, dtype=int), np.full(1, n + 1)
    close = 1e-9 * (1 + squares[-1])
    for t in range(least, n + 1):
        if t >= 2 * least:  # the day `least` ago is now a possible start
            starts, until = np.append(starts, t - least), np.append(until, n + 1)
        within = squares[t] - squares[starts] - (total[t] - total[starts]) ** 2 / (t - starts)
        plain = cost[starts] + within
        best = plain.min() + penalty
        equal = starts[plain + penalty <= best + close]
        start = equal[np.argmin(cuts[equal])]
        cost[t], cuts[t], before[t] = best, cuts[start] + 1, start
        until = np.where(plain > best + close, np.minimum(until, t + least), until)
        stay = until > t + 1
        starts, until = starts[stay], until[stay]
    found, t = [], n
    while t > 0:
        found.append(int(before[t]))
        t = before[t]
    return found[::-1], float(cost[n])


def demand_level_shifts(daily: DataFrame, window: DataFrame, least_days: int = 14) -> DataFrame:
    """Cut each product's days into segments of steady demand.

    ``daily`` has ds, product_id and items, ``window`` one row with start_ds and end_ds; days
    without lines count 0, and products without lines in the range are left out.  A
    division costs its squared distances from the segments' means, and 3 ln(n) v for each
    cut, v being half the mean squared difference of neighbouring days, so noisy demand needs
    a larger change.  Returns the cheapest division: product_id, start_ds, end_ds, level, change
    (from the segment before) and cost (of the whole division).

    A series is one array of selling days, no longer than the calendar.
    """
    start, end = window.select("start_ds", "end_ds").first()
    n = 0 if start is None else (end - start).days + 1
    if n < least_days:
        raise NotEnoughHistoryError(f"Not enough history: {least_days} days are needed")
    inside = daily.filter(F.col("ds").between(F.lit(start), F.lit(end)))
    series = inside.groupBy("product_id").agg(F.collect_list(F.datediff("ds", F.lit(start))).alias("at"), F.collect_list("items").alias("items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for product, at, items in zip(*(c.to_pylist() for c in batch.columns)):
                y = np.zeros(n)
                np.add.at(y, at, items)
                noise = float((np.diff(y) ** 2).mean()) / 2 if n > 1 else 0.0
                starts, cost = cheapest_segments(y, least_days, 3 * np.log(n) * noise)
                level = None
                for a, b in zip(starts, [*starts[1:], n]):
                    mean = float(y[a:b].mean())
                    rows.append((product, start + dt.timedelta(a), start + dt.timedelta(b - 1), mean, None if level is None else mean - level, cost))
                    level = mean
            kinds = [pa.int64(), pa.date32(), pa.date32(), pa.float64(), pa.float64(), pa.float64()]
            names = ["product_id", "start_ds", "end_ds", "level", "change", "cost"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    return series.mapInArrow(run, "product_id long, start_ds date, end_ds date, level double, change double, cost double")
