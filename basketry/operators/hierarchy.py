"""Forecasts of products, aisles, departments and all demand that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import round_half_up
from basketry.operators.timeseries import NotEnoughHistoryError
from basketry.sources.scratch import stored

WEEK, TESTED = 7, 21
DAYS = [f"d{i}" for i in range(WEEK + TESTED)]
#: Levels of the hierarchy, and the ids that name a series on each.
IDS = ["department_id", "aisle_id", "product_id"]
LEVELS = {"all": 0, "department": 1, "aisle": 2, "product": 3}


def recent_demand(lines: DataFrame, window: DataFrame) -> DataFrame:
    """Each product's lines in a date range: all of them, and those of each of the last 28 days (d0 to d27)."""
    start, end = window.select("start_ds", "end_ds").first()
    if start is None or (end - start).days + 1 < len(DAYS):
        raise NotEnoughHistoryError(f"Not enough history: {len(DAYS)} days are needed")
    back = F.datediff(F.lit(end), "est_order_date")
    counts = [F.count_if(back == len(DAYS) - 1 - i).alias(c) for i, c in enumerate(DAYS)]
    inside = lines.filter(F.col("est_order_date").between(F.lit(start), F.lit(end)))
    return inside.groupBy("department_id", "aisle_id", "product_id").agg(F.count(F.lit(1)).alias("lines"), *counts)


def weekly_base(series: DataFrame) -> DataFrame:
    """A forecast for each weekday slot (0 is the day after the last) by the better of two rules.

    One repeats the last week, the other stays at its mean; the one with the
    smaller error over the last 21 days, forecast from the day before them, is used.
    """
    y = F.transform(F.array(*DAYS), lambda n: n.cast("double"))
    mean = lambda days: F.aggregate(days, F.lit(0.0), lambda total, x: total + x) / WEEK
    known = series.withColumn("y", y).withColumn("mean", mean(F.slice("y", 1, WEEK)))

    def rmse(forecast) -> Column:
        squares = F.transform(F.sequence(F.lit(WEEK), F.lit(len(DAYS) - 1)), lambda i: F.pow(F.get("y", i) - forecast(i), F.lit(2.0)))
        return round_half_up(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / TESTED), 6)

    repeats = rmse(lambda i: F.get("y", i % WEEK)) <= rmse(lambda i: F.col("mean"))
    recent = F.slice("y", len(DAYS) - WEEK + 1, WEEK)
    base = F.when(repeats, recent).otherwise(F.array_repeat(mean(recent), WEEK))
    return known.select("level", *IDS, F.col("lines").cast("double").alias("weight"), F.posexplode(base).alias("slot", "base"))


def _correction(aisles: pd.DataFrame) -> np.ndarray:
    """The multiplier of each aisle for one slot, given which of its products stay above 0.

    Every node's total falls linearly with the correction of the nodes above it:
    total = a - b * correction.  Aisles are summed up to departments and to the whole; then the
    corrections are handed down again.
    """

    def above(a, b, base, weight):
        return a - b * (a - base) / (weight + b), b * weight / (weight + b)

    a, b = above(aisles["a"], aisles["b"], aisles["base"], aisles["weight"])
    departments = aisles.assign(up_a=a, up_b=b).groupby("department_id").agg(a=("up_a", "sum"), b=("up_b", "sum"), base=("department_base", "first"), weight=("department_weight", "first"))
    a, b = above(departments["a"], departments["b"], departments["base"], departments["weight"])
    whole = (a.sum() - aisles["all_base"].iloc[0]) / (aisles["all_weight"].iloc[0] + b.sum())
    down = (departments["a"] - departments["base"] + departments["weight"] * whole) / (departments["weight"] + departments["b"])
    own = aisles["department_id"].map(down)
    return ((aisles["a"] - aisles["base"] + aisles["weight"] * own) / (aisles["weight"] + aisles["b"])).to_numpy()


def coherent_plan(lines: DataFrame, window: DataFrame) -> DataFrame:
    """Forecast 21 days for every product, aisle within a department, department and all demand.

    ``lines`` has est_order_date, product_id, aisle_id and department_id, ``window`` one row with
    start_ds and end_ds.  ``base`` is what :func:`weekly_base` gives for the series by itself.
    ``forecast`` is at least 0 and adds up on all levels; of all such
    values it has the least sum of (forecast - base)^2 / weight, with a series' lines as its weight.

    In the optimum a product's forecast is max(0, base - weight x correction), with one
    correction for each aisle and day.  Given which products are above 0, the corrections solve a linear
    system that follows the hierarchy, so each round sums products up to aisles,
    solves the few aisle rows of a day in one task, and looks again which products are above 0.
    As the totals are convex in the corrections, rounds end after a few steps.
    Both rules repeat weekly, so seven days are solved for.
    """
    below = stored(recent_demand(lines, window).select(F.lit("product").alias("level"), *IDS, "lines", *DAYS), "recent-demand")
    series = below
    for level in ("aisle", "department", "all"):
        ids = IDS[: LEVELS[level]]
        sums = below.groupBy(*ids).agg(*[F.sum(c).alias(c) for c in ("lines", *DAYS)])
        below = sums.select(F.lit(level).alias("level"), *[F.col(c) if c in ids else F.lit(None).cast("long").alias(c) for c in IDS], "lines", *DAYS)
        series = series.unionByName(below)
    bases = stored(weekly_base(series), "series-base")

    def of(level: str, prefix: str = "") -> DataFrame:
        columns = [F.col(c).alias(f"{prefix}{c}") for c in ("weight", "base")]
        return bases.filter(F.col("level") == level).select(*IDS[: LEVELS[level]], "slot", *columns)

    leaves = of("product")
    nodes = stored(of("aisle").join(of("department", "department_"), ["department_id", "slot"]).join(of("all", "all_"), "slot"), "aisle-base")
    key = ["department_id", "aisle_id", "slot"]
    corrections = stored(nodes.select(*key, F.lit(0.0).alias("correction")), "corrections")

    def solve(day: pd.DataFrame) -> pd.DataFrame:
        return day[[*key, "correction"]].assign(moved=day["correction"], correction=_correction(day))

    while True:
        corrected = leaves.join(corrections, key)
        positive = F.col("base") > F.col("weight") * F.col("correction")
        total = corrected.groupBy(*key).agg(F.first("correction").alias("correction"), *[F.coalesce(F.sum(F.when(positive, F.col(c))), F.lit(0.0)).alias(n) for c, n in (("base", "a"), ("weight", "b"))])
        solved = nodes.join(total, key).groupBy("slot").applyInPandas(solve, "department_id long, aisle_id long, slot int, correction double, moved double")
        solved = stored(solved, "corrections")
        far = solved.agg(F.max(F.abs(F.col("correction") - F.col("moved")) / (1 + F.abs("correction")))).first()[0]
        corrections = solved.drop("moved")
        if far is None or far < 1e-12:
            break

    value = F.greatest(F.lit(0.0), F.col("base") - F.col("weight") * F.col("correction"))
    planned = stored(leaves.join(corrections, key).select(*key, "product_id", "base", value.alias("forecast")), "product-plan")
    rows = planned.select("slot", F.lit("product").alias("level"), *IDS, "base", "forecast")
    sums = planned
    for level in ("aisle", "department", "all"):
        ids = [*IDS[: LEVELS[level]], "slot"]
        sums = sums.groupBy(*ids).agg(F.sum("forecast").alias("forecast"))
        rows = rows.unionByName(of(level).join(sums, ids).select(*ids, F.lit(level).alias("level"), "base", "forecast"), allowMissingColumns=True)
    step = F.explode(F.sequence(F.col("slot") + 1, F.lit(TESTED), F.lit(WEEK)))
    dated = rows.withColumn("step", step).crossJoin(F.broadcast(window.select("end_ds")))
    return dated.select(F.date_add("end_ds", F.col("step")).alias("ds"), "level", *IDS, "base", "forecast")
