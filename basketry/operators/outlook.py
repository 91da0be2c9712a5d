"""What to expect after the data ends: ranges, hours and products that rarely sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numeric import round_half_up
from basketry.operators.diagnostics import replayed_forecasts, rule_forecasts
from basketry.operators.timeseries import NotEnoughHistoryError


def forecast_ranges(panel: DataFrame, horizon: int = 21, hit_rates: tuple[int, ...] = (80, 90, 95)) -> DataFrame:
    """Forecast each department with a range that held the true demand in ``hit_rate`` percent of past cases.

    ``panel`` has one row for each ds and department, without gaps.  Both rules of
    :func:`replayed_forecasts` are replayed from every past day.  For each department and step the
    one with the smaller error is used, and its absolute errors, sorted, give the margin:
    the k-th of n, k being hit_rate x (n + 1) / 100 rounded up, as the next error is as likely
    to fall between any two of them.  Where k is above n the past is too short for such a range.
    """
    error = F.abs(F.col("forecast") - F.col("actual"))
    rated = replayed_forecasts(panel, horizon).groupBy("department", "step", "model").agg(
        round_half_up(F.sqrt(F.avg(error * error)), 6).alias("rmse"), F.sort_array(F.collect_list(error)).alias("errors")
    )
    best = rated.groupBy("department", "step").agg(F.min_by(F.struct("model", "errors"), F.struct("rmse", F.col("model") != "repeat_week")).alias("best")).select("department", "step", "best.*")
    latest = Window.partitionBy("department").orderBy("ds").rowsBetween(-6, 0)
    week = panel.select("department", "ds", F.collect_list(F.col("items").cast("double")).over(latest).alias("week"))
    week = week.groupBy("department").agg(F.max_by("week", "ds").alias("week"), F.max("ds").alias("last"))
    joined = best.join(week, "department").select("*", F.explode(F.array(*map(F.lit, hit_rates))).alias("hit_rate"))
    forecast = rule_forecasts(F.col("week"), F.col("step") - 1)[F.col("model")]
    k = F.ceil(F.col("hit_rate") * (F.size("errors") + 1) / 100).cast("int")
    margin = F.get("errors", k - 1)
    ranged = joined.select("department", "step", "hit_rate", F.date_add("last", F.col("step")).alias("ds"), "model", forecast.alias("forecast"), margin.alias("margin"))
    low = F.when(F.col("margin").isNotNull(), F.greatest(F.lit(0.0), F.col("forecast") - F.col("margin")))
    return ranged.select("*", low.alias("low"), (F.col("forecast") + F.col("margin")).alias("high"))


def hourly_demand_plan(lines: DataFrame, window: DataFrame, days: int = 7, rate: float = 0.01) -> DataFrame:
    """Forecast each department's demand for every hour of the days after a date range.

    ``lines`` has est_order_date, order_hour and department_name, ``window`` one row
    with start_ds and end_ds; hours without lines count 0.  A forecast is a level plus
    the usual difference of that weekday and hour from the mean, and at least 0.  The level starts at the mean, and each hour
    moves it towards that hour's demand less the usual difference, by ``rate``.

    Each hour maps the level to another by a linear step.  Such steps can be put
    together in any order of grouping, and all of them make one weighted sum over the hours, so a long
    series is smoothed by partial sums in many tasks.
    """
    start, end = window.select("start_ds", "end_ds").first()
    n = 0 if start is None else 24 * ((end - start).days + 1)
    if n < 24 * 7:
        raise NotEnoughHistoryError("Not enough history: 7 days are needed")
    keep = 1 - rate
    age = n - 1 - (F.datediff("ds", F.lit(start)) * 24 + F.col("order_hour"))
    weight = F.lit(rate) * F.pow(F.lit(keep), age)
    inside = lines.filter(F.col("est_order_date").between(F.lit(start), F.lit(end)))
    counts = inside.groupBy("department_name", F.col("est_order_date").alias("ds"), "order_hour").agg(F.count(F.lit(1)).alias("items"))
    slot = [F.dayofweek("ds").alias("dow"), "order_hour"]
    sold = counts.groupBy("department_name", *slot).agg(F.sum("items").alias("items"), F.sum(weight * F.col("items")).alias("pull"))
    day = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("ds")
    hours = lines.sparkSession.range(1).select(day).select("ds", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("order_hour"))
    # One row for each weekday and hour: how many such hours there are, and their weight in the level.
    slots = hours.groupBy(*slot).agg(F.count(F.lit(1)).alias("hours"), F.sum(weight).alias("share"))
    every = lines.select("department_name").distinct().join(F.broadcast(slots), how="cross").join(sold, ["department_name", "dow", "order_hour"], "left")
    whole = Window.partitionBy("department_name")
    items = F.coalesce("items", F.lit(0))
    mean = F.sum(items).over(whole) / n
    usual = every.withColumn("mean", mean).withColumn("usual", items / F.col("hours") - F.col("mean"))
    moved = F.sum(F.coalesce("pull", F.lit(0.0)) - F.col("share") * F.col("usual")).over(whole)
    levelled = usual.withColumn("level", F.col("mean") * keep**n + moved)
    ahead = F.explode(F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), days))).alias("ds")
    dates = lines.sparkSession.range(1).select(ahead).select("ds", F.dayofweek("ds").alias("dow"))
    forecast = F.greatest(F.lit(0.0), F.col("level") + F.col("usual"))
    return levelled.join(F.broadcast(dates), "dow").select("ds", F.col("order_hour").cast("int").alias("order_hour"), F.col("department_name").alias("department"), forecast.alias("forecast"))


def slow_seller_forecast(daily: DataFrame, window: DataFrame, tested_days: int = 21, rate: float = 0.1, discount: float = 0.95) -> DataFrame:
    """Forecast products from the size of their sales and the days between them.

    ``daily`` has ds, product_id and items; ``window`` one row with start_ds and end_ds.  Only
    selling days change the smoothed size and gap, by ``rate``; the forecast of a day is
    ``discount`` x size / gap as of the evening before, and 0 before the first sale.  ``rmse`` is its error
    over the last ``tested_days`` days.

    A product's selling days are one sorted array, no longer than the calendar, and one pass over it
    keeps size, gap and squared errors; the equal errors of the empty days between two sales are added at once.
    """
    start, end = window.select("start_ds", "end_ds").first()
    n = 0 if start is None else (end - start).days + 1
    if n < tested_days + 15:
        raise NotEnoughHistoryError(f"Not enough history: {tested_days + 15} days are needed")
    at = F.datediff("ds", F.lit(start)) + 1
    sale = F.when(F.col("ds").between(F.lit(start), F.lit(end)), F.struct(at.alias("at"), F.col("items").cast("double").alias("items")))
    series = daily.groupBy("product_id").agg(F.sort_array(F.collect_list(sale)).alias("sales"))
    first_tested = n - tested_days + 1

    def forecast(s: Column) -> Column:
        return F.when(s["gap"] > 0, F.lit(discount) * s["size"] / s["gap"]).otherwise(0.0)

    def empty_days(s: Column, until: Column) -> Column:
        """Squared errors of the tested days after the last sale and before `until`."""
        days = F.greatest(F.lit(0), until - F.greatest(s["last"] + 1, F.lit(first_tested)))
        return days * forecast(s) * forecast(s)

    def step(s: Column, x: Column) -> Column:
        miss = x["items"] - forecast(s)
        squares = s["squares"] + empty_days(s, x["at"]) + F.when(x["at"] >= first_tested, miss * miss).otherwise(0.0)
        gap, first = (x["at"] - s["last"]).cast("double"), s["last"] == 0
        return F.struct(
            x["at"].alias("last"),
            F.when(first, x["items"]).otherwise(s["size"] + rate * (x["items"] - s["size"])).alias("size"),
            F.when(first, gap).otherwise(s["gap"] + rate * (gap - s["gap"])).alias("gap"),
            squares.alias("squares"),
        )

    none = F.struct(F.lit(0).alias("last"), *[F.lit(0.0).alias(c) for c in ("size", "gap", "squares")])
    state = series.select("product_id", F.size("sales").cast("long").alias("selling_days"), F.aggregate("sales", none, step).alias("s"))
    s, sold = F.col("s"), F.col("selling_days") > 0
    rmse = round_half_up(F.sqrt((s["squares"] + empty_days(s, F.lit(n + 1))) / tested_days), 6)
    return state.select("product_id", "selling_days", F.when(sold, s["size"]).alias("size"), F.when(sold, s["gap"]).alias("gap"), forecast(s).alias("forecast"), rmse.alias("rmse"))
