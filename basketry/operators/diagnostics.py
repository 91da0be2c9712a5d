"""Why demand left its forecast, how unusual that is, and how far ahead a forecast holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.anomaly import score
from basketry.operators.evaluation import error_metrics
from basketry.operators.timeseries import NotEnoughHistoryError


def noise_adjusted_anomalies(split: DataFrame) -> DataFrame:
    """Hold-out deviations from last week's value, measured by each department's usual noise.

    ``split`` has ds, department, y, lag_7 and split.  Noise is the sample standard
    deviation of the training days' errors; it comes from whole sums, so it doesn't depend
    on the order of rows.  Departments with under two training days have none.
    """
    rows = split.select("ds", "department", "split", F.col("y").alias("actual"), F.col("lag_7").alias("forecast"))
    error = F.col("actual") - F.col("forecast")
    n, total, squares = F.count(error), F.sum(error), F.sum(error * error)
    spread = F.sqrt(F.greatest(F.lit(0.0), n * squares - total * total) / (n * (n - 1)))
    noise = rows.filter("split = 'train'").groupBy("department").agg(F.when(n > 1, spread).alias("noise"))
    z = F.when(F.col("noise") > 0, F.abs(error) / F.col("noise"))
    level = (
        F.when(F.col("noise").isNull(), F.lit(None).cast("string"))
        .when(F.col("noise") == 0, F.when(error == 0, "LOW").otherwise("HIGH"))
        .otherwise(F.when(F.col("z") > 3, "HIGH").when(F.col("z") > 2, "MEDIUM").otherwise("LOW"))
    )
    judged = score(rows.filter("split = 'test'")).join(noise, "department", "left").withColumn("z", z)
    return judged.select("ds", "department", "actual", "forecast", "deviation_pct", "severity", "noise", "z", level.alias("noise_severity"))


def replayed_forecasts(panel: DataFrame, horizon: int = 21) -> DataFrame:
    """Two rule-based forecasts from every past day: department, step, actual, model, forecast.

    ``panel`` has one row for each ds and department, without gaps.  Each day with a
    week up to it and ``horizon`` days after it is an origin: ``repeat_week``
    repeats that week, ``flat_mean_7`` stays at its mean.
    """
    days = panel.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).first()
    if days["first"] is None or (days["last"] - days["first"]).days + 1 < horizon + 7:
        raise NotEnoughHistoryError(f"Not enough history: {horizon + 7} days are needed")
    by_day = Window.partitionBy("department").orderBy("ds")
    y = F.col("items").cast("double")
    origins = panel.select(
        "department",
        F.collect_list(y).over(by_day.rowsBetween(-6, 0)).alias("week"),
        F.collect_list(y).over(by_day.rowsBetween(1, horizon)).alias("ahead"),
    ).filter((F.size("week") == 7) & (F.size("ahead") == horizon))
    steps = origins.select("department", "week", F.posexplode("ahead").alias("at", "actual"))
    forecasts = rule_forecasts(F.col("week"), F.col("at"))
    return steps.select("department", (F.col("at") + 1).alias("step"), "actual", F.explode(forecasts).alias("model", "forecast"))


def rule_forecasts(week: Column, at: Column) -> Column:
    """Both rules' forecasts ``at`` days after the first day that follows a week of demand, by model name."""
    mean = F.aggregate(week, F.lit(0.0), lambda total, x: total + x) / 7
    return F.create_map(F.lit("repeat_week"), F.get(week, at % 7), F.lit("flat_mean_7"), mean)


def horizon_backtest(panel: DataFrame, horizon: int = 21) -> DataFrame:
    """Errors of both rule-based forecasts by lead time, over every past origin."""
    long = replayed_forecasts(panel, horizon)
    return error_metrics(long, keys=("department", "model", "step")).select("department", "model", "step", "n", "mae", "rmse", "mape")


def anomaly_root_causes(daily: DataFrame, window: DataFrame) -> DataFrame:
    """The products behind every department day that lies far from the same weekday a week earlier.

    ``daily`` has ds, product_id, department_name and items, ``window`` one row with start_ds
    and end_ds.  Every count is put down for its own day and for the day a week later, so one
    aggregation compares the weeks; days without lines count 0.  Changes sum to the
    department's change, and rank 1 is the product that moved the most in its direction.
    """
    inside = daily.crossJoin(F.broadcast(window.select("start_ds", "end_ds"))).filter(F.col("ds").between(F.col("start_ds"), F.col("end_ds")))
    none = F.lit(0).cast("long")
    both = F.array(
        F.struct("ds", F.col("items").alias("actual"), none.alias("week_before")),
        F.struct(F.date_add("ds", 7).alias("ds"), none.alias("actual"), F.col("items").alias("week_before")),
    )
    put = inside.select(F.col("department_name").alias("department"), "product_id", "start_ds", "end_ds", F.explode(both).alias("d"))
    put = put.filter(F.col("d.ds").between(F.date_add("start_ds", 7), F.col("end_ds")))
    products = put.groupBy(F.col("d.ds").alias("ds"), "department", "product_id").agg(F.sum("d.actual").alias("actual"), F.sum("d.week_before").alias("week_before"))
    departments = products.groupBy("ds", "department").agg(F.sum("actual").alias("all_now"), F.sum("week_before").alias("all_before"))
    high = score(departments, "all_now", "all_before").filter("severity = 'HIGH'")
    high = high.select("ds", "department", (F.col("all_now") - F.col("all_before")).alias("department_change"))
    moved = products.withColumn("change", F.col("actual") - F.col("week_before")).filter("change != 0").join(high, ["ds", "department"])
    moved = moved.withColumn("share_pct", F.lit(100.0) * F.col("change") / F.col("department_change"))
    rank = F.rank().over(Window.partitionBy("ds", "department").orderBy(F.col("share_pct").desc()))
    return moved.select("ds", "department", "product_id", "actual", "week_before", "change", "department_change", "share_pct", rank.alias("driver_rank"))
