"""Daily demand panels: gap filling, steady-state trimming, features and splits.

A panel is a long DataFrame ``(ds DATE, <key>, <value>)``.  Per-key windows
are partitioned by the key; only aggregated per-day rows (one per calendar
day, bounded by the date range) are ever put in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import weekday_monday0
from basketry.operators.joins import one_row

FEATURES = [
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_14",
    "day_of_week",
    "is_weekend",
    "month",
    "day_of_month",
]
FEATURES_WITH_CODE = FEATURES + ["dept_code"]


class NotEnoughHistoryError(ValueError):
    """A split left the training or the test side empty."""


def complete_daily_series(daily: DataFrame, key: str = "department", value: str = "items") -> DataFrame:
    """Every key on every day of the global range; repeated rows add up, gaps are 0.

    The range is a one-row aggregate broadcast to the distinct keys, and each
    key explodes its own day sequence, so no two multi-row sides are crossed.
    """
    summed = daily.groupBy("ds", key).agg(F.sum(value).cast("double").alias(value))
    bounds = daily.agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    spine = (
        daily.select(key)
        .distinct()
        .crossJoin(one_row(bounds))
        .select(key, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("ds"))
    )
    return spine.join(summed, ["ds", key], "left").select(
        "ds", key, F.coalesce(F.col(value), F.lit(0.0)).alias(value)
    )


def daily_totals(panel: DataFrame, value: str = "items") -> DataFrame:
    return panel.groupBy("ds").agg(F.sum(value).cast("double").alias("total"))


def steady_state_window(panel: DataFrame, value: str = "items", min_share: float = 0.5) -> DataFrame:
    """First and last day whose centred 7-day mean of the all-key total reaches ``min_share`` of its peak.

    The window runs over one row per day (aggregated), ordered by the day
    number, with a range frame so that days missing from an unfilled panel
    shrink the frame instead of shifting it.
    """
    totals = daily_totals(panel, value).withColumn("_day", F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")))
    w = Window.orderBy("_day").rangeBetween(-3, 3)
    smooth = totals.withColumn("smooth", F.avg("total").over(w))
    peak = smooth.agg(F.max("smooth").alias("peak"))
    return (
        smooth.crossJoin(one_row(peak))
        .filter(F.col("smooth") >= F.lit(min_share) * F.col("peak"))
        .agg(F.min("ds").alias("start_ds"), F.max("ds").alias("end_ds"), F.max("peak").alias("peak"))
    )


def trim_to_window(panel: DataFrame, window: DataFrame) -> DataFrame:
    """Rows of ``panel`` with ds inside ``[start_ds, end_ds]`` of a one-row window."""
    return (
        panel.crossJoin(one_row(window.select("start_ds", "end_ds")))
        .filter(F.col("ds").between(F.col("start_ds"), F.col("end_ds")))
        .drop("start_ds", "end_ds")
    )


def trim_to_steady_state(panel: DataFrame, value: str = "items", min_share: float = 0.5) -> DataFrame:
    return trim_to_window(panel, steady_state_window(panel, value, min_share))


def key_codes(panel: DataFrame, key: str = "department", out: str = "dept_code") -> DataFrame:
    """0-based position of each key in code-point order (over distinct keys only)."""
    keys = panel.select(key).distinct()
    return keys.withColumn(out, (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))


def demand_features(panel: DataFrame, key: str = "department", value: str = "items") -> DataFrame:
    """Backward-looking features per key; the first 14 rows of each key are dropped.

    Lags count rows, not days.  Trailing statistics exclude the current row
    and stay NULL until their frame is full, so a row only ever depends on
    earlier rows of its own key.
    """
    w = Window.partitionBy(key).orderBy("ds")
    prev7 = w.rowsBetween(-7, -1)
    prev14 = w.rowsBetween(-14, -1)
    y = F.col("y")
    full7 = F.count(y).over(prev7) == 7
    full14 = F.count(y).over(prev14) == 14
    s7, q7 = F.sum(y).over(prev7), F.sum(y * y).over(prev7)
    # Sample variance from the sum and the sum of squares: for count data both
    # sums are exact integers, so the result does not depend on the order in
    # which a frame's rows are added.
    std7 = F.sqrt(F.greatest(F.lit(0.0), (F.lit(7.0) * q7 - s7 * s7) / F.lit(42.0)))
    feats = panel.select("ds", key, F.col(value).cast("double").alias("y")).select(
        "ds",
        key,
        "y",
        F.lag(y, 1).over(w).alias("lag_1"),
        F.lag(y, 7).over(w).alias("lag_7"),
        F.lag(y, 14).over(w).alias("lag_14"),
        F.when(full7, s7 / F.lit(7.0)).alias("rolling_mean_7"),
        F.when(full7, std7).alias("rolling_std_7"),
        F.when(full14, F.sum(y).over(prev14) / F.lit(14.0)).alias("rolling_mean_14"),
        weekday_monday0("ds").cast("int").alias("day_of_week"),
        F.when(weekday_monday0("ds") >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.month("ds").cast("int").alias("month"),
        F.dayofmonth("ds").cast("int").alias("day_of_month"),
    )
    feats = feats.dropna(subset=["lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_std_7", "rolling_mean_14"])
    return feats.join(key_codes(panel, key), key, "inner").select("ds", key, "y", *FEATURES, "dept_code")


def chronological_split(features: DataFrame, key: str = "department", test_fraction: float = 0.2, min_test: int = 5) -> DataFrame:
    """Per key, the first ``floor(n * (1 - test_fraction))`` rows train, the rest test.

    Keys with fewer than ``min_test`` test rows are left out.
    """
    w = Window.partitionBy(key).orderBy("ds")
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    n_train = F.floor(n.cast("double") * F.lit(1.0 - test_fraction))
    return (
        features.withColumn("_rn", F.row_number().over(w))
        .withColumn("_n", n)
        .withColumn("_ntrain", n_train)
        .filter(F.col("_n") - F.col("_ntrain") >= min_test)
        .withColumn("split", F.when(F.col("_rn") <= F.col("_ntrain"), F.lit("train")).otherwise(F.lit("test")))
        .drop("_rn", "_n", "_ntrain")
    )


def holdout_split(features: DataFrame, holdout_days: int = 21, check: bool = True) -> DataFrame:
    """The last ``holdout_days`` days over all keys are test, earlier days train.

    With ``check`` both sides are counted once (a one-row aggregate) and an
    empty side raises :class:`NotEnoughHistoryError`.
    """
    cutoff = features.agg(F.date_sub(F.max("ds"), holdout_days - 1).alias("_cutoff"))
    out = (
        features.crossJoin(one_row(cutoff))
        .withColumn("split", F.when(F.col("ds") >= F.col("_cutoff"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_cutoff")
    )
    if check:
        sides = out.agg(
            F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
        ).first()
        if sides is None or sides["train"] == 0 or sides["test"] == 0:
            raise NotEnoughHistoryError(
                f"Not enough history for a {holdout_days}-day hold-out "
                f"(train rows: {0 if sides is None else sides['train']}, test rows: {0 if sides is None else sides['test']})"
            )
    return out


def future_naive_forecast(panel: DataFrame, key: str = "department", value: str = "items", horizon: int = 21, season: int = 7) -> DataFrame:
    """Forecast ``horizon`` days past the shared last day by repeating the last season.

    The value at ``L + k`` equals the value at ``L - season + ((k - 1) mod season) + 1``;
    each of the last ``season`` observed rows explodes into the steps it feeds.
    """
    last = panel.agg(F.max("ds").alias("_last"))
    recent = (
        panel.crossJoin(one_row(last))
        .withColumn("_j", F.datediff(F.col("ds"), F.col("_last")) + F.lit(season))
        .filter(F.col("_j").between(1, min(season, horizon)))
    )
    return recent.select(
        key,
        "_last",
        F.col(value).cast("double").alias("forecast"),
        F.explode(F.sequence(F.col("_j"), F.lit(horizon), F.lit(season))).alias("step"),
    ).select(
        F.date_add(F.col("_last"), F.col("step")).alias("ds"), key, F.col("step").cast("int").alias("step"), "forecast"
    )
