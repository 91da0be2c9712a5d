"""Scoring forecasts: error metrics, per-key tournaments and the pooled champion.

Forecast rows are long: ``(department, ds, actual, forecast, model)``.  Every
metric is an aggregation (partial aggregation before the shuffle), and the
champion is picked with ``min_by`` over per-(key, model) rows, never by
collecting forecasts to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import round_half_up

# Tie-break order when two models have the same unrounded RMSE.
MODEL_PRIORITY = ("trend_weekly", "gbt_series", "gbt", "seasonal_naive", "trailing_mean_7")

LONG_COLUMNS = ["ds", "department", "actual", "forecast", "model"]


def baseline_forecast(split_rows: DataFrame, forecast_col: str, model: str, key: str = "department") -> DataFrame:
    """Test rows of a split, forecast by one of the row's own backward-looking features."""
    return split_rows.filter(F.col("split") == "test").select(
        "ds",
        F.col(key).alias("department"),
        F.col("y").alias("actual"),
        F.col(forecast_col).cast("double").alias("forecast"),
        F.lit(model).alias("model"),
    )


def _errors(zero_rule: str) -> tuple[Column, Column, Column]:
    e = F.col("forecast") - F.col("actual")
    ae = F.abs(e)
    if zero_rule == "skip":
        ape = F.when(F.col("actual") != 0, ae / F.abs(F.col("actual")))
    elif zero_rule == "one":
        ape = ae / F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.abs(F.col("actual")))
    else:
        raise ValueError(f"zero_rule must be 'skip' or 'one', not {zero_rule!r}")
    return ae, e * e, ape


def _scorable(long: DataFrame) -> DataFrame:
    return long.filter(F.col("forecast").isNotNull() & F.col("actual").isNotNull())


def error_metrics(long: DataFrame, zero_rule: str = "skip", keys: Sequence[str] = ("department", "model")) -> DataFrame:
    """n, MAE, RMSE and MAPE (percent) per group of ``keys``."""
    ae, se, ape = _errors(zero_rule)
    return _scorable(long).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        F.sqrt(F.avg(se)).alias("rmse"),
        (F.lit(100.0) * F.avg(ape)).alias("mape"),
    )


def _priority(model: Column) -> Column:
    expr = F.lit(len(MODEL_PRIORITY))
    for i, name in reversed(list(enumerate(MODEL_PRIORITY))):
        expr = F.when(model == name, F.lit(i)).otherwise(expr)
    return expr


def tournament(long: DataFrame) -> DataFrame:
    """Per department: each model's RMSE (2 places) and MAPE (1 place, zero actuals divide by 1),
    and the champion with the lowest unrounded RMSE, ties by priority then name."""
    m = error_metrics(long, zero_rule="one")
    champs = m.groupBy("department").agg(
        F.min_by(
            F.struct(F.col("model").alias("champion"), round_half_up("rmse").alias("champion_rmse")),
            F.struct(F.col("rmse"), _priority(F.col("model")), F.col("model")),
        ).alias("_c")
    )
    return m.join(champs, "department").select(
        "department",
        "model",
        round_half_up("rmse").alias("rmse"),
        round_half_up("mape", 1).alias("mape"),
        F.col("_c.champion").alias("champion"),
        F.col("_c.champion_rmse").alias("champion_rmse"),
    )


def champion_rows(long: DataFrame, board: DataFrame) -> DataFrame:
    """Forecast rows of each department's champion model, in the long evaluation shape."""
    champs = board.select("department", F.col("champion").alias("model")).distinct()
    return long.join(champs, ["department", "model"], "left_semi").select(
        "department", "ds", "actual", "forecast", "model"
    )


def champion_frequency(board: DataFrame) -> DataFrame:
    return board.groupBy(F.col("champion").alias("model")).agg(F.countDistinct("department").alias("departments"))


def pooled_metrics(long: DataFrame) -> DataFrame:
    """Metrics per (department, model) plus an ``ALL`` row per model over all its rows pooled."""
    ae, se, ape = _errors("skip")
    agg = (
        _scorable(long)
        .rollup("model", "department")
        .agg(
            F.avg(ae).alias("mae"),
            F.sqrt(F.avg(se)).alias("rmse"),
            (F.lit(100.0) * F.avg(ape)).alias("mape"),
            F.grouping("model").alias("_gm"),
            F.grouping("department").alias("_gd"),
        )
    )
    return agg.filter(F.col("_gm") == 0).select(
        F.when(F.col("_gd") == 1, F.lit("ALL")).otherwise(F.col("department")).alias("department"),
        "model",
        "mae",
        "rmse",
        "mape",
    )


def global_champion(pooled: DataFrame, candidate: str, baseline: str = "seasonal_naive") -> DataFrame:
    """The candidate wins when its pooled RMSE is at most the baseline's."""
    rows = pooled.filter((F.col("department") == "ALL") & F.col("model").isin(candidate, baseline)).select(
        "model", "rmse"
    )
    best = rows.agg(
        F.max(F.when(F.col("model") == candidate, F.col("rmse"))).alias("_c"),
        F.max(F.when(F.col("model") == baseline, F.col("rmse"))).alias("_b"),
    ).select(
        F.when(F.col("_b").isNull() | (F.col("_c").isNotNull() & (F.col("_c") <= F.col("_b"))), F.lit(candidate))
        .otherwise(F.lit(baseline))
        .alias("_winner")
    )
    return rows.crossJoin(F.broadcast(best)).select(
        "model", "rmse", (F.col("model") == F.col("_winner")).alias("is_champion")
    )
