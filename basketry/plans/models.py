"""Learned forecasts and the two forecasting jobs (global and per-department).

The global job fits one MLlib boosted model over all departments; the
per-department ("local") job fits trend-weekly and boosted-tree models per
series in parallel with grouped pandas and keeps each department's champion.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import anomaly as A
from basketry.operators import evaluation as E
from basketry.operators import marts as M
from basketry.operators import models as ML
from basketry.operators import timeseries as TS
from basketry.plans import forecast as PF
from basketry.plans.cleaning import build_clean_layer_frames, random_anchor_order_dates
from basketry.plans.stages import materialized, source_state
from basketry.plans.warehouse import default_store
from basketry.session import new_run_id
from basketry.sources.scratch import stored
from basketry.sources.store import TableStore

_MODEL_LOCK = threading.RLock()
_MODELS: dict[tuple, object] = {}

# The global model always trains on this many partitions, each sorted: trees
# sample rows by partition, so other numbers or orders would give other forecasts.
# A partition holds whole series, one row per day.
TRAINING_PARTITIONS = 8


# -- per-department models on the chronological split --------------------------


def _chronological_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.chronological_split(PF.demand_features(spark, source_dir))


def trend_weekly_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return ML.trend_weekly_forecast(_chronological_rows(spark, source_dir))


def per_series_boosted_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return ML.boosted_series_forecast(_chronological_rows(spark, source_dir))


def future_demand_plan(spark: SparkSession, source_dir: str, horizon: int = 21) -> DataFrame:
    """Each department's demand on the days after the data end, by the model that did best on the last known days.

    Raises ``NotEnoughHistoryError`` when the steady range is shorter than ``horizon`` + 15 days.
    """
    panel = PF.trim_to_steady_state(spark, source_dir)
    shortest = panel.groupBy("department").count().agg(F.min("count")).first()[0] or 0
    if shortest < horizon + 15:
        raise TS.NotEnoughHistoryError(f"Not enough history: {shortest} days, a plan of {horizon} days needs {horizon + 15}")
    return ML.demand_plan(panel, horizon)


# -- the global boosted model ------------------------------------------------------


def in_training_order(train: DataFrame) -> DataFrame:
    """The same rows in the same partitions and order, however they arrive."""
    return train.repartition(TRAINING_PARTITIONS, "department").sortWithinPartitions("department", "ds")


def global_model(spark: SparkSession, source_dir: str, holdout_days: int = 21, min_share: float = 0.5):
    """The fitted global pipeline, trained once for each state of the source folder."""
    key = (source_state(spark, source_dir), holdout_days, min_share)
    with _MODEL_LOCK:
        if key not in _MODELS:
            rows = PF.holdout_rows(spark, source_dir, holdout_days, min_share)
            # Every boosting iteration is a pass over the rows, so they stay cached.
            train = in_training_order(rows.filter(F.col("split") == "train")).cache()
            _MODELS[key] = ML.fit_global_gbt(train)
            train.unpersist()
        return _MODELS[key]


def global_boosted_forecast(spark: SparkSession, source_dir: str, holdout_days: int = 21, min_share: float = 0.5) -> DataFrame:
    test = PF.holdout_rows(spark, source_dir, holdout_days, min_share).filter(F.col("split") == "test")
    return ML.global_gbt_forecast(global_model(spark, source_dir, holdout_days, min_share), test)


def feature_importances(spark: SparkSession, source_dir: str, holdout_days: int = 21, min_share: float = 0.5) -> DataFrame:
    return ML.feature_importances(global_model(spark, source_dir, holdout_days, min_share), spark)


def _global_long(spark: SparkSession, source_dir: str, holdout_days: int, min_share: float = 0.5) -> DataFrame:
    """Naive and global-model forecasts of the hold-out, materialised once (a stage boundary)."""

    def build() -> DataFrame:
        rows = PF.holdout_rows(spark, source_dir, holdout_days, min_share)
        naive = E.baseline_forecast(rows, "lag_7", "seasonal_naive")
        return naive.unionByName(global_boosted_forecast(spark, source_dir, holdout_days, min_share))

    return materialized(spark, source_dir, f"global_long_{holdout_days}_{min_share}", build)


def wide_evaluation(long: DataFrame) -> DataFrame:
    """One row per hold-out (ds, department) with actual and one column per model."""
    return long.groupBy("ds", "department").agg(
        F.max("actual").alias("actual"),
        F.max(F.when(F.col("model") == "seasonal_naive", F.col("forecast"))).alias("seasonal_naive"),
        F.max(F.when(F.col("model") == "gbt", F.col("forecast"))).alias("gbt"),
    )


def global_forecast_job(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    holdout_days: int = 21,
    min_share: float = 0.5,
    run_id: str | None = None,
) -> DataFrame:
    """Fill, trim, featurise, hold out, fit the global model, compare with the baseline, flag anomalies.

    Writes ``forecast_eval``, ``forecast_metrics`` (pooled metrics with the
    champion flag, run id and test range), ``demand_anomalies``,
    ``feature_importances`` and ``forecast_window``; returns the evaluation.
    Raises ``NotEnoughHistoryError`` when a side of the hold-out is empty.
    """
    window = TS.steady_state_window(PF.complete_daily_series(spark, source_dir), min_share=min_share)
    rows = PF.holdout_rows(spark, source_dir, holdout_days, min_share)
    long = _global_long(spark, source_dir, holdout_days, min_share)
    importances = feature_importances(spark, source_dir, holdout_days, min_share)
    return _write_forecast(store or default_store(spark), run_id or new_run_id(), window, rows, long, importances)


def forecast_stored_lines(store: TableStore, holdout_days: int = 21, min_share: float = 0.5, run_id: str | None = None) -> DataFrame:
    """:func:`global_forecast_job` from the stored cleaned lines, without the source exports."""
    daily = M.department_daily_demand(store.read("clean", "order_lines")).select("ds", "department", "items")
    panel = stored(TS.complete_daily_series(daily), "panel")
    window = TS.steady_state_window(panel, min_share=min_share)
    rows = TS.holdout_split(stored(TS.demand_features(TS.trim_to_window(panel, window)), "features"), holdout_days)
    train = in_training_order(rows.filter("split = 'train'")).cache()
    model = ML.fit_global_gbt(train)
    train.unpersist()
    naive = E.baseline_forecast(rows, "lag_7", "seasonal_naive")
    long = stored(naive.unionByName(ML.global_gbt_forecast(model, rows.filter("split = 'test'"))), "evaluation")
    return _write_forecast(store, run_id or new_run_id(), window, rows, long, ML.feature_importances(model, store.spark))


def _write_forecast(store: TableStore, run_id: str, window: DataFrame, rows: DataFrame, long: DataFrame, importances: DataFrame) -> DataFrame:
    """Write the five forecast tables and return the evaluation."""
    evaluation = wide_evaluation(long)
    pooled = E.pooled_metrics(long)
    champion = E.global_champion(pooled, "gbt")
    test_range = rows.filter(F.col("split") == "test").agg(
        F.min("ds").alias("test_start"), F.max("ds").alias("test_end")
    )
    metrics = (
        pooled.join(champion.select("model", "is_champion"), "model", "left")
        .withColumn("is_champion", F.coalesce(F.col("is_champion"), F.lit(False)))
        .crossJoin(test_range)
        .withColumn("run_id", F.lit(run_id))
        .withColumn("trained_at", F.current_timestamp())
    )
    store.write(evaluation, "forecast", "forecast_eval", run_id)
    store.write(metrics, "forecast", "forecast_metrics", run_id)
    store.write(
        A.wide_scan(store.read("forecast", "forecast_eval"), champion.filter("is_champion").select("model")),
        "forecast",
        "demand_anomalies",
        run_id,
    )
    store.write(importances, "forecast", "feature_importances", run_id)
    store.write(PF.data_window(window, rows), "forecast", "forecast_window", run_id)
    return store.read("forecast", "forecast_eval")


def wide_eval_anomalies(spark: SparkSession, source_dir: str, holdout_days: int = 21) -> DataFrame:
    """Anomalies of the wide evaluation against the global champion's column."""
    long = _global_long(spark, source_dir, holdout_days)
    champion = E.global_champion(E.pooled_metrics(long), "gbt")
    return A.wide_scan(wide_evaluation(long), champion.filter("is_champion").select("model"))


# -- the per-department ("local") chain -------------------------------------------


def local_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per (approximate date, department), only days with lines (no filling)."""
    lines = build_clean_layer_frames(spark, source_dir).order_lines.kept.select("order_id", "department_name")
    dates = random_anchor_order_dates(spark, source_dir).select("order_id", "approx_date")
    return (
        lines.join(dates, "order_id")
        .groupBy(F.col("approx_date").alias("ds"), F.col("department_name").alias("department"))
        .agg(F.count(F.lit(1)).cast("double").alias("items"))
    )


def local_feature_frame(spark: SparkSession, source_dir: str, min_share: float = 0.5) -> DataFrame:
    def build() -> DataFrame:
        daily = local_daily_demand(spark, source_dir)
        return TS.demand_features(TS.trim_to_steady_state(daily, min_share=min_share))

    return materialized(spark, source_dir, f"local_features_{min_share}", build)


def local_feature_table(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and write ``daily_department_features`` for the per-department tournament."""
    store = store or default_store(spark)
    run_id = new_run_id()
    store.write(local_feature_frame(spark, source_dir), "local", "daily_department_features", run_id)
    return store.read("local", "daily_department_features")


def _local_long(spark: SparkSession, source_dir: str) -> DataFrame:
    def build() -> DataFrame:
        rows = TS.chronological_split(local_feature_frame(spark, source_dir))
        return ML.trend_weekly_forecast(rows).unionByName(ML.boosted_series_forecast(rows))

    return materialized(spark, source_dir, "local_long", build)


def local_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.tournament(_local_long(spark, source_dir))


def local_model_tournament(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per-department tournament of trend_weekly and gbt_series; returns the champions' hold-out rows.

    Writes the leaderboard and ``department_forecast_evaluation``.
    """
    store = store or default_store(spark)
    run_id = new_run_id()
    long = _local_long(spark, source_dir)
    board = E.tournament(long)
    store.write(board, "local", "model_leaderboard", run_id)
    store.write(E.champion_rows(long, store.read("local", "model_leaderboard")), "local",
                "department_forecast_evaluation", run_id)
    return store.read("local", "department_forecast_evaluation")
