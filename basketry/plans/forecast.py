"""Forecasting stage over the department demand panel, readable from a source folder.

The panel flows department_daily_demand -> complete_daily_series ->
steady_state_window / trim -> demand_features -> splits -> forecasts ->
scores -> anomalies.  Functions with ``(spark, source_dir)`` rebuild the
chain lazily from the raw exports; the ``*_from`` variants take a panel or
feature frame so that jobs can reuse a materialised intermediate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import anomaly as A
from basketry.operators import evaluation as E
from basketry.operators import marts as M
from basketry.operators import panels as PN
from basketry.operators import timeseries as TS
from basketry.plans.cleaning import cleaned_order_lines
from basketry.plans.cleaning_sql import CLEAN_LAYER_CTES
from basketry.plans.marts import department_daily_demand
from basketry.plans.stages import materialized

# Department shown by the single-department lookups when none is given.
DEFAULT_DEPARTMENT = "greengrocer"


def complete_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filled department panel, written once per application (a stage boundary)."""
    return materialized(
        spark,
        source_dir,
        "department_panel",
        lambda: TS.complete_daily_series(department_daily_demand(spark, source_dir).select("ds", "department", "items")),
    )


def steady_state_window(spark: SparkSession, source_dir: str, min_share: float = 0.5) -> DataFrame:
    return TS.steady_state_window(complete_daily_series(spark, source_dir), min_share=min_share)


def trim_to_steady_state(spark: SparkSession, source_dir: str, min_share: float = 0.5) -> DataFrame:
    return TS.trim_to_steady_state(complete_daily_series(spark, source_dir), min_share=min_share)


def demand_features(spark: SparkSession, source_dir: str, min_share: float = 0.5) -> DataFrame:
    """Feature rows of the trimmed panel, written once (a stage boundary)."""
    return materialized(
        spark,
        source_dir,
        f"department_features_{min_share}",
        lambda: TS.demand_features(trim_to_steady_state(spark, source_dir, min_share)),
    )


def chronological_split(spark: SparkSession, source_dir: str, test_fraction: float = 0.2) -> DataFrame:
    return TS.chronological_split(demand_features(spark, source_dir), test_fraction=test_fraction).select(
        "ds", "department", "y", "split"
    )


def holdout_rows(spark: SparkSession, source_dir: str, holdout_days: int = 21, min_share: float = 0.5) -> DataFrame:
    """Feature rows with their hold-out split (all feature columns kept)."""
    return TS.holdout_split(demand_features(spark, source_dir, min_share), holdout_days)


def holdout_split(spark: SparkSession, source_dir: str, holdout_days: int = 21) -> DataFrame:
    return holdout_rows(spark, source_dir, holdout_days).select("ds", "department", "y", "split")


def seasonal_naive_forecast(spark: SparkSession, source_dir: str, holdout_days: int = 21) -> DataFrame:
    return E.baseline_forecast(holdout_rows(spark, source_dir, holdout_days), "lag_7", "seasonal_naive")


def trailing_mean_forecast(spark: SparkSession, source_dir: str, holdout_days: int = 21) -> DataFrame:
    return E.baseline_forecast(holdout_rows(spark, source_dir, holdout_days), "rolling_mean_7", "trailing_mean_7")


def baseline_forecasts(spark: SparkSession, source_dir: str, holdout_days: int = 21) -> DataFrame:
    """Both rule-based baselines over one hold-out split, in the long shape."""
    rows = holdout_rows(spark, source_dir, holdout_days)
    return E.baseline_forecast(rows, "lag_7", "seasonal_naive").unionByName(
        E.baseline_forecast(rows, "rolling_mean_7", "trailing_mean_7")
    )


def future_naive_forecast(spark: SparkSession, source_dir: str, horizon: int = 21) -> DataFrame:
    return TS.future_naive_forecast(trim_to_steady_state(spark, source_dir), horizon=horizon)


def forecast_error_metrics(spark: SparkSession, source_dir: str, zero_rule: str = "skip") -> DataFrame:
    return E.error_metrics(baseline_forecasts(spark, source_dir), zero_rule=zero_rule)


def model_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-department tournament of the two rule-based baselines."""
    return E.tournament(baseline_forecasts(spark, source_dir))


def champion_holdout_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    long = baseline_forecasts(spark, source_dir)
    return E.champion_rows(long, E.tournament(long))


def champion_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.champion_frequency(model_tournament(spark, source_dir))


def pooled_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.pooled_metrics(baseline_forecasts(spark, source_dir))


def global_champion(spark: SparkSession, source_dir: str, candidate: str = "trailing_mean_7") -> DataFrame:
    return E.global_champion(pooled_model_metrics(spark, source_dir), candidate)


def forecast_data_window(spark: SparkSession, source_dir: str, holdout_days: int = 21, min_share: float = 0.5) -> DataFrame:
    panel = complete_daily_series(spark, source_dir)
    window = TS.steady_state_window(panel, min_share=min_share)
    split = TS.holdout_split(TS.demand_features(TS.trim_to_window(panel, window)), holdout_days)
    return data_window(window, split)


def data_window(window: DataFrame, split: DataFrame) -> DataFrame:
    """Steady, training and hold-out date ranges of one forecast run, with row counts."""
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    ranges = split.agg(
        F.min(F.when(is_train, F.col("ds"))).alias("train_start"),
        F.max(F.when(is_train, F.col("ds"))).alias("train_end"),
        F.min(F.when(is_test, F.col("ds"))).alias("test_start"),
        F.max(F.when(is_test, F.col("ds"))).alias("test_end"),
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
    )
    return window.select(F.col("start_ds").alias("steady_start"), F.col("end_ds").alias("steady_end")).crossJoin(
        ranges
    )


def aisle_anomaly_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aisle's demand against the mean of its seven previous days, in the steady range."""
    return PN.aisle_anomaly_scan(M.aisle_daily_demand(cleaned_order_lines(spark, source_dir)), steady_state_window(spark, source_dir))


def product_forecast_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both baselines on every product, ranked by how much the product needs a learned model."""
    return PN.product_forecast_tournament(M.product_daily_demand(cleaned_order_lines(spark, source_dir)), steady_state_window(spark, source_dir))


# -- anomaly scans over the champion evaluation -----------------------------


def anomaly_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.score(champion_holdout_rows(spark, source_dir)).select(
        "department", "ds", "actual", "forecast", "model", "deviation_pct", "severity"
    )


def deviation_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.score(champion_holdout_rows(spark, source_dir)).select(
        "department", "ds", "actual", "forecast", "deviation_pct", "severity"
    )


def latest_status_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.latest_per_department(anomaly_scan(spark, source_dir))


def department_forecast_delta(spark: SparkSession, source_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    return A.forecast_delta(anomaly_scan(spark, source_dir), department)


def high_severity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.high_alerts(latest_status_per_department(spark, source_dir))


def severity_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.severity_frequency(anomaly_scan(spark, source_dir))


def actual_forecast_long(spark: SparkSession, source_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    return A.actual_forecast_long(champion_holdout_rows(spark, source_dir), department)


def alert_evidence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = cleaned_order_lines(spark, source_dir)
    return A.evidence_report(
        high_severity_alerts(spark, source_dir), M.department_kpis(lines), M.department_demand_by_hour(lines)
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the forecasting chain, over the raw
# exports; the tests compare each Spark plan with it.
# ---------------------------------------------------------------------------

PANEL_CTES = CLEAN_LAYER_CTES + """,
daily AS (SELECT est_order_date AS ds, department_name AS department, count(*) AS items
          FROM clean_lines GROUP BY 1, 2),
bounds AS (SELECT min(ds) AS lo, max(ds) AS hi FROM daily),
spine AS (
  SELECT k.department, (b.lo + r.i::INTEGER) AS ds
  FROM (SELECT DISTINCT department FROM daily) k CROSS JOIN bounds b
  CROSS JOIN (SELECT unnest(range(0, (SELECT (hi - lo) + 1 FROM bounds))) AS i) r),
filled AS (
  SELECT s.ds, s.department, coalesce(sum(d.items), 0)::DOUBLE AS items
  FROM spine s LEFT JOIN daily d ON s.ds = d.ds AND s.department = d.department GROUP BY 1, 2),
tot AS (SELECT ds, (ds - DATE '1970-01-01') AS day_no, sum(items) AS total FROM filled GROUP BY 1),
smoothed AS (SELECT ds, avg(total) OVER (ORDER BY day_no RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smooth
             FROM tot),
peak AS (SELECT max(smooth) AS peak FROM smoothed),
steady AS (SELECT min(ds) AS start_ds, max(ds) AS end_ds, max(peak) AS peak
           FROM smoothed, peak WHERE smooth >= 0.5::DOUBLE * peak),
trimmed AS (SELECT f.ds, f.department, f.items FROM filled f, steady w WHERE f.ds BETWEEN w.start_ds AND w.end_ds),
feat0 AS (
  SELECT ds, department, items AS y,
    lag(items, 1) OVER w AS lag_1, lag(items, 7) OVER w AS lag_7, lag(items, 14) OVER w AS lag_14,
    CASE WHEN count(items) OVER w7 = 7 THEN sum(items) OVER w7 / 7.0::DOUBLE END AS rolling_mean_7,
    CASE WHEN count(items) OVER w7 = 7 THEN
      sqrt(greatest(0.0::DOUBLE, (7.0::DOUBLE * sum(items * items) OVER w7 - (sum(items) OVER w7) * (sum(items) OVER w7))
                    / 42.0::DOUBLE)) END AS rolling_std_7,
    CASE WHEN count(items) OVER w14 = 14 THEN sum(items) OVER w14 / 14.0::DOUBLE END AS rolling_mean_14,
    (isodow(ds) - 1)::INTEGER AS day_of_week, CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    month(ds)::INTEGER AS month, day(ds)::INTEGER AS day_of_month
  FROM trimmed
  WINDOW w AS (PARTITION BY department ORDER BY ds),
         w7 AS (PARTITION BY department ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w14 AS (PARTITION BY department ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)),
codes AS (SELECT department, (row_number() OVER (ORDER BY department) - 1)::INTEGER AS dept_code
          FROM (SELECT DISTINCT department FROM trimmed)),
features AS (
  SELECT f.*, c.dept_code FROM feat0 f JOIN codes c ON f.department = c.department
  WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND rolling_mean_7 IS NOT NULL
    AND rolling_std_7 IS NOT NULL AND rolling_mean_14 IS NOT NULL),
cutoff AS (SELECT max(ds) - 20 AS c FROM features),
hsplit AS (SELECT f.*, CASE WHEN f.ds >= cutoff.c THEN 'test' ELSE 'train' END AS split FROM features f, cutoff),
naive AS (SELECT ds, department, y AS actual, lag_7 AS forecast, 'seasonal_naive' AS model
          FROM hsplit WHERE split = 'test'),
tmean AS (SELECT ds, department, y AS actual, rolling_mean_7 AS forecast, 'trailing_mean_7' AS model
          FROM hsplit WHERE split = 'test'),
long_eval AS (SELECT * FROM naive UNION ALL SELECT * FROM tmean),
m_one AS (
  SELECT department, model, sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse,
         100.0::DOUBLE * avg(abs(forecast - actual) / CASE WHEN actual = 0 THEN 1.0::DOUBLE ELSE abs(actual) END) AS mape,
         CASE model WHEN 'trend_weekly' THEN 0 WHEN 'gbt_series' THEN 1 WHEN 'gbt' THEN 2
                    WHEN 'seasonal_naive' THEN 3 WHEN 'trailing_mean_7' THEN 4 ELSE 5 END AS prio
  FROM long_eval WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY 1, 2),
champs AS (SELECT department, arg_min(model, (rmse, prio, model)) AS champion FROM m_one GROUP BY 1),
board AS (
  SELECT m.department, m.model, floor(m.rmse * 100.0::DOUBLE + 0.5) / 100.0::DOUBLE AS rmse,
         floor(m.mape * 10.0::DOUBLE + 0.5) / 10.0::DOUBLE AS mape, c.champion,
         floor(cm.rmse * 100.0::DOUBLE + 0.5) / 100.0::DOUBLE AS champion_rmse
  FROM m_one m JOIN champs c ON m.department = c.department
  JOIN m_one cm ON cm.department = c.department AND cm.model = c.champion),
champion_eval AS (
  SELECT l.department, l.ds, l.actual, l.forecast, l.model
  FROM long_eval l JOIN champs c ON l.department = c.department AND l.model = c.champion),
scan AS (
  SELECT *, CASE WHEN deviation_pct IS NULL THEN NULL WHEN deviation_pct > 25 THEN 'HIGH'
                 WHEN deviation_pct > 15 THEN 'MEDIUM' ELSE 'LOW' END AS severity
  FROM (SELECT *, CASE WHEN actual IS NULL OR forecast IS NULL OR isnan(actual) OR isnan(forecast) THEN NULL
                       WHEN forecast = 0 THEN CASE WHEN actual = 0 THEN 0.0 ELSE 100.0 END
                       ELSE abs(actual - forecast) / forecast * 100.0::DOUBLE END AS deviation_pct
        FROM champion_eval)),
latest AS (
  SELECT department, ds, actual, forecast, deviation_pct, severity FROM (
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY ds DESC) AS rn FROM scan) WHERE rn = 1)
"""

COMPLETE_DAILY_SERIES_SQL = PANEL_CTES + "SELECT ds, department, items FROM filled"
STEADY_STATE_WINDOW_SQL = PANEL_CTES + "SELECT start_ds, end_ds, peak FROM steady"
TRIM_TO_STEADY_STATE_SQL = PANEL_CTES + "SELECT ds, department, items FROM trimmed"
DEMAND_FEATURES_SQL = PANEL_CTES + (
    "SELECT ds, department, y, lag_1, lag_7, lag_14, rolling_mean_7, rolling_std_7, rolling_mean_14, "
    "day_of_week, is_weekend, month, day_of_month, dept_code FROM features"
)
CHRONOLOGICAL_SPLIT_SQL = PANEL_CTES + """
, numbered AS (SELECT ds, department, y, row_number() OVER (PARTITION BY department ORDER BY ds) AS rn,
                      count(*) OVER (PARTITION BY department) AS n FROM features)
SELECT ds, department, y, CASE WHEN rn <= floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM numbered WHERE n - floor(n * 0.8::DOUBLE) >= 5
"""
HOLDOUT_SPLIT_SQL = PANEL_CTES + "SELECT ds, department, y, split FROM hsplit"
SEASONAL_NAIVE_FORECAST_SQL = PANEL_CTES + "SELECT ds, department, actual, forecast, model FROM naive"
TRAILING_MEAN_FORECAST_SQL = PANEL_CTES + "SELECT ds, department, actual, forecast, model FROM tmean"
FUTURE_NAIVE_FORECAST_SQL = PANEL_CTES + """
, last_day AS (SELECT max(ds) AS l FROM trimmed),
steps AS (SELECT unnest(range(1, 22)) AS k)
SELECT (ld.l + s.k::INTEGER) AS ds, t.department, s.k::INTEGER AS step, t.items AS forecast
FROM steps s CROSS JOIN last_day ld
JOIN trimmed t ON t.ds = ld.l - 7 + ((s.k - 1) % 7)::INTEGER + 1
"""
FORECAST_ERROR_METRICS_SQL = PANEL_CTES + """
SELECT department, model, count(*) AS n, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse,
       100.0::DOUBLE * avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM long_eval WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY 1, 2
"""
MODEL_TOURNAMENT_SQL = PANEL_CTES + "SELECT department, model, rmse, mape, champion, champion_rmse FROM board"
CHAMPION_HOLDOUT_ROWS_SQL = PANEL_CTES + "SELECT department, ds, actual, forecast, model FROM champion_eval"
CHAMPION_FREQUENCY_SQL = PANEL_CTES + (
    "SELECT champion AS model, count(DISTINCT department) AS departments FROM board GROUP BY 1"
)
POOLED_MODEL_METRICS_SQL = PANEL_CTES + """
, scored AS (SELECT * FROM long_eval WHERE forecast IS NOT NULL AND actual IS NOT NULL)
SELECT department, model, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse,
       100.0::DOUBLE * avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM scored GROUP BY 1, 2
UNION ALL
SELECT 'ALL' AS department, model, avg(abs(forecast - actual)),
       sqrt(avg((forecast - actual) * (forecast - actual))),
       100.0::DOUBLE * avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END)
FROM scored GROUP BY 2
"""
GLOBAL_CHAMPION_SQL = PANEL_CTES + """
, pooled AS (SELECT model, sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse
             FROM long_eval WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY 1),
w AS (SELECT CASE WHEN b.rmse IS NULL OR (c.rmse IS NOT NULL AND c.rmse <= b.rmse) THEN 'trailing_mean_7'
                  ELSE 'seasonal_naive' END AS winner
      FROM (SELECT max(rmse) FILTER (WHERE model = 'trailing_mean_7') AS rmse FROM pooled) c,
           (SELECT max(rmse) FILTER (WHERE model = 'seasonal_naive') AS rmse FROM pooled) b)
SELECT model, rmse, model = winner AS is_champion FROM pooled, w
"""
FORECAST_DATA_WINDOW_SQL = PANEL_CTES + """
SELECT s.start_ds AS steady_start, s.end_ds AS steady_end,
       min(ds) FILTER (WHERE split = 'train') AS train_start, max(ds) FILTER (WHERE split = 'train') AS train_end,
       min(ds) FILTER (WHERE split = 'test') AS test_start, max(ds) FILTER (WHERE split = 'test') AS test_end,
       count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM hsplit, steady s GROUP BY 1, 2
"""
ANOMALY_SCAN_SQL = PANEL_CTES + (
    "SELECT department, ds, actual, forecast, model, deviation_pct, severity FROM scan"
)
DEVIATION_SEVERITY_SQL = PANEL_CTES + (
    "SELECT department, ds, actual, forecast, deviation_pct, severity FROM scan"
)
SEVERITY_FREQUENCY_SQL = PANEL_CTES + "SELECT severity, count(*) AS rows FROM scan GROUP BY 1"
LATEST_STATUS_PER_DEPARTMENT_SQL = PANEL_CTES + (
    "SELECT * FROM latest ORDER BY deviation_pct DESC NULLS LAST, department"
)
DEPARTMENT_FORECAST_DELTA_SQL = PANEL_CTES + (
    f"SELECT * FROM latest WHERE department = '{DEFAULT_DEPARTMENT}'"
)
ACTUAL_FORECAST_LONG_SQL = PANEL_CTES + f"""
SELECT ds, 'actual' AS series, actual AS units FROM champion_eval WHERE department = '{DEFAULT_DEPARTMENT}'
UNION ALL
SELECT ds, 'forecast' AS series, forecast AS units FROM champion_eval WHERE department = '{DEFAULT_DEPARTMENT}'
"""
