"""Diagnosis of demand and forecasts, readable from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import diagnostics as D
from basketry.operators import marts as M
from basketry.plans import forecast as PF
from basketry.plans.cleaning import cleaned_order_lines


def noise_adjusted_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out days judged by their department's usual noise, beside the fixed percentages."""
    return D.noise_adjusted_anomalies(PF.holdout_rows(spark, source_dir))


def horizon_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the rule-based forecasts for each lead time, over every past origin."""
    return D.horizon_backtest(PF.trim_to_steady_state(spark, source_dir))


def anomaly_root_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products behind each department day of HIGH severity."""
    daily = M.product_daily_demand(cleaned_order_lines(spark, source_dir))
    return D.anomaly_root_causes(daily, PF.steady_state_window(spark, source_dir))


# Reference SQL (DuckDB dialect); the tests compare each query with it.

NOISE_ADJUSTED_ANOMALIES_SQL = PF.PANEL_CTES + """,
noises AS (
  SELECT department, count(*) AS n, stddev_samp(y - lag_7) AS noise FROM hsplit WHERE split = 'train' GROUP BY 1),
tested AS (
  SELECT h.ds, h.department, h.y AS actual, h.lag_7 AS forecast, n.noise,
         CASE WHEN h.lag_7 = 0 THEN CASE WHEN h.y = 0 THEN 0.0 ELSE 100.0 END
              ELSE abs(h.y - h.lag_7) / h.lag_7 * 100.0::DOUBLE END AS deviation_pct,
         CASE WHEN n.noise > 0 THEN abs(h.y - h.lag_7) / n.noise END AS z
  FROM hsplit h LEFT JOIN noises n ON h.department = n.department WHERE h.split = 'test')
SELECT ds, department, actual, forecast, deviation_pct,
       CASE WHEN deviation_pct > 25 THEN 'HIGH' WHEN deviation_pct > 15 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       noise, z,
       CASE WHEN noise IS NULL THEN NULL WHEN noise = 0 THEN CASE WHEN actual = forecast THEN 'LOW' ELSE 'HIGH' END
            WHEN z > 3 THEN 'HIGH' WHEN z > 2 THEN 'MEDIUM' ELSE 'LOW' END AS noise_severity
FROM tested
"""
REPLAYED_CTES = PF.PANEL_CTES + """,
origins AS (
  SELECT t.department, t.ds AS origin, avg(p.items) AS flat
  FROM trimmed t JOIN trimmed p ON p.department = t.department AND p.ds BETWEEN t.ds - 6 AND t.ds, steady w
  WHERE t.ds BETWEEN w.start_ds + 6 AND w.end_ds - 21 GROUP BY 1, 2),
ahead AS (
  SELECT o.department, (a.ds - o.origin)::INTEGER AS step, a.items AS actual, o.flat, r.items AS repeated
  FROM origins o JOIN trimmed a ON a.department = o.department AND a.ds BETWEEN o.origin + 1 AND o.origin + 21
  JOIN trimmed r ON r.department = o.department AND r.ds = o.origin - 6 + ((a.ds - o.origin - 1) % 7)::INTEGER),
replayed AS (SELECT department, 'repeat_week' AS model, step, actual, repeated AS forecast FROM ahead
             UNION ALL SELECT department, 'flat_mean_7', step, actual, flat FROM ahead)"""
HORIZON_BACKTEST_SQL = REPLAYED_CTES + """
SELECT department, model, step, count(*) AS n, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse,
       100.0::DOUBLE * avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM replayed GROUP BY 1, 2, 3
"""
ANOMALY_ROOT_CAUSES_SQL = PF.PANEL_CTES + """,
sold AS (SELECT est_order_date AS ds, department_name AS department, product_id, count(*) AS items
         FROM clean_lines, steady WHERE est_order_date BETWEEN start_ds AND end_ds GROUP BY 1, 2, 3),
compared AS (
  SELECT coalesce(a.ds, b.ds + 7) AS ds, coalesce(a.department, b.department) AS department,
         coalesce(a.product_id, b.product_id) AS product_id,
         coalesce(a.items, 0) AS actual, coalesce(b.items, 0) AS week_before
  FROM sold a FULL JOIN sold b ON a.product_id = b.product_id AND a.ds = b.ds + 7),
far AS (
  SELECT ds, department, (sum(actual) - sum(week_before))::BIGINT AS department_change
  FROM compared, steady WHERE ds BETWEEN start_ds + 7 AND end_ds GROUP BY 1, 2
  HAVING CASE WHEN sum(week_before) = 0 THEN sum(actual) > 0
              ELSE abs(sum(actual) - sum(week_before)) / sum(week_before) * 100.0::DOUBLE > 25 END)
SELECT ds, department, product_id, actual, week_before, actual - week_before AS change, department_change,
       100.0::DOUBLE * (actual - week_before) / department_change AS share_pct,
       rank() OVER (PARTITION BY ds, department
                    ORDER BY 100.0::DOUBLE * (actual - week_before) / department_change DESC)::INTEGER AS driver_rank
FROM compared JOIN far USING (ds, department) WHERE actual <> week_before
"""
