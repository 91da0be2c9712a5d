"""Plans for the time after the data ends, readable from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import hierarchy as H
from basketry.operators import marts as M
from basketry.operators import outlook as O
from basketry.operators import shifts as S
from basketry.plans import forecast as PF
from basketry.plans.cleaning import cleaned_order_lines
from basketry.plans.diagnostics import REPLAYED_CTES


def coherent_demand_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three weeks of demand for every product, aisle and department, adding up on all levels."""
    return H.coherent_plan(cleaned_order_lines(spark, source_dir), PF.steady_state_window(spark, source_dir))


def forecast_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three weeks of demand for each department, with ranges of stated hit rates."""
    return O.forecast_ranges(PF.trim_to_steady_state(spark, source_dir))


def hourly_demand_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand of each department for every hour of the next week."""
    return O.hourly_demand_plan(cleaned_order_lines(spark, source_dir), PF.steady_state_window(spark, source_dir))


def slow_seller_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts from size and spacing of sales, compared with each product's better baseline."""
    daily = M.product_daily_demand(cleaned_order_lines(spark, source_dir))
    found = O.slow_seller_forecast(daily, PF.steady_state_window(spark, source_dir))
    champions = PF.product_forecast_tournament(spark, source_dir).select("product_id", "champion_rmse")
    return found.join(champions, "product_id").selectExpr("product_id", "selling_days", "size", "gap", "forecast", "rmse", "champion_rmse", "rmse < champion_rmse AS better")


def demand_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a product's demand moved to a lasting new level."""
    return S.demand_level_shifts(M.product_daily_demand(cleaned_order_lines(spark, source_dir)), PF.steady_state_window(spark, source_dir))


# Reference SQL (DuckDB dialect); the tests compare each query with it.

FORECAST_RANGES_SQL = REPLAYED_CTES + """,
rated AS (
  SELECT department, step, model, floor(sqrt(avg((forecast - actual) * (forecast - actual))) * 1000000.0 + 0.5) AS rmse,
         list_sort(list(abs(forecast - actual))) AS errors
  FROM replayed GROUP BY 1, 2, 3),
best AS (SELECT * FROM rated QUALIFY row_number() OVER (PARTITION BY department, step ORDER BY rmse, model DESC) = 1),
ends AS (SELECT department, t.ds, items FROM trimmed t, steady w WHERE t.ds > w.end_ds - 7),
ahead7 AS (
  SELECT b.department, b.step, b.model, b.errors, w.end_ds + b.step AS ds,
         CASE b.model WHEN 'flat_mean_7' THEN (SELECT avg(items) FROM ends e WHERE e.department = b.department)
              ELSE (SELECT items FROM ends e WHERE e.department = b.department AND e.ds = w.end_ds - 6 + (b.step - 1) % 7) END AS forecast
  FROM best b, steady w),
ranged AS (
  SELECT *, errors[ceil(hit_rate * (len(errors) + 1) / 100.0)::INTEGER] AS margin
  FROM ahead7 CROSS JOIN (SELECT unnest([80, 90, 95])::INTEGER AS hit_rate))
SELECT department, step, hit_rate, ds, model, forecast, margin,
       CASE WHEN margin IS NOT NULL THEN greatest(0.0, forecast - margin) END AS low, forecast + margin AS high
FROM ranged
"""
HOURLY_DEMAND_PLAN_SQL = PF.PANEL_CTES + """,
hours AS (SELECT (w.start_ds + (i // 24)::INTEGER) AS ds, (i % 24)::INTEGER AS order_hour, i AS hour_no
          FROM steady w, unnest(range(0, (SELECT 24 * (end_ds - start_ds + 1) FROM steady))) AS r(i)),
sold AS (SELECT department_name AS department, est_order_date AS ds, order_hour, count(*) AS items FROM clean_lines GROUP BY 1, 2, 3),
series AS (
  SELECT d.department, h.ds, h.order_hour, h.hour_no, coalesce(s.items, 0) AS y
  FROM (SELECT DISTINCT department FROM sold) d CROSS JOIN hours h
  LEFT JOIN sold s ON s.department = d.department AND s.ds = h.ds AND s.order_hour = h.order_hour),
means AS (SELECT department, avg(y) AS m, count(*) AS n FROM series GROUP BY 1),
usual AS (SELECT s.department, isodow(ds) AS dow, order_hour, avg(y) - min(m) AS w FROM series s JOIN means USING (department) GROUP BY 1, 2, 3),
levels AS (
  SELECT s.department, min(m) * 0.99 ** min(n) + sum(0.01 * 0.99 ** (n - 1 - hour_no) * (y - w)) AS level
  FROM series s JOIN means m USING (department)
  JOIN usual u ON u.department = s.department AND u.dow = isodow(s.ds) AND u.order_hour = s.order_hour GROUP BY 1)
SELECT (w.end_ds + k::INTEGER) AS ds, u.order_hour, u.department, greatest(0.0, l.level + u.w) AS forecast
FROM steady w, unnest(range(1, 8)) AS r(k), usual u JOIN levels l ON l.department = u.department
WHERE u.dow = isodow(w.end_ds + k::INTEGER)
"""
