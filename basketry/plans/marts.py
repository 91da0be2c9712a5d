"""Marts over the cleaned layer, each readable straight from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import marts as M
from basketry.operators import sketches as S
from basketry.plans.cleaning import build_clean_layer_frames, cleaned_order_lines, cleaned_orders
from basketry.plans.cleaning_sql import CLEAN_LAYER_CTES
from basketry.session import new_run_id


def department_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.department_daily_demand(cleaned_order_lines(spark, source_dir))


def aisle_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.aisle_daily_demand(cleaned_order_lines(spark, source_dir))


def product_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.product_daily_demand(cleaned_order_lines(spark, source_dir))


def department_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.department_kpis(cleaned_order_lines(spark, source_dir))


def aisle_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.aisle_kpis(cleaned_order_lines(spark, source_dir))


def department_volume_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.department_volume_share(cleaned_order_lines(spark, source_dir))


def reorder_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.reorder_rate_by_department(cleaned_order_lines(spark, source_dir))


def reorder_interval_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.reorder_interval_by_department(cleaned_order_lines(spark, source_dir))


def peak_order_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.peak_order_hours(cleaned_orders(spark, source_dir))


def basket_size_by_dow(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.basket_size_by_dow(cleaned_order_lines(spark, source_dir))


def department_demand_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.department_demand_by_hour(cleaned_order_lines(spark, source_dir))


def department_demand_by_dow(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.department_demand_by_dow(cleaned_order_lines(spark, source_dir))


def dow_demand_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dow_demand_pivot(cleaned_order_lines(spark, source_dir))


def overview_kpis(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    layer = build_clean_layer_frames(spark, source_dir)
    return M.overview_kpis(layer.kept_orders, layer.order_lines.kept, run_id or new_run_id())


def headline_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    layer = build_clean_layer_frames(spark, source_dir)
    return M.headline_counts(layer.kept_orders, layer.order_lines.kept, layer.departments.kept)


def top_products_by_department(spark: SparkSession, source_dir: str, top_n: int = 3) -> DataFrame:
    return M.top_products_by_department(cleaned_order_lines(spark, source_dir), top_n)


def series_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.series_profile(department_daily_demand(spark, source_dir))


def forecast_series_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.series_keys(department_daily_demand(spark, source_dir))


def approx_reorder_interval_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.reorder_interval_quantiles(cleaned_order_lines(spark, source_dir))


def approx_department_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.department_customers(cleaned_order_lines(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.heavy_hitter_products(cleaned_order_lines(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the marts, over the raw exports; used by
# the tests to check the Spark plans value by value.  Ratios use the same
# double formula as ``round_half_up`` so both engines agree to the bit.
# ---------------------------------------------------------------------------


def _r2(expr: str) -> str:
    return f"(floor(({expr}) * 100.0::DOUBLE + 0.5) / 100.0::DOUBLE)"


def _pct(part: str, whole: str) -> str:
    return f"(100.0::DOUBLE * ({part}) / ({whole}))"


DEPARTMENT_DAILY_DEMAND_SQL = CLEAN_LAYER_CTES + """
SELECT est_order_date AS ds, department_name AS department, count(*) AS items,
       count(DISTINCT order_id) AS orders, sum(reordered)::BIGINT AS reordered_items
FROM clean_lines GROUP BY 1, 2
"""

AISLE_DAILY_DEMAND_SQL = CLEAN_LAYER_CTES + """
SELECT est_order_date AS ds, aisle_id, min(aisle_name) AS aisle_name, count(*) AS items,
       count(DISTINCT order_id) AS orders, sum(reordered)::BIGINT AS reordered_items
FROM clean_lines GROUP BY 1, 2
"""

PRODUCT_DAILY_DEMAND_SQL = CLEAN_LAYER_CTES + """
SELECT est_order_date AS ds, product_id, min(department_name) AS department_name, count(*) AS items,
       sum(reordered)::BIGINT AS reordered_items
FROM clean_lines GROUP BY 1, 2
"""

DEPARTMENT_KPIS_SQL = CLEAN_LAYER_CTES + f"""
, g AS (
  SELECT department_name AS department, count(*) AS item_volume, count(DISTINCT order_id) AS orders,
         count(DISTINCT product_id) AS products_sold, sum(reordered)::BIGINT AS reordered_items,
         avg(days_since_prior) AS avg_gap, median(days_since_prior)::DOUBLE AS median_days_between_orders
  FROM clean_lines GROUP BY 1),
t AS (SELECT count(*) AS total FROM clean_lines)
SELECT department, item_volume, orders, products_sold, reordered_items, median_days_between_orders,
       {_r2(_pct("item_volume", "total"))} AS volume_share_pct,
       {_r2(_pct("reordered_items", "item_volume"))} AS reorder_rate_pct,
       {_r2("avg_gap")} AS avg_days_between_orders
FROM g, t
"""

AISLE_KPIS_SQL = CLEAN_LAYER_CTES + f"""
, g AS (
  SELECT aisle_id, min(aisle_name) AS aisle_name, min(department_name) AS department_name,
         count(*) AS item_volume, count(DISTINCT order_id) AS orders,
         count(DISTINCT product_id) AS products_sold, sum(reordered)::BIGINT AS reordered_items,
         avg(days_since_prior) AS avg_gap, median(days_since_prior)::DOUBLE AS median_days_between_orders
  FROM clean_lines GROUP BY 1),
t AS (SELECT count(*) AS total FROM clean_lines)
SELECT aisle_id, aisle_name, department_name, item_volume, orders, products_sold, reordered_items,
       {_r2(_pct("item_volume", "total"))} AS volume_share_pct,
       {_r2(_pct("reordered_items", "item_volume"))} AS reorder_rate_pct,
       {_r2("avg_gap")} AS avg_days_between_orders, median_days_between_orders
FROM g, t
"""

DEPARTMENT_VOLUME_SHARE_SQL = CLEAN_LAYER_CTES + f"""
, g AS (SELECT department_name, count(*) AS item_volume FROM clean_lines GROUP BY 1),
t AS (SELECT count(*) AS total FROM clean_lines)
SELECT department_name, item_volume, {_r2(_pct("item_volume", "total"))} AS volume_share_pct
FROM g, t ORDER BY item_volume DESC, department_name
"""

REORDER_RATE_BY_DEPARTMENT_SQL = CLEAN_LAYER_CTES + f"""
SELECT department_name, count(*) AS total_item_orders, sum(reordered)::BIGINT AS total_reorders,
       {_r2(_pct("sum(reordered)", "count(*)"))} AS reorder_rate_pct
FROM clean_lines GROUP BY 1
"""

REORDER_INTERVAL_BY_DEPARTMENT_SQL = CLEAN_LAYER_CTES + f"""
SELECT department_name, {_r2("avg(days_since_prior)")} AS avg_days_between_orders,
       {_r2("median(days_since_prior)::DOUBLE")} AS median_days_between_orders
FROM clean_lines WHERE days_since_prior IS NOT NULL GROUP BY 1
"""

PEAK_ORDER_HOURS_SQL = CLEAN_LAYER_CTES + f"""
, g AS (SELECT order_hour, count(*) AS total_orders FROM kept_orders GROUP BY 1),
t AS (SELECT count(*) AS total FROM kept_orders)
SELECT order_hour, total_orders, {_r2(_pct("total_orders", "total"))} AS pct_of_total FROM g, t ORDER BY 1
"""

_DAY_NAME_CASE = (
    "CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' "
    "WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END"
)

BASKET_SIZE_BY_DOW_SQL = CLEAN_LAYER_CTES + f"""
SELECT order_dow, {_DAY_NAME_CASE} AS day_name, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_items, {_r2("count(*) / count(DISTINCT order_id)")} AS avg_basket_size
FROM clean_lines GROUP BY 1 ORDER BY 1
"""

DEPARTMENT_DEMAND_BY_HOUR_SQL = CLEAN_LAYER_CTES + """
SELECT department_name AS department, order_hour, count(*) AS items FROM clean_lines GROUP BY 1, 2
"""

DEPARTMENT_DEMAND_BY_DOW_SQL = CLEAN_LAYER_CTES + f"""
SELECT department_name AS department, order_dow, count(*) AS items, {_DAY_NAME_CASE} AS day_name
FROM clean_lines GROUP BY 1, 2
"""

DOW_DEMAND_PIVOT_SQL = CLEAN_LAYER_CTES + """
SELECT department_name,
       count(*) FILTER (WHERE order_dow = 0) AS sun, count(*) FILTER (WHERE order_dow = 1) AS mon,
       count(*) FILTER (WHERE order_dow = 2) AS tue, count(*) FILTER (WHERE order_dow = 3) AS wed,
       count(*) FILTER (WHERE order_dow = 4) AS thu, count(*) FILTER (WHERE order_dow = 5) AS fri,
       count(*) FILTER (WHERE order_dow = 6) AS sat, count(*) AS total_demand
FROM clean_lines GROUP BY 1
"""

HEADLINE_COUNTS_SQL = CLEAN_LAYER_CTES + f"""
SELECT (SELECT count(*) FROM kept_orders) AS total_orders,
       (SELECT count(*) FROM clean_lines) AS total_lines,
       (SELECT count(*) FROM clean_departments) AS departments,
       {_r2("(SELECT count(*) FROM clean_lines) / (SELECT count(DISTINCT order_id) FROM clean_lines)")}
         AS avg_lines_per_order
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = CLEAN_LAYER_CTES + """
, c AS (SELECT department_name AS department, product_name, count(*) AS order_count
        FROM clean_lines GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY department ORDER BY order_count DESC)::INTEGER AS rank FROM c)
SELECT department, product_name, order_count, rank FROM r WHERE rank <= 3
"""

SERIES_PROFILE_SQL = CLEAN_LAYER_CTES + """
, d AS (SELECT est_order_date AS ds, department_name AS department FROM clean_lines GROUP BY 1, 2)
SELECT min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT department) AS series, count(*) AS rows FROM d
"""

FORECAST_SERIES_KEYS_SQL = CLEAN_LAYER_CTES + """
SELECT DISTINCT department_name AS department FROM clean_lines ORDER BY 1
"""

APPROX_TOP_PRODUCTS_SQL = CLEAN_LAYER_CTES + """
, c AS (SELECT product_id, min(product_name) AS product_name, count(*) AS est_lines FROM clean_lines GROUP BY 1)
SELECT * FROM c WHERE est_lines >= 0.01::DOUBLE * (SELECT count(*) FROM clean_lines)
"""
