"""Customers: how soon they buy again, and how many are active; readable from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import customers as C
from basketry.plans.cleaning import cleaned_order_lines
from basketry.plans.cleaning_sql import CLEAN_LAYER_CTES
from basketry.plans.stages import materialized

#: Blocks of up to 256 days are stored; longer spans take several of them.
BLOCK_LEVELS = 9


def reorder_waiting_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers take to rebuy each product, counting those who haven't yet."""
    return C.reorder_waiting_times(cleaned_order_lines(spark, source_dir))


def daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored customer summaries, one for each department and day."""
    return materialized(spark, source_dir, "daily_customers", lambda: C.daily_customers(cleaned_order_lines(spark, source_dir)))


def customer_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored summaries of longer blocks of days, made from the daily ones."""
    return materialized(spark, source_dir, "customer_blocks", lambda: C.day_blocks(daily_customers(spark, source_dir), BLOCK_LEVELS))


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different customers of the last day, week, four weeks, quarter and year, on every day."""
    return C.active_customers(daily_customers(spark, source_dir), customer_blocks(spark, source_dir), BLOCK_LEVELS)


# Reference SQL (DuckDB dialect); the tests compare the query with it.

REORDER_WAITING_TIMES_SQL = CLEAN_LAYER_CTES + """
, purchases AS (SELECT DISTINCT user_id, product_id, est_order_date AS day FROM clean_lines),
watched AS (SELECT user_id, max(day) AS last_day FROM purchases GROUP BY 1),
waits AS (
  SELECT product_id, lead(day) OVER (PARTITION BY user_id, product_id ORDER BY day) IS NOT NULL AS again,
         (coalesce(lead(day) OVER (PARTITION BY user_id, product_id ORDER BY day), last_day) - day)::INTEGER AS days
  FROM purchases JOIN watched USING (user_id)),
events AS (SELECT product_id, days, count(*) AS reorders FROM waits WHERE again GROUP BY 1, 2),
risks AS (
  SELECT e.product_id, e.days, count(*) AS at_risk, any_value(e.reorders) AS reorders
  FROM events e JOIN waits w ON w.product_id = e.product_id AND w.days >= e.days GROUP BY 1, 2)
SELECT product_id, days, at_risk, reorders,
       product(1.0::DOUBLE - reorders / at_risk) OVER (PARTITION BY product_id ORDER BY days) AS not_reordered
FROM risks
"""
