"""Quality checks of the cleaned layer and the marts, read from a source folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import marts as M
from basketry.operators import quality as Q
from basketry.plans.cleaning import CleanLayer, build_clean_layer_frames, entity_counts
from basketry.plans.cleaning_sql import CLEAN_LAYER_CTES
from basketry.session import new_run_id
from basketry.sources.store import TableStore


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the cleaned orders and lines breaking each named constraint (all 0 when clean)."""
    layer = build_clean_layer_frames(spark, source_dir)
    return Q.constraint_counts(layer.kept_orders, "orders", Q.order_constraints()).unionByName(
        Q.constraint_counts(layer.order_lines.kept, "order_lines", Q.line_constraints())
    )


def silver_checks_from(layer: CleanLayer, min_orders: int = 3_000_000, max_quarantine_pct: float = 0.1) -> DataFrame:
    return Q.silver_checks(
        entity_counts(layer),
        layer.kept_orders,
        layer.order_lines.kept,
        layer.departments.kept,
        layer.aisles.kept,
        min_orders=min_orders,
        max_quarantine_pct=max_quarantine_pct,
    )


def stored_silver_checks(store: TableStore, min_orders: int = 3_000_000, max_quarantine_pct: float = 0.1) -> DataFrame:
    """The checks of the cleaned layer from the landed, cleaned and quarantined tables of a store."""
    raw = {"orders": ["shop_orders"], "order_lines": ["order_lines_prior", "order_lines_train"]}
    clean = {e: store.read("clean", e) for e in ("departments", "aisles", "products", "orders", "order_lines")}
    tables = [(e, "raw", store.read("raw", t)) for e in clean for t in raw.get(e, [e])]
    tables += [(e, "kept", df) for e, df in clean.items()]
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(e).alias("entity"), F.lit(side).alias("side"), "n") for e, side, df in tables]
    parts.append(store.read("clean", "quarantine").select("entity", F.lit("quarantined").alias("side"), F.lit(1).cast("long").alias("n")))
    rows = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0)).alias(side)
    counts = reduce(DataFrame.unionByName, parts).groupBy("entity").agg(rows("raw"), rows("kept"), rows("quarantined"))
    return Q.silver_checks(
        counts, clean["orders"], clean["order_lines"], clean["departments"], clean["aisles"],
        min_orders=min_orders, max_quarantine_pct=max_quarantine_pct,
    )


def silver_checks(
    spark: SparkSession, source_dir: str, min_orders: int = 3_000_000, max_quarantine_pct: float = 0.1
) -> DataFrame:
    return silver_checks_from(build_clean_layer_frames(spark, source_dir), min_orders, max_quarantine_pct)


def gold_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = build_clean_layer_frames(spark, source_dir).order_lines.kept
    return Q.gold_checks(
        M.department_daily_demand(lines), M.department_kpis(lines), M.top_products_by_department(lines), lines
    )


def quarantine_summary_from(quarantine: DataFrame, run_id: str) -> DataFrame:
    return quarantine.groupBy("entity", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        "entity", "reason", "rows", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("checked_at")
    )


def quarantine_summary(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Rejected rows per entity and reason for one run of the cleaning stage."""
    run_id = run_id or new_run_id()
    return quarantine_summary_from(build_clean_layer_frames(spark, source_dir).quarantine(run_id), run_id)


CONSTRAINT_VIOLATIONS_SQL = CLEAN_LAYER_CTES + """
SELECT 'orders' AS table_name, 'valid_order_dow' AS constraint_name,
       count(*) FILTER (WHERE NOT coalesce(order_dow BETWEEN 0 AND 6, true)) AS violations FROM kept_orders
UNION ALL SELECT 'orders', 'valid_order_hour', count(*) FILTER (WHERE NOT coalesce(order_hour BETWEEN 0 AND 23, true))
FROM kept_orders
UNION ALL SELECT 'orders', 'valid_days_since_prior',
  count(*) FILTER (WHERE NOT coalesce(days_since_prior IS NULL OR days_since_prior BETWEEN 0 AND 30, true))
FROM kept_orders
UNION ALL SELECT 'orders', 'positive_order_number', count(*) FILTER (WHERE NOT coalesce(order_number >= 1, true))
FROM kept_orders
UNION ALL SELECT 'order_lines', 'valid_reordered', count(*) FILTER (WHERE NOT coalesce(reordered IN (0, 1), true))
FROM clean_lines
UNION ALL SELECT 'order_lines', 'positive_cart_position',
  count(*) FILTER (WHERE NOT coalesce(add_to_cart_order >= 1, true)) FROM clean_lines
"""
