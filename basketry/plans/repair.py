"""Help to mend the sources and to follow refreshes, readable from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import repair as R
from basketry.operators.cleaning import REASON
from basketry.plans.cleaning import build_clean_layer_frames
from basketry.plans.cleaning_sql import CLEAN_LAYER_CTES
from basketry.plans.stages import materialized

LINE_KEYS = ("order_id", "product_id")
# What a cleaned line says itself; its other columns are those of its order and its product.
OWN_COLUMNS = ("add_to_cart_order", "reordered", "source_split")
PART_KEYS = {"lines": LINE_KEYS, "orders": ("order_id",), "products": ("product_id",)}
DEFAULT_CUTOFF = "2024-10-01 00:00:00"


def rejection_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values, alone or combined, with which most order lines are rejected."""
    return R.rejection_patterns(build_clean_layer_frames(spark, source_dir).order_lines.flagged, F.col(REASON).isNotNull())


def product_repair_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aisle and department for each rejected product, from the closest names in the catalogue."""
    layer = build_clean_layer_frames(spark, source_dir)
    lost = layer.order_lines.flagged.filter(F.col(REASON) == "orphan:product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("lost_lines"))
    return R.product_repair_suggestions(layer.products.rejected(), layer.products.kept, lost)


def line_version(spark: SparkSession, source_dir: str, before: str | None = None) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
    """The stored cleaned order lines, from all rows or from those loaded before a time (UTC).

    Beside them come the tables that they consist of, each with its digests: the lines' own columns, and the
    orders and products that give them all others.
    """
    layer = build_clean_layer_frames(spark, source_dir, before=before)
    lines = layer.order_lines.kept
    parts = {"lines": lines.select(*LINE_KEYS, *OWN_COLUMNS), "orders": layer.kept_orders, "products": layer.products.kept}
    return lines, {
        name: (rows, materialized(spark, source_dir, f"{name}_digests_{before}", lambda rows=rows, name=name: R.row_digests(rows, PART_KEYS[name])))
        for name, rows in parts.items()
    }


def refresh_changes(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Cleaned order lines that the rows loaded since ``cutoff`` added, removed or changed.

    Orders and products are compared once each instead of once for every line that shows their columns.
    """
    _, old = line_version(spark, source_dir, cutoff)
    lines, new = line_version(spark, source_dir)
    changes = {name: R.changed_rows(old[name][0], new[name][0], old[name][1], new[name][1], keys) for name, keys in PART_KEYS.items()}
    return R.with_parent_changes(changes["lines"], lines, {"order_id": changes["orders"], "product_id": changes["products"]}, LINE_KEYS)


# Reference SQL (DuckDB dialect); the tests compare the query with it.

REJECTION_PATTERNS_SQL = CLEAN_LAYER_CTES + """
, cube AS (
  SELECT add_to_cart_order AS a, product_id AS p, reordered AS r, source_file AS f, source_split AS s,
         grouping(add_to_cart_order) AS ga, grouping(product_id) AS gp, grouping(reordered) AS gr, grouping(source_file) AS gf,
         grouping(source_split) AS gs, count(*) AS line_rows, count(reason) AS rejected
  FROM line_joined GROUP BY CUBE (add_to_cart_order, product_id, reordered, source_file, source_split)),
total AS (SELECT count(reason) AS n FROM line_joined),
found AS (SELECT cube.*, n FROM cube, total WHERE ga + gp + gr + gf + gs < 5 AND rejected > 0 AND rejected * 1000 >= n AND 2 * rejected >= line_rows)
SELECT concat_ws(', ', CASE WHEN ga = 0 THEN 'add_to_cart_order=' || coalesce(a::VARCHAR, 'null') END,
                 CASE WHEN gp = 0 THEN 'product_id=' || coalesce(p::VARCHAR, 'null') END,
                 CASE WHEN gr = 0 THEN 'reordered=' || coalesce(r::VARCHAR, 'null') END,
                 CASE WHEN gf = 0 THEN 'source_file=' || coalesce(f, 'null') END,
                 CASE WHEN gs = 0 THEN 'source_split=' || s END) AS pattern,
       line_rows, rejected, 100.0::DOUBLE * rejected / line_rows AS rejected_pct, 100.0::DOUBLE * rejected / n AS explained_pct
FROM found x WHERE NOT EXISTS (
  SELECT 1 FROM found y
  WHERE y.ga + y.gp + y.gr + y.gf + y.gs > x.ga + x.gp + x.gr + x.gf + x.gs
    AND (y.ga = 1 OR (x.ga = 0 AND x.a IS NOT DISTINCT FROM y.a)) AND (y.gp = 1 OR (x.gp = 0 AND x.p IS NOT DISTINCT FROM y.p))
    AND (y.gr = 1 OR (x.gr = 0 AND x.r IS NOT DISTINCT FROM y.r)) AND (y.gf = 1 OR (x.gf = 0 AND x.f IS NOT DISTINCT FROM y.f))
    AND (y.gs = 1 OR (x.gs = 0 AND x.s IS NOT DISTINCT FROM y.s)))
"""
