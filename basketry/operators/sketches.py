"""Approximate and heavy-hitter summaries that run in one pass with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import one_row

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def reorder_interval_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and the 90th percentile of the gap per department, one weight per line.

    ``percentile_approx`` keeps a mergeable quantile summary per group (size
    about ``accuracy``), returns values of the data, and its rank error is at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("days_since_prior", list(QUANTILES), accuracy)
    return (
        lines.filter(F.col("days_since_prior").isNotNull())
        .groupBy("department_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("department_name", "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])
    )


def department_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct customers per department (never above lines)."""
    return lines.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("user_id", rsd).alias("_c")
    ).select("department_name", "lines", F.least(F.col("_c"), F.col("lines")).alias("customers"))


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all lines, with their line counts.

    Per-product counts are a partial-then-final hash aggregation whose state
    per task is bounded by the catalogue (and spills beyond memory); the
    threshold comes from a one-row total.  Counts are exact, which is inside
    any error bound.
    """
    counts = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_lines"), F.min("product_name").alias("product_name")
    )
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(one_row(total))
        .filter(F.col("est_lines") >= F.lit(min_share) * F.col("_n"))
        .select("product_id", "product_name", "est_lines")
    )
