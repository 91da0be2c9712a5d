"""Data-quality checks as rows.

Each check is one row ``(stage, check_name, table_name, severity, observed,
expected, passed, details)``.  Measures come from one aggregation per table;
the check rows are produced by exploding an array of structs over the
one-row measure frame, so the whole computation stays in one Spark plan and
nothing but the final verdict is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import dow_sunday0

CHECK_COLUMNS = ["stage", "check_name", "table_name", "severity", "observed", "expected", "passed", "details"]


@dataclass(frozen=True)
class Check:
    """A named check: ``observed`` over the measure row and a pass condition on it."""

    name: str
    table: str
    observed: Column
    passes: object  # Callable[[Column], Column]
    expected: str
    details: str
    severity: str = "error"


def check_rows(measures: DataFrame, stage: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` against a one-row ``measures`` frame; observed NULL counts as 0."""
    structs = []
    for c in checks:
        obs = F.coalesce(c.observed.cast("double"), F.lit(0.0))
        structs.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(c.name).alias("check_name"),
                F.lit(c.table).alias("table_name"),
                F.lit(c.severity).alias("severity"),
                obs.alias("observed"),
                F.lit(c.expected).alias("expected"),
                F.coalesce(c.passes(obs), F.lit(False)).alias("passed"),
                F.lit(c.details).alias("details"),
            )
        )
    return measures.select(F.inline(F.array(*structs))).select(*CHECK_COLUMNS)


def equals(v: float):
    return lambda o: o == F.lit(float(v))


def at_most(v: float):
    return lambda o: o <= F.lit(float(v))


def at_least(v: float):
    return lambda o: o >= F.lit(float(v))


def within(center: float, tol: float):
    return lambda o: F.abs(o - F.lit(float(center))) <= F.lit(float(tol))


# -- table constraints --------------------------------------------------------

def order_constraints() -> dict[str, Column]:
    """Named predicates every cleaned order must satisfy."""
    return {
        "valid_order_dow": F.col("order_dow").between(0, 6),
        "valid_order_hour": F.col("order_hour").between(0, 23),
        "valid_days_since_prior": F.col("days_since_prior").isNull() | F.col("days_since_prior").between(0.0, 30.0),
        "positive_order_number": F.col("order_number") >= 1,
    }


def line_constraints() -> dict[str, Column]:
    """Named predicates every cleaned order line must satisfy."""
    return {
        "valid_reordered": F.col("reordered").isin(0, 1),
        "positive_cart_position": F.col("add_to_cart_order") >= 1,
    }


class ConstraintViolation(ValueError):
    """A table write was refused because rows break a named constraint."""


def constraint_counts(df: DataFrame, table: str, constraints: dict[str, Column]) -> DataFrame:
    """Rows breaking each constraint; a NULL predicate passes, as in SQL CHECK."""
    aggs = [F.count_if(~F.coalesce(pred, F.lit(True))).alias(name) for name, pred in constraints.items()]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(name).alias("constraint_name"),
                        F.col(name).cast("bigint").alias("violations"),
                    )
                    for name in constraints
                ]
            )
        )
    )


def enforce_constraints(df: DataFrame, table: str, constraints: dict[str, Column]) -> None:
    """Raise before a write when any row breaks a constraint (one aggregation)."""
    bad = [r for r in constraint_counts(df, table, constraints).collect() if r["violations"] > 0]
    if bad:
        detail = ", ".join(f"{r['constraint_name']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"write to {table} refused: {detail}")


# -- the nineteen checks of the cleaned layer ----------------------------------


def silver_checks(
    counts: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    departments: DataFrame,
    aisles: DataFrame,
    min_orders: int = 3_000_000,
    max_quarantine_pct: float = 0.1,
    expected_departments: int = 21,
    expected_aisles: int = 134,
) -> DataFrame:
    """Reconciliation, quarantine rates, volume, keys, enrichment and plausibility checks.

    ``counts`` has one row per entity with ``raw``, ``kept`` and ``quarantined``.
    """
    ent = counts.agg(
        *[
            F.max(F.when(F.col("entity") == e, F.col(c))).alias(f"{e}__{c}")
            for e in ("departments", "aisles", "products", "orders", "order_lines")
            for c in ("raw", "kept", "quarantined")
        ]
    )
    o = orders.agg(
        F.count(F.lit(1)).alias("o_rows"),
        F.countDistinct("order_id").alias("o_keys"),
        F.count_if((F.col("order_number") == 1) & F.col("days_since_prior").isNotNull()).alias("o_first_gap"),
        F.count_if((F.col("order_number") > 1) & F.col("days_since_prior").isNull()).alias("o_repeat_nogap"),
        (F.lit(100.0) * F.avg(F.when(dow_sunday0("est_order_date") == F.col("order_dow"), 1.0).otherwise(0.0))).alias(
            "o_dow_pct"
        ),
    )
    li = lines.agg(
        F.count(F.lit(1)).alias("l_rows"),
        F.countDistinct("order_id", "product_id").alias("l_keys"),
        F.count_if(
            F.col("department_name").isNull() | F.col("est_order_date").isNull() | F.col("order_dow").isNull()
        ).alias("l_unenriched"),
        F.count_if(~F.coalesce(F.col("source_split") == F.col("eval_set"), F.lit(False))).alias("l_split_mismatch"),
        F.count_if(F.col("eval_set") == "test").alias("l_test_lines"),
    )
    d = departments.agg(F.count(F.lit(1)).alias("d_rows"))
    a = aisles.agg(F.count(F.lit(1)).alias("a_rows"))
    measures = ent.crossJoin(o).crossJoin(li).crossJoin(d).crossJoin(a)

    def rec(e: str) -> Check:
        c = F.col(f"{e}__raw") - F.col(f"{e}__kept") - F.col(f"{e}__quarantined")
        return Check(f"{e}_reconciled_bronze_to_silver", e, c, equals(0), "0", "raw rows - kept rows - quarantined rows")

    def rate(e: str) -> Check:
        c = F.lit(100.0) * F.col(f"{e}__quarantined") / F.greatest(F.col(f"{e}__raw"), F.lit(1))
        return Check(
            f"{e}_quarantine_rate_pct", e, c, at_most(max_quarantine_pct), f"<= {max_quarantine_pct}",
            "100 * quarantined / max(raw, 1)",
        )

    checks = [
        *[rec(e) for e in ("departments", "aisles", "products", "orders", "order_lines")],
        *[rate(e) for e in ("orders", "order_lines", "products")],
        Check("orders_min_volume", "orders", F.col("o_rows"), at_least(min_orders), f">= {min_orders}", "kept orders"),
        Check("orders_order_id_unique", "orders", F.col("o_rows") - F.col("o_keys"), equals(0), "0",
              "rows - distinct order_id"),
        Check("order_lines_key_unique", "order_lines", F.col("l_rows") - F.col("l_keys"), equals(0), "0",
              "rows - distinct (order_id, product_id)"),
        Check("order_lines_fully_enriched", "order_lines", F.col("l_unenriched"), equals(0), "0",
              "lines lacking department_name, est_order_date or order_dow"),
        Check("order_lines_split_matches_order", "order_lines", F.col("l_split_mismatch"), equals(0), "0",
              "lines whose source_split differs from the order's eval_set"),
        Check("departments_count", "departments", F.col("d_rows"), equals(expected_departments),
              f"= {expected_departments}", "cleaned departments", "warn"),
        Check("aisles_count", "aisles", F.col("a_rows"), equals(expected_aisles), f"= {expected_aisles}",
              "cleaned aisles", "warn"),
        Check("first_orders_have_no_gap", "orders", F.col("o_first_gap"), equals(0), "0",
              "order 1 with days_since_prior set", "warn"),
        Check("repeat_orders_have_gap", "orders", F.col("o_repeat_nogap"), equals(0), "0",
              "later orders without days_since_prior", "warn"),
        Check("est_date_matches_order_dow_pct", "orders", F.col("o_dow_pct"), at_least(50), ">= 50",
              "percent of orders whose estimated date falls on order_dow (Sunday = 0)", "warn"),
        Check("test_orders_have_no_lines", "order_lines", F.col("l_test_lines"), equals(0), "0",
              "lines attached to test orders", "warn"),
    ]
    return check_rows(measures, "silver", checks)


def gold_checks(daily: DataFrame, kpis: DataFrame, top: DataFrame, lines: DataFrame) -> DataFrame:
    """Five checks on the marts against the cleaned lines."""
    dd = daily.agg(F.sum("items").alias("dd_items"), F.count_if(F.col("items") < 0).alias("dd_negative"))
    kp = kpis.agg(F.sum("volume_share_pct").alias("k_share"), F.count(F.lit(1)).alias("k_rows"))
    tp = top.agg(F.max("rank").alias("t_max_rank"))
    li = lines.agg(F.count(F.lit(1)).alias("l_rows"), F.countDistinct("department_name").alias("l_departments"))
    measures = dd.crossJoin(kp).crossJoin(tp).crossJoin(li)
    checks = [
        Check("daily_demand_reconciled_to_silver", "department_daily_demand", F.col("dd_items") - F.col("l_rows"),
              equals(0), "0", "sum of daily items - cleaned lines"),
        Check("daily_demand_non_negative", "department_daily_demand", F.col("dd_negative"), equals(0), "0",
              "daily rows with negative items"),
        Check("volume_share_sums_to_100", "department_kpis", F.col("k_share"), within(100, 0.5), "100 +/- 0.5",
              "sum of volume_share_pct"),
        Check("kpis_cover_all_departments", "department_kpis", F.col("l_departments") - F.col("k_rows"), equals(0),
              "0", "departments with lines - KPI rows"),
        Check("top_products_rank_le_3", "top_products_by_department", F.col("t_max_rank"), at_most(3), "<= 3",
              "highest rank"),
    ]
    return check_rows(measures, "gold", checks)


def gate_status(results: DataFrame) -> DataFrame:
    """PASS, WARN or FAIL with the sorted names of failed error and warn checks."""
    failed = ~F.col("passed")
    err = F.when(failed & (F.col("severity") == "error"), F.col("check_name"))
    warn = F.when(failed & (F.col("severity") == "warn"), F.col("check_name"))
    agg = results.agg(
        F.array_sort(F.collect_list(err)).alias("_e"), F.array_sort(F.collect_list(warn)).alias("_w")
    )
    return agg.select(
        F.when(F.size("_e") > 0, F.lit("FAIL")).when(F.size("_w") > 0, F.lit("WARN")).otherwise(F.lit("PASS")).alias(
            "status"
        ),
        F.array_join("_e", ",").alias("failed_errors"),
        F.array_join("_w", ",").alias("failed_warnings"),
    )
