"""Anomaly scoring on evaluation tables and the alerts built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import round_half_up
from basketry.functions.severity import deviation_pct, severity

STATUS_COLUMNS = ["department", "ds", "actual", "forecast", "deviation_pct", "severity"]


def score(df: DataFrame, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Add ``deviation_pct`` and ``severity``; every input column passes through."""
    return df.withColumn("deviation_pct", deviation_pct(actual, forecast)).withColumn(
        "severity", severity("deviation_pct")
    )


def wide_scan(evaluation: DataFrame, champion: DataFrame) -> DataFrame:
    """Score a wide evaluation table (one forecast column per model) against the champion's column.

    ``champion`` is a one-row frame with column ``model``; the forecast is
    picked per row from the matching column, and ``is_latest`` marks each
    department's last day (one aggregate per department, joined back).
    """
    models = [c for c in evaluation.columns if c not in ("ds", "department", "actual")]
    pick = F.lit(None).cast("double")
    for m in models:
        pick = F.when(F.col("_champion") == m, F.col(m).cast("double")).otherwise(pick)
    latest = evaluation.groupBy("department").agg(F.max("ds").alias("_latest"))
    scored = (
        evaluation.crossJoin(F.broadcast(champion.select(F.col("model").alias("_champion"))))
        .select("ds", "department", "actual", pick.alias("forecast"), F.col("_champion").alias("model"))
        .join(latest, "department")
    )
    return score(scored).select(
        "ds",
        "department",
        "actual",
        "forecast",
        "model",
        "deviation_pct",
        "severity",
        (F.col("ds") == F.col("_latest")).alias("is_latest"),
    )


def latest_per_department(scan: DataFrame) -> DataFrame:
    """Each department's row with the latest ds, worst deviation first.

    ``max_by`` is an aggregate, so a department with a very long history is
    reduced in every task before the shuffle.
    """
    latest = scan.groupBy("department").agg(
        F.max_by(F.struct(*[F.col(c) for c in STATUS_COLUMNS if c != "department"]), F.col("ds")).alias("_r")
    )
    return latest.select("department", *[F.col(f"_r.{c}").alias(c) for c in STATUS_COLUMNS if c != "department"]).orderBy(
        F.col("deviation_pct").desc_nulls_last(), F.col("department")
    )


def forecast_delta(scan: DataFrame, department: str) -> DataFrame:
    """At most one row: the named department's latest scanned day."""
    return latest_per_department(scan.filter(F.col("department") == F.lit(department)))


def high_alerts(latest: DataFrame) -> DataFrame:
    """One alert per department whose latest day is HIGH."""
    return latest.filter(F.col("severity") == "HIGH").select(
        "department",
        "ds",
        "actual",
        "forecast",
        "deviation_pct",
        F.format_string(
            "HIGH demand anomaly in %s on %s: actual %.0f vs forecast %.1f (%.1f%% deviation)",
            F.col("department"),
            F.date_format("ds", "yyyy-MM-dd"),
            F.col("actual"),
            F.col("forecast"),
            F.col("deviation_pct"),
        ).alias("message"),
    )


def severity_frequency(scan: DataFrame) -> DataFrame:
    return scan.groupBy("severity").agg(F.count(F.lit(1)).alias("rows"))


def evidence_report(alerts: DataFrame, kpis: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Per alert, the department's reorder rate, basket size and peak hour in templated text."""
    peak = by_hour.groupBy("department").agg(
        F.min_by(F.col("order_hour"), F.struct(-F.col("items"), F.col("order_hour"))).alias("peak_hour")
    )
    k = kpis.select(
        "department",
        "reorder_rate_pct",
        round_half_up(F.col("item_volume") / F.col("orders")).alias("avg_basket_size"),
    )
    joined = alerts.join(k, "department", "left").join(peak, "department", "left")
    return joined.select(
        "department",
        "ds",
        "deviation_pct",
        "reorder_rate_pct",
        "avg_basket_size",
        F.col("peak_hour").cast("int").alias("peak_hour"),
        F.format_string(
            "%s demand deviated %.1f%% from forecast on %s",
            F.col("department"),
            F.col("deviation_pct"),
            F.date_format("ds", "yyyy-MM-dd"),
        ).alias("headline"),
        F.format_string(
            "Actual demand departed from the champion forecast by %.1f%%; %.2f%% of the department's lines are reorders.",
            F.col("deviation_pct"),
            F.col("reorder_rate_pct"),
        ).alias("findings"),
        F.format_string(
            "deviation_pct=%.2f; reorder_rate_pct=%.2f; avg_basket_size=%.2f; peak_hour=%d",
            F.col("deviation_pct"),
            F.col("reorder_rate_pct"),
            F.col("avg_basket_size"),
            F.col("peak_hour").cast("int"),
        ).alias("data_evidence"),
        F.format_string(
            "Check stock and replenishment for %s ahead of the %d:00 peak hour and review the forecast inputs.",
            F.col("department"),
            F.col("peak_hour").cast("int"),
        ).alias("recommendation"),
    )


def actual_forecast_long(evaluation: DataFrame, department: str) -> DataFrame:
    """One department's actual and forecast as two series for charting."""
    one = evaluation.filter(F.col("department") == F.lit(department)).select("ds", "actual", "forecast")
    return one.unpivot("ds", ["actual", "forecast"], "series", "units")
