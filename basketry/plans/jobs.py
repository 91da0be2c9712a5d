"""Stage jobs that write tables: clean, gate, marts, monitor, full refresh and exports.

Each job writes into a :class:`~basketry.sources.store.TableStore` (by
default under the session's shared work folder) and returns a small
DataFrame describing what it wrote.  Tables are written into new run folders
and published only after their checks pass, so a failed run never replaces
the last good version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import anomaly as A
from basketry.operators import marts as M
from basketry.operators import quality as Q
from basketry.plans import forecast as PF
from basketry.plans import models as PML
from basketry.plans.cleaning import build_clean_layer_frames, entity_counts
from basketry.plans.quality import quarantine_summary_from, silver_checks_from, stored_silver_checks
from basketry.plans.warehouse import default_store, land_raw_sources
from basketry.session import new_run_id, work_root
from basketry.sources.raw import SOURCES
from basketry.sources.store import TableStore

LOG = logging.getLogger(__name__)

# Layer and name of the evaluation table.
EVALUATION = ("forecast", "champion_evaluation")
CLEAN_TABLES = ("departments", "aisles", "products", "orders", "order_lines", "quarantine")
MART_TABLES = (
    "department_daily_demand",
    "department_kpis",
    "peak_order_hours",
    "basket_size_by_dow",
    "department_demand_by_hour",
    "department_demand_by_dow",
    "top_products_by_department",
    "overview_kpis",
)


# What marts and forecasts need of the earlier stages, and the forecast tables that they leave.
RESUMED_FROM = (("clean", "orders"), ("clean", "order_lines"))
FORECAST_TABLES = ("forecast_eval", "demand_anomalies", "forecast_metrics")


class QualityGateError(RuntimeError):
    """One or more error-severity checks failed; the message names all of them."""


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# -- clean ---------------------------------------------------------------------------


def build_clean_layer(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, run_id: str | None = None
) -> DataFrame:
    """Write the five cleaned tables and the quarantine; orders and lines are constraint-checked first.

    Tables are staged, the order and line constraints are checked on the
    staged rows, and only then is everything published.
    """
    store = store or default_store(spark)
    run_id = run_id or new_run_id()
    layer = build_clean_layer_frames(spark, source_dir)
    frames = {
        "departments": layer.departments.kept,
        "aisles": layer.aisles.kept,
        "products": layer.products.kept,
        "orders": layer.kept_orders,
        "order_lines": layer.order_lines.kept,
        "quarantine": layer.quarantine(run_id),
    }
    rows = {name: store.stage(df, "clean", name, run_id) for name, df in frames.items()}
    Q.enforce_constraints(
        store.spark.read.parquet(store.run_path("clean", "orders", run_id)), "orders", Q.order_constraints()
    )
    Q.enforce_constraints(
        store.spark.read.parquet(store.run_path("clean", "order_lines", run_id)), "order_lines", Q.line_constraints()
    )
    for name in frames:
        store.publish("clean", name, run_id, rows[name])
    return _counts(spark, [(name, rows[name]) for name in CLEAN_TABLES])


CONSTRAINTS = {"orders": Q.order_constraints, "order_lines": Q.line_constraints}


def publish_clean_table(store: TableStore, name: str, rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """Write one cleaned table and return it as stored; rows that break a constraint leave the last version in place."""
    run_id = run_id or new_run_id()
    written = store.stage(rows, "clean", name, run_id)
    if name in CONSTRAINTS:
        Q.enforce_constraints(store.spark.read.parquet(store.run_path("clean", name, run_id)), name, CONSTRAINTS[name]())
    store.publish("clean", name, run_id, written)
    return store.read("clean", name)


def clean_departments(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean and store the department lookup."""
    return publish_clean_table(store or default_store(spark), "departments", build_clean_layer_frames(spark, source_dir).departments.kept)


def clean_aisles(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean and store the aisle lookup."""
    return publish_clean_table(store or default_store(spark), "aisles", build_clean_layer_frames(spark, source_dir).aisles.kept)


def clean_products(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean and store the product catalogue."""
    return publish_clean_table(store or default_store(spark), "products", build_clean_layer_frames(spark, source_dir).products.kept)


def clean_orders(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean, date, check and store the order headers."""
    return publish_clean_table(store or default_store(spark), "orders", build_clean_layer_frames(spark, source_dir).kept_orders)


def clean_order_lines(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean, enrich, check and store the order lines."""
    return publish_clean_table(store or default_store(spark), "order_lines", build_clean_layer_frames(spark, source_dir).order_lines.kept)


def quarantine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store every rejected row of the cleaning stage."""
    run_id = new_run_id()
    return publish_clean_table(store or default_store(spark), "quarantine", build_clean_layer_frames(spark, source_dir).quarantine(run_id), run_id)


def quarantine_summary(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store how many rows of each entity were rejected for each reason."""
    store, run_id = store or default_store(spark), new_run_id()
    rejected = build_clean_layer_frames(spark, source_dir).quarantine(run_id)
    store.write(quarantine_summary_from(rejected, run_id), "quality", "quarantine_summary", run_id)
    return store.read("quality", "quarantine_summary")


# -- gate ----------------------------------------------------------------------------


def quality_gate(
    spark: SparkSession,
    source_dir: str,
    min_orders: int = 3_000_000,
    max_quarantine_pct: float = 0.1,
    store: TableStore | None = None,
    run_id: str | None = None,
    raise_on_fail: bool = True,
) -> DataFrame:
    """Record the silver checks and the quarantine summary, then pass, warn or stop.

    Results are appended to the check history before anything is raised; a
    FAIL raises :class:`QualityGateError` naming every failed error check.
    """
    run_id = run_id or new_run_id()
    layer = build_clean_layer_frames(spark, source_dir)
    checks = silver_checks_from(layer, min_orders, max_quarantine_pct)
    return _pass_or_stop(store or default_store(spark), run_id, checks, layer.quarantine(run_id), raise_on_fail)


def stored_quality_gate(
    store: TableStore, min_orders: int = 3_000_000, max_quarantine_pct: float = 0.1, run_id: str | None = None, raise_on_fail: bool = True
) -> DataFrame:
    """:func:`quality_gate` over the tables that landing and cleaning have stored."""
    store.require(*[("raw", name) for name in SOURCES], *[("clean", name) for name in CLEAN_TABLES])
    checks = stored_silver_checks(store, min_orders, max_quarantine_pct)
    return _pass_or_stop(store, run_id or new_run_id(), checks, store.read("clean", "quarantine"), raise_on_fail)


def _pass_or_stop(store: TableStore, run_id: str, checks: DataFrame, quarantine: DataFrame, raise_on_fail: bool) -> DataFrame:
    results = checks.withColumns({"run_id": F.lit(run_id), "checked_at": F.current_timestamp()})
    store.append(results, "quality", "check_history")
    store.write(quarantine_summary_from(quarantine, run_id), "quality", "quarantine_summary", run_id)
    recorded = store.read_history("quality", "check_history").filter(F.col("run_id") == run_id)
    status = Q.gate_status(recorded)
    verdict = status.first()
    if raise_on_fail and verdict["status"] == "FAIL":
        raise QualityGateError(f"quality gate failed: {verdict['failed_errors']}")
    return status


def quality_gate_status(spark: SparkSession, source_dir: str, min_orders: int = 100) -> DataFrame:
    """The gate in reporting mode: record results and the summary, return the verdict without raising.

    ``min_orders`` defaults to a volume that any real extract exceeds; the
    quarantine-rate limit keeps its default.
    """
    return quality_gate(spark, source_dir, min_orders=min_orders, raise_on_fail=False)


# -- marts ---------------------------------------------------------------------------


def build_marts(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, run_id: str | None = None
) -> DataFrame:
    """Stage the eight marts, run and record the gold checks, publish only if they pass."""
    layer = build_clean_layer_frames(spark, source_dir)
    return _publish_marts(layer.order_lines.kept, layer.kept_orders, store or default_store(spark), run_id or new_run_id())


def build_stored_marts(store: TableStore, run_id: str | None = None) -> DataFrame:
    """:func:`build_marts` from the stored cleaned tables, without the source exports."""
    store.require(*RESUMED_FROM)
    return _publish_marts(store.read("clean", "order_lines"), store.read("clean", "orders"), store, run_id or new_run_id())


def _publish_marts(lines: DataFrame, orders: DataFrame, store: TableStore, run_id: str) -> DataFrame:
    spark = store.spark
    frames = {
        "department_daily_demand": M.department_daily_demand(lines),
        "department_kpis": M.department_kpis(lines),
        "peak_order_hours": M.peak_order_hours(orders),
        "basket_size_by_dow": M.basket_size_by_dow(lines),
        "department_demand_by_hour": M.department_demand_by_hour(lines),
        "department_demand_by_dow": M.department_demand_by_dow(lines),
        "top_products_by_department": M.top_products_by_department(lines),
        "overview_kpis": M.overview_kpis(orders, lines, run_id),
    }
    rows = {name: store.stage(df, "marts", name, run_id) for name, df in frames.items()}

    def staged(name: str) -> DataFrame:
        return spark.read.parquet(store.run_path("marts", name, run_id))

    checks = Q.gold_checks(
        staged("department_daily_demand"), staged("department_kpis"), staged("top_products_by_department"), lines
    ).withColumns({"run_id": F.lit(run_id), "checked_at": F.current_timestamp()})
    store.append(checks, "quality", "check_history")
    failed = (
        store.read_history("quality", "check_history")
        .filter((F.col("run_id") == run_id) & ~F.col("passed") & (F.col("severity") == "error"))
        .select("check_name")
        .orderBy("check_name")
        .collect()
    )
    if failed:
        raise QualityGateError("gold checks failed: " + ", ".join(r["check_name"] for r in failed))
    for name in frames:
        store.publish("marts", name, run_id, rows[name])
    return _counts(spark, [(name, rows[name]) for name in MART_TABLES])


# -- monitor ---------------------------------------------------------------------------


def publish_evaluation(spark: SparkSession, source_dir: str, store: TableStore) -> None:
    """Store the champions' hold-out rows, the one table that readiness, scan and alerts go by."""
    store.write(PF.champion_holdout_rows(spark, source_dir), *EVALUATION, new_run_id())


def evaluation_readiness_from(store: TableStore) -> DataFrame:
    """Whether the evaluation table exists and has rows, with its size and latest day."""
    spark = store.spark
    if not store.exists(*EVALUATION):
        return spark.createDataFrame([(False, 0, None)], "table_exists boolean, rows bigint, last_ds date").select(
            "*", F.lit(False).alias("ready"), F.current_timestamp().alias("checked_at")
        )
    return store.read(*EVALUATION).agg(F.count(F.lit(1)).alias("rows"), F.max("ds").alias("last_ds")).select(
        F.lit(True).alias("table_exists"),
        "rows",
        "last_ds",
        (F.col("rows") > 0).alias("ready"),
        F.current_timestamp().alias("checked_at"),
    )


def evaluation_readiness(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Readiness of the evaluation table in ``store``.

    Without a store the evaluation of ``source_dir`` is published to the default
    one first; with a store nothing is built.
    """
    if store is None:
        store = default_store(spark)
        publish_evaluation(spark, source_dir, store)
    return evaluation_readiness_from(store)


def publish_anomaly_scan(store: TableStore, evaluation: DataFrame, run_id: str) -> DataFrame:
    """Store the deviation and severity of every evaluated day."""
    store.write(A.score(evaluation).select("department", "ds", "actual", "forecast", "model", "deviation_pct", "severity"), "monitor", "anomaly_scan", run_id)
    return store.read("monitor", "anomaly_scan")


def anomaly_scan(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Scan each department's champion forecasts for anomalies and store the result."""
    return publish_anomaly_scan(store or default_store(spark), PF.champion_holdout_rows(spark, source_dir), new_run_id())


def alert_monitor(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Scan the stored evaluation and store an alert for each department whose latest day is HIGH.

    Readiness comes first: without evaluation rows the reason is logged and there are no
    alerts.  ``store`` is taken as in :func:`evaluation_readiness`.
    """
    ready = evaluation_readiness(spark, source_dir, store).first()
    if not ready["ready"]:
        LOG.warning("no alert scan: the evaluation table %s", "is empty" if ready["table_exists"] else "doesn't exist")
        return spark.createDataFrame([], "department string, ds date, deviation_pct double, message string")
    store, run_id = store or default_store(spark), new_run_id()
    alerts = A.high_alerts(A.latest_per_department(publish_anomaly_scan(store, store.read(*EVALUATION), run_id)))
    store.write(alerts, "monitor", "alerts", run_id)
    return store.read("monitor", "alerts").select("department", "ds", "deviation_pct", "message")


# -- full refresh ----------------------------------------------------------------------

STAGES = ("land", "clean", "gate", "marts", "forecast")


def full_refresh_run(
    spark: SparkSession,
    source_dir: str,
    task: str = "all",
    min_orders: int = 3_000_000,
    max_quarantine_pct: float = 0.1,
    holdout_days: int = 21,
    store: TableStore | None = None,
) -> DataFrame:
    """Run land, clean, gate, marts and forecast in order, one status row per stage.

    A failing stage stops the run and later stages are skipped.  Landing and
    cleaning read the source folder, the later stages only what these have stored,
    so ``task=<stage>`` resumes from a failed stage, also in another application
    that uses the same store.
    """
    store = store or default_store(spark)
    if task != "all" and task not in STAGES:
        raise ValueError(f"task must be 'all' or one of {STAGES}")
    run_id = new_run_id()

    def run(stage: str) -> int:
        if stage == "land":
            return land_raw_sources(spark, source_dir, store, run_id).count()
        if stage == "clean":
            return build_clean_layer(spark, source_dir, store, run_id).count()
        if stage == "gate":
            stored_quality_gate(store, min_orders, max_quarantine_pct, run_id)
            return 2
        if stage == "marts":
            return build_stored_marts(store, run_id).count()
        store.require(*RESUMED_FROM)
        PML.forecast_stored_lines(store, holdout_days, run_id=run_id)
        return 5

    statuses: list[tuple[str, str, int]] = []
    failed = False
    for stage in STAGES:
        if task != "all" and stage != task:
            continue
        if failed:
            statuses.append((stage, "skipped", 0))
            continue
        try:
            statuses.append((stage, "succeeded", run(stage)))
        except Exception:
            LOG.exception("stage %s failed", stage)
            failed = True
            statuses.append((stage, "failed", 0))
    return spark.createDataFrame(statuses, "stage string, status string, tables_written int")


def resume_run(store: TableStore, holdout_days: int = 21) -> DataFrame:
    """Go on after the quality gate: build marts and forecasts from the stored cleaned tables alone.

    For use once someone has accepted the gate's verdict.  Nothing is landed or
    cleaned again, and the check history stays.  Missing tables fail the job before
    anything is written.  Returns the rows of each table written.
    """
    store.require(*RESUMED_FROM)
    run_id = new_run_id()
    marts = build_stored_marts(store, run_id)
    PML.forecast_stored_lines(store, holdout_days, run_id=run_id)
    return marts.unionByName(_counts(store.spark, [(name, store.read("forecast", name).count()) for name in FORECAST_TABLES]))


def resume_stopped_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, clean and judge the exports in this session, then finish the run in a new one."""
    store, run_id = TableStore(spark, f"{work_root(spark)}/stopped-{new_run_id()}"), new_run_id()
    land_raw_sources(spark, source_dir, store, run_id)
    build_clean_layer(spark, source_dir, store, run_id)
    stored_quality_gate(store, run_id=run_id, raise_on_fail=False)
    written = resume_run(TableStore(spark.newSession(), store.root)).collect()
    return _counts(spark, [tuple(row) for row in written])
