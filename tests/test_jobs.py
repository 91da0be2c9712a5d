"""Writing jobs: the gate records before it raises, and tables publish only after their checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.plans import jobs as J
from basketry.plans import marts
from basketry.sources.store import TableStore


def test_gate_records_results_before_raising(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(J.QualityGateError, match="orders_min_volume"):
        J.quality_gate(spark, small_dir, min_orders=10_000_000, store=store, run_id="r1")
    history = store.read_history("quality", "check_history").filter(F.col("run_id") == "r1")
    assert history.count() == 19
    failed = {r["check_name"] for r in history.filter(~F.col("passed")).collect()}
    assert "orders_min_volume" in failed
    assert store.exists("quality", "quarantine_summary")


def test_clean_layer_publishes_six_tables(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    counts = {r["table_name"]: r["rows"] for r in J.build_clean_layer(spark, small_dir, store).collect()}
    assert set(counts) == set(J.CLEAN_TABLES)
    for name, rows in counts.items():
        assert store.read("clean", name).count() == rows


def test_landing_names_every_missing_source(spark, tmp_path):
    from basketry.plans.warehouse import land_raw_sources
    from basketry.sources.raw import SOURCES, MissingSourcesError

    empty = tmp_path / "landing"
    empty.mkdir()
    with pytest.raises(MissingSourcesError) as err:
        land_raw_sources(spark, str(empty), TableStore(spark, str(tmp_path / "store")))
    assert all(name in str(err.value) for name in SOURCES)


def test_marts_publish_after_gold_checks(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    counts = {r["table_name"]: r["rows"] for r in J.build_marts(spark, small_dir, store, run_id="m1").collect()}
    assert set(counts) == set(J.MART_TABLES)
    gold = store.read_history("quality", "check_history").filter(F.col("run_id") == "m1")
    assert gold.count() == 5 and gold.filter(~F.col("passed")).count() == 0
    assert store.read("marts", "department_kpis").count() == counts["department_kpis"]


def test_stored_gate_equals_the_gate_over_the_exports(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    J.land_raw_sources(spark, small_dir, store)
    J.build_clean_layer(spark, small_dir, store)
    J.stored_quality_gate(store, min_orders=100, run_id="stored", raise_on_fail=False)
    J.quality_gate(spark, small_dir, min_orders=100, store=store, run_id="direct", raise_on_fail=False)
    results = lambda run: store.read_history("quality", "check_history").filter(F.col("run_id") == run).drop("run_id", "checked_at")
    assert sorted(map(repr, results("stored").collect())) == sorted(map(repr, results("direct").collect()))
