"""Each quality check fails on the rows that it is there for; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import quality as Q
from basketry.plans import jobs as J
from basketry.sources.store import TableNotFoundError, TableStore

SUNDAY = dt.date(2024, 3, 3)
ENTITIES = ("departments", "aisles", "products", "orders", "order_lines")
COUNTS = {e: (10_000, 9_999, 1) for e in ENTITIES}
#: order_id, order_number, days_since_prior, order_dow, est_order_date
ORDERS = [(1, 1, None, 0, SUNDAY), (2, 2, 7.0, 0, SUNDAY + dt.timedelta(7)), (3, 1, None, 1, SUNDAY + dt.timedelta(1))]
#: order_id, product_id, department_name, est_order_date, order_dow, source_split, eval_set
LINES = [(1, 10, "a", SUNDAY, 0, "prior", "prior"), (1, 11, "b", SUNDAY, 0, "prior", "prior"), (2, 10, "a", SUNDAY, 0, "train", "train")]
SILVER = {
    **{f"{e}_reconciled_bronze_to_silver": {"counts": COUNTS | {e: (10_000, 9_998, 1)}} for e in ENTITIES},
    **{f"{e}_quarantine_rate_pct": {"counts": COUNTS | {e: (10_000, 9_980, 20)}} for e in ("orders", "order_lines", "products")},
    "orders_min_volume": {"orders": ORDERS[:2]},
    "orders_order_id_unique": {"orders": [*ORDERS, ORDERS[0]]},
    "order_lines_key_unique": {"lines": [*LINES, LINES[0]]},
    "order_lines_fully_enriched": {"lines": [*LINES, (3, 10, None, SUNDAY, 0, "prior", "prior")]},
    "order_lines_split_matches_order": {"lines": [*LINES, (3, 10, "a", SUNDAY, 0, "prior", "train")]},
    "departments_count": {"departments": 3},
    "aisles_count": {"aisles": 1},
    "first_orders_have_no_gap": {"orders": [*ORDERS, (4, 1, 3.0, 0, SUNDAY)]},
    "repeat_orders_have_gap": {"orders": [*ORDERS, (4, 2, None, 0, SUNDAY)]},
    "est_date_matches_order_dow_pct": {"orders": [(*o[:3], 5, o[4]) for o in ORDERS]},
    "test_orders_have_no_lines": {"lines": [*LINES, (3, 10, "a", SUNDAY, 0, "test", "test")]},
}


def silver(spark, counts=COUNTS, orders=ORDERS, lines=LINES, departments=2, aisles=2):
    return Q.silver_checks(
        spark.createDataFrame([(e, *n) for e, n in counts.items()], "entity string, raw long, kept long, quarantined long"),
        spark.createDataFrame(orders, "order_id long, order_number int, days_since_prior double, order_dow int, est_order_date date"),
        spark.createDataFrame(lines, "order_id long, product_id long, department_name string, est_order_date date, order_dow int, source_split string, eval_set string"),
        spark.range(departments),
        spark.range(aisles),
        min_orders=3,
        expected_departments=2,
        expected_aisles=2,
    )


def failed(checks):
    return {r.check_name for r in checks.filter("not passed").collect()}


def test_sound_tables_pass_every_check(spark):
    checks = silver(spark)
    assert checks.count() == 19 == len(SILVER) and failed(checks) == set()


@pytest.mark.parametrize("name", SILVER)
def test_cleaned_tables_fail_the_check_that_concerns_them(spark, name):
    assert failed(silver(spark, **SILVER[name])) == {name}


GOLD = {
    "daily_demand_reconciled_to_silver": {"daily": [1, 1]},
    "daily_demand_non_negative": {"daily": [4, -1]},
    "volume_share_sums_to_100": {"shares": [60.0, 39.0]},
    "kpis_cover_all_departments": {"shares": [100.0]},
    "top_products_rank_le_3": {"ranks": [1, 4]},
    None: {},
}


@pytest.mark.parametrize("name", GOLD)
def test_marts_fail_the_check_that_concerns_them(spark, name):
    rows = {"daily": [2, 1], "shares": [66.7, 33.3], "ranks": [1, 3]} | GOLD[name]
    frames = [spark.createDataFrame([(v,) for v in rows[k]], s) for k, s in (("daily", "items long"), ("shares", "volume_share_pct double"), ("ranks", "rank int"))]
    lines = spark.createDataFrame([("a",), ("a",), ("b",)], "department_name string")
    assert failed(Q.gold_checks(*frames, lines)) == ({name} if name else set())


def test_a_row_that_breaks_a_constraint_stops_the_write(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    good = J.clean_orders(spark, small_dir, store)
    n = good.count()
    assert n > 0
    bad = good.withColumn("order_dow", good["order_dow"] + 7)
    with pytest.raises(Q.ConstraintViolation, match="orders"):
        J.publish_clean_table(store, "orders", bad)
    assert store.read("clean", "orders").count() == n
    with pytest.raises(TableNotFoundError):
        store.read("clean", "order_lines")


def test_stored_tables_can_be_read_back(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for job, table in ((J.clean_order_lines, ("clean", "order_lines")), (J.quarantine, ("clean", "quarantine")), (J.quarantine_summary, ("quality", "quarantine_summary")), (J.anomaly_scan, ("monitor", "anomaly_scan"))):
        assert sorted(map(str, job(spark, small_dir, store).collect())) == sorted(map(str, store.read(*table).collect())) != []
    rejected = store.read("clean", "quarantine").groupBy("entity", "reason").count()
    assert {tuple(r) for r in rejected.collect()} == {tuple(r)[:3] for r in store.read("quality", "quarantine_summary").collect()}
