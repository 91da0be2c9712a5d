"""Streamed tables on made-up orders: late orders and lines, stops half-way and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from basketry.sources.raw import SOURCE_SCHEMAS
from basketry.streaming.incremental import LINE_SCHEMA, StreamedTables

AT = dt.datetime(2024, 5, 1)


class Shop:
    """A landing folder for orders and one for lines, with the tables fed from them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        products = "product_id long, product_name string, aisle_id long, aisle_name string, department_id long, department_name string"
        self.catalogue = spark.createDataFrame([(1, "Pears", 1, "fruit", 1, "greengrocer")], products)
        self.restart()

    def restart(self):
        self.tables = StreamedTables(self.spark, f"{self.folder}/state", self.catalogue)

    def land_orders(self, *orders):
        """Orders as (order_id, user_id, hour)."""
        rows = [(i, user, "prior", 1, 2, hour, None, "a.csv", AT) for i, user, hour in orders]
        self.spark.createDataFrame(rows, SOURCE_SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(f"{self.folder}/orders")

    def land_lines(self, *order_ids):
        rows = [(i, 1, 1, 0, "prior", "l.csv", AT) for i in order_ids]
        self.spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/lines")

    def ids(self, table):
        return sorted(r["order_id"] for r in self.tables.read(table).collect())

    def reasons(self):
        return sorted((r["entity"], r["reason"]) for r in self.tables.read("quarantine").collect())

    def demand(self):
        return [tuple(r)[1:] for r in self.tables.read("daily_demand").collect()]


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path)


def test_a_line_waits_for_its_order(shop):
    shop.tables.refresh()
    assert shop.ids("orders") == [] and shop.demand() == []
    shop.land_orders((1, 1, 9), (2, 1, 30))
    shop.land_lines(1, 3)
    shop.tables.take_orders(f"{shop.folder}/orders")
    shop.tables.take_lines(f"{shop.folder}/lines")
    shop.tables.refresh()
    assert (shop.ids("orders"), shop.ids("order_lines")) == ([1], [1])
    assert shop.reasons() == [("order_lines", "orphan:order_id"), ("orders", "invalid_order_hour")]
    shop.land_orders((3, 2, 9))
    shop.tables.take_orders(f"{shop.folder}/orders")
    shop.tables.refresh()
    assert (shop.ids("orders"), shop.ids("order_lines")) == ([1, 3], [1, 3])
    assert shop.reasons() == [("orders", "invalid_order_hour")]
    assert sum(d[1] for d in shop.demand()) == 2


def test_a_stream_stopped_half_way_goes_on_without_loss_or_repeats(shop):
    """The last batch was written, but the checkpoint doesn't say so yet: Spark redoes it after the restart."""
    for i in (1, 2, 3):
        shop.land_orders((i, i, 9))
    shop.tables.take_orders(f"{shop.folder}/orders", files_per_batch=1)
    commits = shop.folder / "state" / "checkpoints" / "orders" / "commits"
    for name in ("2", ".2.crc"):
        (commits / name).unlink(missing_ok=True)
    shop.land_orders((4, 4, 9))
    shop.restart()
    shop.tables.take_orders(f"{shop.folder}/orders", files_per_batch=1)
    assert (commits / "3").exists()
    shop.tables.refresh()
    assert shop.ids("orders") == [1, 2, 3, 4]
    assert shop.reasons() == []


def test_orders_are_kept_without_a_catalogue(shop):
    shop.land_orders((1, 1, 9), (2, 1, 30))
    shop.tables = StreamedTables(shop.spark, f"{shop.folder}/state")
    shop.tables.take_orders(f"{shop.folder}/orders")
    shop.tables.refresh()
    assert shop.ids("orders") == [1] and shop.reasons() == [("orders", "invalid_order_hour")]
    assert not shop.tables.store.exists("streamed", "daily_demand")


def test_a_failed_refresh_leaves_all_tables_as_they_were(shop, monkeypatch):
    shop.land_orders((1, 1, 9))
    shop.tables.take_orders(f"{shop.folder}/orders")
    shop.tables.refresh()
    shop.land_orders((2, 2, 9))
    shop.tables.take_orders(f"{shop.folder}/orders")
    stage = shop.tables.store.stage
    with monkeypatch.context() as m:
        m.setattr(shop.tables.store, "stage", lambda df, layer, name, run_id: 1 / 0 if name == "quarantine" else stage(df, layer, name, run_id))
        with pytest.raises(ZeroDivisionError):
            shop.tables.refresh()
    assert shop.ids("orders") == [1]
    shop.tables.refresh()
    assert shop.ids("orders") == [1, 2]
