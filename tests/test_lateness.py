"""Lateness of made-up order lines."""

from __future__ import annotations

import datetime as dt

from basketry.plans.warehouse import late_line_arrivals
from basketry.sources.raw import SOURCE_SCHEMAS


def test_lines_are_joined_with_the_first_landing_without_a_sort(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, 1 + n)
    orders = [(i, 1, "prior", i, 2, 9, None, "a.csv", day(at)) for i, at in ((1, 0), (1, 5), (2, 2))]
    prior = [(1, p, p, 0, "l.csv", day(1)) for p in (1, 2, 2, 3)] + [(1, 4, 4, 0, "m.csv", day(9)), (2, 1, 1, 0, "l.csv", day(1)), (7, 1, 1, 0, "l.csv", day(1)), (None, 1, 1, 0, "l.csv", day(1))]
    for name, rows in (("shop_orders", orders), ("order_lines_prior", prior), ("order_lines_train", [(2, 5, 1, 0, "t.csv", day(3))])):
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    late = late_line_arrivals(spark, str(tmp_path))
    assert sorted(map(tuple, late.collect())) == [("prior", -1, 1), ("prior", 1, 4), ("prior", 9, 1), ("train", 1, 1)]
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
