"""Plans for the days ahead, customers and demand shifts against plain versions on made-up demand."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from basketry.operators import customers as C
from basketry.operators import hierarchy as H
from basketry.operators import outlook as O
from basketry.operators import shifts as S
from basketry.operators.timeseries import NotEnoughHistoryError
from basketry.plans import outlook

FIRST = dt.date(2024, 3, 1)
DAY = dt.timedelta(1)
LINES = "user_id long, product_id long, aisle_id long, department_id long, department_name string, est_order_date date, order_hour int"


def window_of(spark, days):
    return spark.createDataFrame([(FIRST, FIRST + (days - 1) * DAY)], "start_ds date, end_ds date")


def lines_of(spark, demand):
    """One line for each unit of demand {(product, aisle, department): days}."""
    rows = [(1, p, a, d, f"d{d}", FIRST + i * DAY, 9) for (p, a, d), y in demand.items() for i, n in enumerate(y) for _ in range(int(n))]
    return spark.createDataFrame(rows, LINES)


def test_coherent_plan_is_the_optimum(spark):
    """The conditions for a minimum hold: no feasible change of a product's forecast lowers the sum."""
    rng = np.random.default_rng(4)
    groups = {(p, p % 5, p % 5 // 2 if p % 7 else 2): rng.poisson(rng.choice([0.1, 1, 4]), 45) for p in range(40)}
    groups[99, 0, 0] = np.r_[np.full(20, 30), np.zeros(25)]  # sold out: its base is 0, its weight large
    lines = lines_of(spark, groups)
    plan = H.coherent_plan(lines, window_of(spark, 45)).toPandas()
    assert len(plan) == plan.drop_duplicates(["ds", "level", "department_id", "aisle_id", "product_id"]).shape[0]
    assert set(plan.ds) == {FIRST + (44 + s) * DAY for s in range(1, 22)} and (plan.forecast >= 0).all()
    weight = {}
    for (p, a, d), y in groups.items():
        for key in ((d, a, p), (d, a, None), (d, None, None), (None, None, None)):
            weight[key] = weight.get(key, 0) + y.sum()
    key = lambda r: tuple(None if v != v else int(v) for v in (r.department_id, r.aisle_id, r.product_id))
    clipped = 0
    for _, day in plan.groupby("ds"):
        rows = {key(r): r for r in day.itertuples()}
        assert set(rows) == {k for k, w in weight.items() if w}
        for k, r in rows.items():
            if k[2] is None:
                below = sum(x.forecast for y, x in rows.items() if y[2] is not None and all(i is None or i == j for i, j in zip(k, y)))
                assert r.forecast == pytest.approx(below)
        pull = {k: (r.forecast - r.base) / weight[k] for k, r in rows.items()}
        for d, a, p in (k for k in rows if k[2] is not None):
            slope = pull[d, a, p] + pull[d, a, None] + pull[d, None, None] + pull[None, None, None]
            assert slope > -1e-9 and slope * rows[d, a, p].forecast < 1e-7
            clipped += slope > 1e-9
    assert clipped > 0


def test_bases_that_add_up_are_kept(spark):
    weekly = {(p, p % 2, 0): np.tile(np.arange(7) + p, 5) for p in range(4)}
    plan = H.coherent_plan(lines_of(spark, weekly), window_of(spark, 35)).toPandas()
    assert np.allclose(plan.base, plan.forecast, atol=1e-12)
    with pytest.raises(NotEnoughHistoryError, match="Not enough history"):
        H.coherent_plan(lines_of(spark, weekly), window_of(spark, 27))


def plain_slow_seller(y):
    size = gap = last = None
    forecasts = []
    for i, v in enumerate(y, 1):
        forecasts.append(0.95 * size / gap if size else 0.0)
        if v:
            size, gap = (v, i) if size is None else (size + 0.1 * (v - size), gap + 0.1 * (i - last - gap))
            last = i
    errors = np.array(forecasts[-21:]) - y[-21:]
    return int((y > 0).sum()), size, gap, 0.95 * size / gap if size else 0.0, np.sqrt((errors**2).mean())


def test_slow_sellers_equal_a_daily_loop(spark):
    rng = np.random.default_rng(6)
    series = [rng.poisson(rate, 50) for rate in (0.05, 0.2, 1, 3)] + [np.zeros(50), np.r_[np.zeros(49), 5], np.r_[np.zeros(30), 2, np.zeros(19)]]
    rows = [(FIRST + i * DAY, p, int(v)) for p, y in enumerate(series) for i, v in enumerate(y) if v]
    rows += [(FIRST - 3 * DAY, 4, 7), (FIRST + 60 * DAY, 0, 7)]  # outside the range
    got = O.slow_seller_forecast(spark.createDataFrame(rows, "ds date, product_id long, items long"), window_of(spark, 50)).collect()
    assert sorted(r.product_id for r in got) == list(range(7))
    for r in got:
        days, size, gap, forecast, rmse = plain_slow_seller(series[r.product_id])
        assert (r.selling_days, r.size is None) == (days, size is None)
        assert size is None or (r.size, r.gap) == pytest.approx((size, gap))
        assert r.forecast == pytest.approx(forecast) and r.rmse == pytest.approx(rmse, abs=1e-6)


def cost_of(y, cuts, penalty):
    ends = [0, *cuts, len(y)]
    return sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + penalty * len(cuts)


def test_divisions_are_the_cheapest():
    rng = np.random.default_rng(8)
    for _ in range(150):
        n, least = int(rng.integers(4, 15)), int(rng.integers(1, 5))
        y = rng.integers(0, 5, n) + 4.0 * (np.arange(n) > rng.integers(0, n)) * rng.integers(0, 2)
        penalty = float(rng.choice([0.5, 2, 8]))
        all_cuts = [c for k in range(n // least) for c in itertools.combinations(range(least, n - least + 1), k) if all(b - a >= least for a, b in zip(c, c[1:]))]
        best = min(cost_of(y, c, penalty) for c in all_cuts)
        starts, cost = S.cheapest_segments(y, least, penalty)
        assert cost == pytest.approx(best) and cost_of(y, starts[1:], penalty) == pytest.approx(best)
        assert len(starts) == min(len(c) + 1 for c in all_cuts if cost_of(y, c, penalty) < best + 1e-9)


def test_level_shifts_are_found(spark):
    y = {1: np.r_[np.full(30, 2), np.full(30, 9)], 2: np.full(60, 3), 3: np.r_[np.tile([0, 1], 20), np.zeros(20)]}
    rows = [(FIRST + i * DAY, p, int(v)) for p, days in y.items() for i, v in enumerate(days) if v]
    got = S.demand_level_shifts(spark.createDataFrame(rows, "ds date, product_id long, items long"), window_of(spark, 60)).collect()
    assert [(r.start_ds, r.level, r.change) for r in got if r.product_id == 1] == [(FIRST, 2, None), (FIRST + 30 * DAY, 9, 7)]
    assert [(r.start_ds, r.end_ds, r.cost) for r in got if r.product_id == 2] == [(FIRST, FIRST + 59 * DAY, 0)]
    for p in y:
        mine = sorted((r.start_ds, r.end_ds) for r in got if r.product_id == p)
        assert mine[0][0] == FIRST and mine[-1][1] == FIRST + 59 * DAY
        assert all(b[0] - a[1] == DAY for a, b in zip(mine, mine[1:]))


def test_active_customers_are_near_the_exact_numbers(spark):
    rng = np.random.default_rng(2)
    n, days = 30_000, 120
    rows = [(int(u), 1, 1, 1, f"d{d}", FIRST + int(t) * DAY, 9) for u, d, t in zip(rng.integers(0, 9_000, n), rng.integers(0, 2, n), rng.choice([t for t in range(days) if t != 60], n))]
    lines = spark.createDataFrame(rows, LINES)
    halves = [lines.filter(f"est_order_date {sign} DATE'2024-04-10'") for sign in ("<", ">=")]
    levels = 6
    daily = C.daily_customers(halves[0]).unionByName(C.daily_customers(halves[1])).unionByName(C.daily_customers(halves[1].limit(0)))
    got = C.active_customers(daily, C.day_blocks(daily, levels), levels, (1, 7, 91, 364)).collect()
    assert len(got) == days * 4 * 3
    for r in got[::7]:
        last = (r.ds - FIRST).days
        mine = [u for u, _, _, _, d, t, _ in rows if (r.department in (d, "ALL")) and last - r.window_days < (t - FIRST).days <= last]
        assert r.lines == len(mine) and abs(r.customers - len(set(mine))) <= max(1, 0.05 * len(set(mine)))


def test_plans_run_from_the_source_tables(spark, small_dir):
    for query in (outlook.coherent_demand_plan, outlook.slow_seller_forecast, outlook.demand_level_shifts):
        assert query(spark, small_dir).count() > 0
