"""The plan of the coming days: features, choice of the model, and its forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from basketry.operators import timeseries as TS
from basketry.plans import forecast as PF
from basketry.plans import models as PM

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(80)]


def panel(spark, **series):
    rows = [(d, name, float(v)) for name, values in series.items() for d, v in zip(DAYS, values)]
    return spark.createDataFrame(rows, "ds date, department string, items double")


def test_plan_never_does_worse_than_the_last_week_repeated(spark, small_dir):
    plan = PM.future_demand_plan(spark, small_dir).toPandas()
    known = PF.trim_to_steady_state(spark, small_dir).toPandas().sort_values("ds")
    naive = PF.future_naive_forecast(spark, small_dir).toPandas().set_index(["department", "step"])["forecast"]
    assert (plan["forecast"] >= 0).all()
    assert set(plan["department"]) == set(known["department"])
    for department, rows in plan.groupby("department"):
        y = known.loc[known["department"] == department, "items"].to_numpy()
        error = np.sqrt(np.mean((np.resize(y[-28:-21], 21) - y[-21:]) ** 2))
        assert len(rows) == 21 and rows["model"].nunique() == 1 and rows["holdout_rmse"].iloc[0] <= error
        if rows["model"].iloc[0] == "seasonal_naive":
            assert list(rows.sort_values("step")["forecast"]) == list(naive[department].sort_index())


def test_short_history_fails(spark, monkeypatch):
    monkeypatch.setattr(PF, "trim_to_steady_state", lambda *a: panel(spark, a=[1.0] * 35))
    with pytest.raises(TS.NotEnoughHistoryError, match="Not enough history"):
        PM.future_demand_plan(spark, "unread")
