"""Many-series scans against plain loops, and the alert monitor against the alerts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from basketry.operators.timeseries import NotEnoughHistoryError
from basketry.plans import forecast as PF
from basketry.plans import jobs as J
from basketry.sources.store import TableStore

FIRST = dt.date(2024, 3, 1)


def demand(spark, days):
    """Made-up demand of three series, the third of them only before the range."""
    rng = np.random.default_rng(9)
    y = rng.integers(0, 6, (3, days))
    y[2] = 0
    rows = [(FIRST + dt.timedelta(d), k, "x", int(v)) for k in range(3) for d, v in enumerate(y[k]) if v]
    rows.append((FIRST - dt.timedelta(9), 2, "x", 4))
    window = spark.createDataFrame([(FIRST, FIRST + dt.timedelta(days - 1))], "start_ds date, end_ds date")
    return y, rows, window


def test_monitor_raises_the_alerts_of_the_stored_evaluation(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert J.alert_monitor(spark, small_dir, store).count() == 0
    assert J.evaluation_readiness(spark, small_dir, store).first().table_exists is False
    J.publish_evaluation(spark, small_dir, store)
    key = lambda df: sorted(map(tuple, df.select("department", "ds", "deviation_pct", "message").collect()))
    alerts = key(J.alert_monitor(spark, small_dir, store))
    assert alerts and alerts == key(PF.high_severity_alerts(spark, small_dir))
    assert store.read("monitor", "anomaly_scan").count() == PF.anomaly_scan(spark, small_dir).count()
