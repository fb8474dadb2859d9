"""Visits, lateness and outages on small made-up rows with ties, gaps and busy keys."""

from __future__ import annotations

import datetime as dt
import random
import re

from logpulse.operators import lateness

T0 = dt.datetime(2025, 3, 8, 23, 40, tzinfo=dt.timezone.utc)


def get(page):
    return f"GET {page} HTTP/1.0"


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lag_is_the_same_in_any_partitioning(spark):
    draw = random.Random(5)
    events = [(draw.randint(0, 50), i, T0 + dt.timedelta(seconds=draw.randint(0, 9000))) for i in range(800)]  # many arrive at once
    latest, lags = None, []
    for _, _, at in sorted(events):
        lags.append((latest - at).total_seconds() if latest else 0)
        latest = max(latest or at, at)
    want = [(m, len(lags), sum(lag > 60 * m for lag in lags)) for m in lateness.DELAYS_MINUTES]
    table = spark.createDataFrame(events, "arrived int, line_no int, at timestamp")
    for parts in (1, 9):
        found = lateness.watermark_delay_losses(table.repartition(parts), "at", ["arrived", "line_no"]).collect()
        assert sorted(tuple(r)[:3] for r in found) == want
    nothing = lateness.watermark_delay_losses(table.limit(0), "at", ["arrived", "line_no"]).collect()
    assert [(r.kept_rows, r.late_rows, r.late_share) for r in nothing] == [(0, 0, None)] * 7
