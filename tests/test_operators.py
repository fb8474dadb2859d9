"""Batch operators on small built inputs, including nulls, repeats and ties."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.operators import approx, forecast, traffic

UTC = dt.timezone.utc


def test_top_by_count_breaks_ties(spark):
    rows = [(d, f"GET /{c}.html HTTP/1.0", n) for d, c, n in
            [(None, "b", 5), (3, "a", 5), (2, "z", 5), (2, "a", 5), (1, "q", 9), (4, "m", 1)]]
    counts = spark.createDataFrame(rows, "dayOfMonth int, request string, count long")
    top = [(r.dayOfMonth, r.request) for r in traffic.top_by_count(counts, 4).collect()]
    assert top == [(1, "GET /q.html HTTP/1.0"), (None, "GET /b.html HTTP/1.0"),
                   (2, "GET /a.html HTTP/1.0"), (2, "GET /z.html HTTP/1.0")]


def test_per_day_top_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, 3, None]), f"GET /p{rnd.randint(0, 30)}.html HTTP/1.0", rnd.randint(1, 6))
            for _ in range(400)]
    counts = (spark.createDataFrame(rows, "dayOfMonth int, request string, n int")
              .groupBy("dayOfMonth", "request").agg(F.sum("n").cast("long").alias("count")))
    got = {(r.dayOfMonth, r.rank): (r.request, r["count"]) for r in traffic.per_day_top_content_pages(counts, 10).collect()}
    want = {}
    for day in (1, 2, 3):
        totals = {}
        for d, req, n in rows:
            if d == day:
                totals[req] = totals.get(req, 0) + n
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (req, c) in enumerate(ranked, 1):
            want[(day, i)] = (req, c)
    assert got == want


def _ts(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


def test_heavy_hitters_bounds_against_exact_counts(spark):
    rnd = random.Random(11)
    # A hot key with a third of all rows, a few warm keys and a long tail.
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(100 + 10 * i)]
    keys += [f"tail{rnd.randint(0, 4000)}" for _ in range(4000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)
    n, error = 10, 0.01
    got = {r.k: r["count"] for r in approx.heavy_hitters(df, "k", n, error).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    total = len(keys)
    tenth = sorted(exact.values(), reverse=True)[n - 1]
    assert len(got) == n
    for k, c in got.items():
        assert exact[k] <= c <= exact[k] + error * total
    for k, c in exact.items():
        if c > tenth + error * total:
            assert k in got


def test_approx_top_day_requests_keeps_null_days(spark):
    rows = [(None, "GET /x.html HTTP/1.0")] * 5 + [(3, "GET /y.html HTTP/1.0")] * 3 + [(3, "GET /z|q.html HTTP/1.0")] * 4
    df = spark.createDataFrame(rows, "dayOfMonth int, request string")
    got = [(r.dayOfMonth, r.request, r["count"]) for r in approx.approx_top_day_requests(df, 3).collect()]
    assert got == [(None, "GET /x.html HTTP/1.0", 5), (3, "GET /z|q.html HTTP/1.0", 4), (3, "GET /y.html HTTP/1.0", 3)]


def test_approx_distinct_and_quantiles(spark):
    rnd = random.Random(3)
    rows = [("d1", f"u{rnd.randint(0, 5000)}") for _ in range(20000)] + [("d2", f"v{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in approx.approx_distinct(df, ["g"], "v", "n").collect()}
    exact = {g: len({v for gg, v in rows if gg == g}) for g in ("d1", "d2")}
    for g in exact:
        assert abs(got[g] - exact[g]) <= 0.05 * exact[g]
    values = [rnd.randint(1, 100000) for _ in range(5000)]
    lat = spark.createDataFrame([("q", v) for v in values], "name string, latency long")
    q = approx.approx_quantiles(lat, ["name"], "latency", {"p50": 0.5, "p99": 0.99}, count_col="n").first()
    assert q.n == 5000
    ordered = sorted(values)
    for name, prob in (("p50", 0.5), ("p99", 0.99)):
        share = sum(1 for v in ordered if v <= q[name]) / len(ordered)
        assert abs(share - prob) <= 0.01


def test_linear_trend_forecast_matches_least_squares(spark):
    first = dt.date(2025, 3, 1)
    hits = {"/a": {0: 5, 1: 7, 3: 11, 6: 2}, "/b": {2: 4}, "/c": {0: 1, 6: 13}}
    rows = [(k, first + dt.timedelta(days=d), n) for k, series in hits.items() for d, n in series.items()]
    daily = spark.createDataFrame(rows, "request string, date date, hits long")
    got = {r.request: r for r in forecast.linear_trend_forecast(spark, daily).collect()}
    for key, series in hits.items():
        y = np.array([series.get(d, 0) for d in range(7)], dtype=float)
        slope, intercept = np.polyfit(np.arange(7), y, 1)
        assert got[key].history_days == 7
        assert got[key].trend_per_day == pytest.approx(slope)
        assert got[key].forecast_hits == pytest.approx(max(0.0, intercept + slope * 7))
        assert got[key].forecast_date == first + dt.timedelta(days=7)
