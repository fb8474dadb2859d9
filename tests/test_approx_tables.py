"""Approximate jobs on the stored tables, checked against exact answers computed in DuckDB."""

from __future__ import annotations

import os

import pytest

from logpulse.plans import access_log, streams
from tests.compare import duck


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


def test_approx_top_content_pages_bounds(spark, data_dir, con):
    exact_sql = (f"SELECT {access_log.SQL_DAY} AS d, request, count(*) AS n FROM ({access_log.SQL_CONTENT_ROWS}) "
                 f"WHERE {access_log.SQL_REPLY} IS NOT NULL AND {access_log.SQL_BYTES} IS NOT NULL GROUP BY 1, 2")
    exact = {(d, r): n for d, r, n in con.sql(exact_sql).fetchall()}
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {(r.dayOfMonth, r.request): r["count"] for r in access_log.approx_top_content_pages(spark, data_dir).collect()}
    assert len(got) == 20
    for key, c in got.items():
        assert exact[key] <= c <= exact[key] + 0.001 * total
    for key, n in exact.items():
        if n > twentieth + 0.001 * total:
            assert key in got


def test_approx_distinct_urls_per_day(spark, data_dir, con):
    exact_sql = (f"SELECT {access_log.SQL_DAY} AS d, count(DISTINCT url) FROM ({access_log.SQL_CONTENT_ROWS}) GROUP BY 1")
    exact = dict(con.sql(exact_sql).fetchall())
    got = {r.dayOfMonth: r.distinct_urls for r in access_log.approx_distinct_urls_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_distinct_hosts_per_window(spark, data_dir, con):
    import datetime as dt
    exact_sql = ("SELECT epoch(time_bucket(INTERVAL 5 MINUTE, timestamp)) AS w, count(DISTINCT host) "
                 f"FROM ({streams.SQL_JSON_FEED}) WHERE timestamp IS NOT NULL GROUP BY 1")
    exact = {int(w): n for w, n in con.sql(exact_sql).fetchall()}
    rows = streams.approx_distinct_hosts_per_window(spark, data_dir).collect()
    got = {int(r.window_start.replace(tzinfo=r.window_start.tzinfo or dt.timezone.utc).timestamp()): r.distinct_hosts
           for r in rows}
    assert set(got) == set(exact)
    for window, n in exact.items():
        assert abs(got[window] - n) <= 0.05 * n


def test_url_traffic_forecast_matches_brute_force(spark, data_dir, con):
    import datetime as dt

    import numpy as np
    daily_sql = (f"SELECT url, CAST(substr(timestamp, 1, 10) AS DATE) AS d, count(*) AS n "
                 f"FROM ({access_log.SQL_CONTENT_ROWS}) WHERE {access_log.SQL_DAY} IS NOT NULL GROUP BY 1, 2")
    daily = con.sql(daily_sql).fetchall()
    first = min(d for _, d, _ in daily)
    last = max(d for _, d, _ in daily)
    days = (last - first).days + 1
    series = {}
    for url, d, n in daily:
        series.setdefault(url, np.zeros(days))[(d - first).days] += n
    got = {r.request: r for r in access_log.url_traffic_forecast(spark, data_dir).collect()}
    assert set(got) == set(series)
    for url, y in series.items():
        slope, intercept = np.polyfit(np.arange(days), y, 1)
        row = got[url]
        assert row.total_hits == int(y.sum())
        assert row.trend_per_day == pytest.approx(slope, abs=1e-9)
        assert row.forecast_hits == pytest.approx(max(0.0, intercept + slope * days), abs=1e-6)
        assert row.forecast_date == last + dt.timedelta(days=1)
