"""Column functions on literal edge cases: request lines, numbers, timestamps, JSON lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logpulse.functions.requests import is_content_url, request_url, url_extension
from logpulse.functions.times import event_time, written_day_of_month

# request, url, extension, is content
REQUEST_CASES = [
    ("GET /a/index.html HTTP/1.0", "/a/index.html", ".html", True),
    ("GET /a/b.htm HTTP/1.1", "/a/b.htm", ".htm", True),
    ("GET / HTTP/1.0", "/", "", True),
    ("GET /docs/ HTTP/1.0", "/docs/", "", True),
    ("GET /a.shtml HTTP/1.0", "/a.shtml", "", True),
    ("GET /f.woff2 HTTP/1.0", "/f.woff2", "", True),
    ("GET /x.gif?w=100 HTTP/1.0", "/x.gif?w=100", "", True),
    ("GET /a b.html HTTP/1.0", "/a b.html", ".html", True),
    ("GET /a.html HTTP/1x0", "/a.html", ".html", True),
    ("GET /i/logo.gif HTTP/1.0", "/i/logo.gif", ".gif", False),
    ("GET /i/p.jpeg HTTP/1.0", "/i/p.jpeg", ".jpeg", False),
    ("GET /A.HTML HTTP/1.0", "/A.HTML", ".HTML", False),
    ("GET /v1.2/ HTTP/1.0", "/v1.2/", ".2/", False),
    ("GET /a..htm HTTP/1.0", "/a..htm", "..htm", False),
    ("GET /a.htm? HTTP/1.0", "/a.htm?", ".htm?", False),
    ("GET /a.html HTTP/2", "", "", False),
    ("GET /a.html", "", "", False),
    ("GET /a.html HTTP/1.0 x", "", "", False),
    ("GET /a.html HTTP/1.0\n", "", "", False),
    ("POST /a.html HTTP/1.0", "", "", False),
    ("get /a.html HTTP/1.0", "", "", False),
    ("GET  HTTP/1.0", "", "", False),
    ("", "", "", False),
    (None, None, None, False),
    ("GET /a HTTP/1.0 HTTP/1.1", "/a HTTP/1.0", ".0", False),
    ("GET /é/ü.html HTTP/1.0", "/é/ü.html", ".html", True),
    ("GET /日本語.htm HTTP/1.0", "/日本語.htm", ".htm", True),
]


def test_request_classification(spark):
    df = spark.createDataFrame([(r[0],) for r in REQUEST_CASES], "request string")
    url = request_url("request")
    got = df.select("request", url.alias("url"), url_extension(url).alias("ext"),
                    is_content_url(url).alias("ok")).collect()
    assert [tuple(r) for r in got] == REQUEST_CASES


DAY_CASES = [
    ("2025-03-01T23:30:00.000-05:00", 1),
    ("1995-07-01T23:30:00.000-04:00", 1),
    ("2025-03-05 10:00:00", 5),
    ("2025-03-31", 31),
    ("2025-02-30T01:00:00Z", None),
    ("01/Mar/2025:23:30:00 -0500", None),
    ("x", None), ("-", None), ("", None), (None, None),
    ("2025-03-01\n", None),
    ("2025-03-01x", None),
]


def test_written_day_of_month(spark):
    df = spark.createDataFrame([(c[0],) for c in DAY_CASES], "t string")
    assert [r[0] for r in df.select(written_day_of_month("t")).collect()] == [c[1] for c in DAY_CASES]


def test_event_time_forms(spark):
    utc = dt.timezone.utc
    cases = [
        ("2025-03-01T23:30:00.000-05:00", dt.datetime(2025, 3, 2, 4, 30, tzinfo=utc)),
        ("2025-03-01T06:36:38.619Z", dt.datetime(2025, 3, 1, 6, 36, 38, 619000, tzinfo=utc)),
        ("2025-03-01T06:36:38", dt.datetime(2025, 3, 1, 6, 36, 38, tzinfo=utc)),
        ("2025-03-01 06:36:38", dt.datetime(2025, 3, 1, 6, 36, 38, tzinfo=utc)),
        ("01/Mar/2025:23:30:00 -0500", None), ("x", None), ("", None), (None, None),
        ("2025-02-30T01:00:00Z", None), ("2025", None), ("2025-03-01", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(F.unix_micros(event_time("t"))).collect()]
    want = [None if c[1] is None else int(c[1].timestamp() * 1_000_000) for c in cases]
    assert got == want


def test_event_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2025-03-01T06:36:38",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 3, 1, 6, 36, 38, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


BASE_LINE = ('{"host": "h", "timestamp": "1995-07-01T23:30:00.000-04:00", '
             '"request": "GET / HTTP/1.0", "http_reply": 200, "bytes": 1}')


def test_single_regex_content_check_equals_two_step_definition(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from logpulse.functions.requests import content_request_pattern, is_content_request, matched_request_url

    pieces = st.sampled_from(["GET ", "GET", " HTTP/1.0", " HTTP/1.1", " HTTP/2", "HTTP/1x0", ".", "..", ".html",
                              ".htm", ".HTML", "html", "htm", "a", "/", " ", "\n", "é", "日", "\U0001F600", "?x=1", "5"])
    lines = st.lists(pieces, min_size=0, max_size=8).map("".join)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(lines, min_size=1, max_size=40))
    def check(batch):
        df = spark.createDataFrame([(x,) for x in batch] + [(None,)], "request string")
        url = request_url("request")
        two_step = is_content_url(url)
        rows = df.select(two_step.alias("a"), is_content_request("request").alias("b"),
                         F.when(two_step, url).alias("u"),
                         F.when(two_step, matched_request_url("request")).alias("v")).collect()
        assert all(r.a == r.b and r.u == r.v for r in rows)

    check()
    for extensions in ([".gif"], [".html"], [""], [".a.b", ".toolong"], []):
        df = spark.createDataFrame([(x,) for x, _, _, _ in REQUEST_CASES] +
                                   [("GET /x.a.b HTTP/1.0",), ("GET .gif HTTP/1.0",), ("GET /a.gif HTTP/1.0",)],
                                   "request string")
        rows = df.select(is_content_url(request_url("request"), extensions).alias("a"),
                         is_content_request("request", extensions).alias("b")).collect()
        assert all(r.a == r.b for r in rows), (extensions, content_request_pattern(extensions))
