"""Inputs that once spoiled a job: trailing text after JSON, epochs out of range, histories without spread."""

from __future__ import annotations

from pyspark.sql import functions as F
from logpulse.operators.metrics import parse_metric_lines


def test_an_epoch_out_of_range_keeps_its_row(spark):
    lines = spark.createDataFrame([("a.b 1 1741000000000000",), ("a.b 1 1741000000",)], "line string")
    assert [(r.ok, r.ts is None) for r in parse_metric_lines(lines).orderBy(F.length("line").desc()).collect()] == [(True, True), (True, False)]


def test_points_without_a_time_are_left_out(spark):
    from logpulse.operators.metrics import series_per_minute
    lines = spark.createDataFrame([(1, "a.b 1 1741000000000000"), (2, "a.b 2 1741000001000000"), (3, "a.b 3 1741000000")], "line_id long, line string")
    assert [(r.points, r.avg_value) for r in series_per_minute(lines).collect()] == [(1, 3.0)]


def test_no_counts_are_written_and_read_back(spark, tmp_path):
    from logpulse.plans.access_log import read_daily_content_counts, write_daily_content_counts
    nothing = spark.createDataFrame([], "dayOfMonth int, request string, count long")
    write_daily_content_counts(nothing, str(tmp_path / "counts"))
    assert read_daily_content_counts(spark, str(tmp_path / "counts")).count() == 0
    some = spark.createDataFrame([(1, "a", 2), (None, "b", 1), (31, "é", 3)], nothing.schema)
    write_daily_content_counts(some, str(tmp_path / "counts"))
    assert sorted(map(str, read_daily_content_counts(spark, str(tmp_path / "counts")).collect())) == sorted(map(str, some.collect()))
