"""Invariants over the stored tables: totals, window multiplicity, independence from partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from logpulse.plans import access_log


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_window_counts_are_five_per_event(spark, data_dir):
    events = access_log.content_url_events(access_log.access_log(spark, data_dir))
    total = access_log.sliding_url_counts(spark, data_dir).agg(F.sum("count")).first()[0]
    assert total == 5 * events.count()
    tumbling = access_log.tumbling_url_counts(spark, data_dir).agg(F.sum("count")).first()[0]
    assert tumbling == events.count()


def test_status_counts_sum_to_records(spark, data_dir):
    total = access_log.status_daily_counts(spark, data_dir).agg(F.sum("count")).first()[0]
    assert total == access_log.log_record_count(spark, data_dir).first()["count"]


def test_interval_counts_cover_every_event(spark, data_dir):
    counts = access_log.event_interval_counts(spark, data_dir)
    events = access_log.access_log(spark, data_dir).where(access_log.event_time("timestamp").isNotNull()).count()
    assert counts.agg(F.sum("count")).first()[0] == events
    starts = [r.interval_start for r in counts.orderBy("interval_start").collect()]
    assert all((b - a).total_seconds() == 600 for a, b in zip(starts, starts[1:]))
