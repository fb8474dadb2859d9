"""Listener-event and metric telemetry on small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

from logpulse.operators import metrics

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 5, 12, 0, tzinfo=UTC)


def progress(qid, run, batch, latency, rate_in=None, rate_out=None, state=(), watermark=None, name="q"):
    doc = {"id": qid, "runId": run, "name": name, "timestamp": "2025-03-05T12:00:00.000Z",
           "batchId": batch, "numInputRows": 10, "durationMs": {"triggerExecution": latency},
           "stateOperators": [{"numRowsTotal": r, "memoryUsedBytes": b, "numRowsUpdated": 0} for r, b in state],
           "sources": [], "sink": {"description": "MemorySink"}}
    if rate_in is not None:
        doc["inputRowsPerSecond"] = rate_in
    if rate_out is not None:
        doc["processedRowsPerSecond"] = rate_out
    if watermark is not None:
        doc["eventTime"] = {"watermark": watermark}
    return json.dumps(doc)


SNAPSHOT = """// 2025-03-06T15:32:50
// http://driver.example.com/metrics/json/

{"version": "4.0.0",
 "gauges": {"a.driver.jvm.heap.used": {"value": 10}, "a.driver.x.ratio": {"value": 0.5},
            "a.driver.y": {"value": null}},
 "counters": {"a.driver.c": {"count": 3}},
 "histograms": {"a.driver.h": {"count": 2, "min": 1, "max": 9, "mean": 5.0, "p50": 4, "p999": 9}},
 "meters": {},
 "timers": {"a.driver.t": {"count": 4, "mean": 2.5, "duration_units": "milliseconds", "rate_units": "calls/second"}}}
"""


def test_snapshot_flatten_latest_and_histograms(spark):
    dumps = spark.createDataFrame(
        [(1, "a", T0, SNAPSHOT), (1, "a", T0, SNAPSHOT), (2, "a", T0 + dt.timedelta(hours=1), SNAPSHOT.replace('"value": 10', '"value": 12')),
         (3, "a", T0, '{"gauges": {"a.b": {"value": 1}')],
        "dump_id long, app_id string, taken_at timestamp, document string")
    flat = metrics.flatten_snapshots(dumps)
    got = {(r.dump_id, r.kind, r.path, r.stat): r.value for r in flat.collect()}
    assert got[(1, "gauges", "a.driver.jvm.heap.used", "value")] == 10.0
    assert (1, "gauges", "a.driver.y", "value") not in got
    assert (1, "timers", "a.driver.t", "duration_units") not in got
    assert all(k[0] != 3 for k in got)
    assert flat.where("dump_id = 1").count() == 11
    latest = {(r.path, r.stat): r.value for r in metrics.latest_metric_values(flat).collect()}
    assert latest[("a.driver.jvm.heap.used", "value")] == 12.0
    hist = {(r.dump_id, r.path): r for r in metrics.distribution_table(dumps).collect()}
    assert len(hist) == 4
    h = hist[(1, "a.driver.h")]
    assert (h.kind, h["count"], h["min"], h.p50, h.p75, h.p999) == ("histograms", 2.0, 1.0, 4.0, None, 9.0)
    assert hist[(1, "a.driver.t")].mean == 2.5


PATH_CASES = [
    ("a.driver.jvm.heap.used", "jvm_memory_usage", {"application": "a", "executor_id": "driver", "mem_type": "heap", "qty": "used"}),
    ("a.1.jvm.pools.Metaspace.max", "jvm_memory_pools", {"application": "a", "executor_id": "1", "mem_type": "Metaspace", "qty": "max"}),
    ("a.driver.BlockManager.memory.memUsed_MB", "block_manager", {"application": "a", "executor_id": "driver", "type": "memory", "qty": "memUsed_MB"}),
    ("a.driver.DAGScheduler.job.allJobs", "DAG_scheduler", {"application": "a", "executor_id": "driver", "type": "job", "qty": "allJobs"}),
    ("a.driver.app.StreamingMetrics.streaming.receivers", "app_Metrics", {"application": "a", "executor_id": "driver", "type": "streaming", "qty": "receivers"}),
    ("a.driver.spark.streaming.q.latency", None, None),
    ("prefix.a.driver.jvm.heap.used", None, None),
    ("weblab.a.driver.jvm.heap.used", "jvm_memory_usage", {"application": "a", "executor_id": "driver", "mem_type": "heap", "qty": "used"}),
    ("prod.weblab.a.driver.DAGScheduler.job.allJobs", "DAG_scheduler", {"application": "a", "executor_id": "driver", "type": "job", "qty": "allJobs"}),
    ("a..jvm.heap.used", None, None),
]


def test_series_per_minute_shuffles_lines_once(spark):
    rows = [(9, "p 1 1741000000"), (3, "p 7 1741000000"), (4, "p 5 1741000019"), (5, "q 2 1741000019"), (6, "q nan 1741000020"),
            (7, "p 4 1741000020"), (8, "r NaN 1741000000"), (10, ""), (11, None), (12, "p -1 1741000020"), (12, "p -1 1741000020")]
    series = metrics.series_per_minute(spark.createDataFrame(rows, "line_id long, line string").repartition(5))
    plan = series._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.path, r.minute.minute, r.points, r.min_value, r.max_value, r.avg_value) for r in series.collect())
    assert got == [("p", 6, 2, 1.0, 5.0, 3.0), ("p", 7, 1, -1.0, -1.0, -1.0), ("q", 6, 1, 2.0, 2.0, 2.0)]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
