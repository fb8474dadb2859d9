"""Streaming jobs: stream equals batch, restarts, idempotent sinks, replay and queue semantics."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from logpulse.sources.socket import socket_lines
from logpulse.streaming import jobs
from logpulse.streaming.sinks import MergeByKey

UTC = dt.timezone.utc


def line(ts, request="GET /a.html HTTP/1.0", reply=200, size=1):
    return json.dumps({"host": "h.example.org", "timestamp": ts, "request": request,
                       "http_reply": reply, "bytes": size})


def window_counts(df):
    return {(r.request, r.window_start.astimezone(UTC).strftime("%H:%M")): r["count"] for r in df.collect()}


def test_merge_sink_rerun_changes_nothing(spark, scratch):
    events = spark.createDataFrame(
        [("/a", dt.datetime(2024, 1, 1, 0, 2, tzinfo=UTC)), ("/a", dt.datetime(2024, 1, 1, 0, 3, tzinfo=UTC)),
         ("/b", dt.datetime(2024, 1, 2, 0, 0, tzinfo=UTC))], "request string, timestamp timestamp")
    sink = MergeByKey(spark, scratch, "window_day", jobs._window_partials("5 minutes", "1 minute"), jobs._sum_counts)
    sink(events, 0)
    sink(events.limit(1), 1)
    before = window_counts(sink.read())
    sink(events.limit(1), 1)
    assert window_counts(sink.read()) == before
    assert before[("/a", "00:02")] == 3 and before[("/a", "23:58")] == 2
    assert sum(before.values()) == 5 * 3 + 5


def test_merged_table_stays_a_few_runs_and_survives_a_restart(spark, scratch):
    def sink():
        return MergeByKey(spark, scratch, "key", lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")),
                          lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")), spark.createDataFrame([], "key long, n long").schema)

    MergeByKey.MERGED, before = 3, MergeByKey.MERGED
    try:
        table = sink()
        assert table.read().count() == 0
        for batch in range(14):
            if batch == 7:
                table = sink()  # another process goes on, and batch 6 runs again
                table(spark.createDataFrame([(6, 1), (99, 1)], "key long, n long"), 6)
            table(spark.createDataFrame([(batch, 1), (99, 1)], "key long, n long"), batch)
            assert len(table._runs()) <= 5
        assert {r.key: r.n for r in sink().read().collect()} == {99: 14, **dict.fromkeys(range(14), 1)}
        rows = [spark.read.parquet(run).count() for run in table._runs()]
        assert rows == [10, 4, 2, 2]  # nine batches, three, and the last two by themselves
    finally:
        MergeByKey.MERGED = before


def write_files(root, files):
    for i, (name, lines) in enumerate(files):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("".join(v + "\n" for v in lines))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_queue_feeds_one_dataset_per_batch(spark, scratch):
    lines = spark.createDataFrame([("q0", 1, "a"), ("q0", 2, "b"), ("q2", 3, "c")] +
                                  [("q3", 10 + i, f"v{i}") for i in range(12)],
                                  "dataset string, line_no long, value string")
    order = {"q0": 0, "q2": 2, "q3": 3}
    queued = lines.withColumn("position", F.udf(lambda d: order[d], "long")("dataset"))
    queued.select("position", "line_no", "value").write.partitionBy("position").parquet(f"{scratch}/queue")
    result = jobs.queue_stream_job(spark, f"{scratch}/queue", 4, f"{scratch}/out", f"{scratch}/cp",
                                   "line_no", show=False)
    got = {}
    for r in result.collect():
        got.setdefault(r.batch_id, []).append((r.rank, r.value))
    assert {k: sorted(v) for k, v in got.items()} == {
        0: [(1, "a"), (2, "b")], 2: [(1, "c")], 3: [(i + 1, f"v{i}") for i in range(10)]}


def test_queue_batch_reads_its_own_position_when_its_turn_comes(spark, scratch, monkeypatch):
    def put(position):
        rows = spark.createDataFrame([(position, f"v{position}")], "line_no long, value string")
        rows.write.parquet(f"{scratch}/queue/position={position}")

    def show(*said):  # the second dataset is queued while the first is shown
        if said == ("batch 0",):
            put(1)

    monkeypatch.setattr(jobs, "print", show, raising=False)
    put(0)
    result = jobs.queue_stream_job(spark, f"{scratch}/queue", 2, f"{scratch}/out", f"{scratch}/cp", "line_no")
    assert sorted((r.batch_id, r.value) for r in result.collect()) == [(0, "v0"), (1, "v1")]


def test_socket_source_is_a_value_stream(spark):
    df = socket_lines(spark, "localhost", 9999)
    assert df.isStreaming and df.columns == ["value"]


def test_ranks_from_a_plain_text_stream(spark, scratch):
    write_files(f"{scratch}/in", [("a.json", [line("2024-01-01T00:04:59Z"), "{bad"])])
    text = spark.readStream.text(f"{scratch}/in")
    job = jobs.start_url_window_ranks(text, f"{scratch}/out", f"{scratch}/cp", view_name=None).wait()
    assert sum(window_counts(job.result()).values()) == 5
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/invalid").collect()] == [("{bad", "unreadable")]
