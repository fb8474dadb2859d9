"""Lines joined from bytes received in chunks, on small made-up connections."""

from __future__ import annotations

import random

from logpulse.session import session_settings
from logpulse.streaming import sockets
from logpulse.tables import read_table_stream

SCHEMA = "chunk_id long, connection_id long, byte_offset long, payload binary, received_at timestamp"


def chunks_of(connection, data, size, first_id):
    return [(first_id + i, connection, at, bytearray(data[at:at + size]), None) for i, at in enumerate(range(0, len(data), size))]


def expected(connections):
    """Connection, offset and text of every line, the last one without a line end included."""
    rows = []
    for connection, data in connections.items():
        at = 0
        for line in data.split(b"\n"):
            if at < len(data):
                rows.append((connection, at, line.removesuffix(b"\r").decode("utf-8", "replace")))
            at += len(line) + 1
    return sorted(rows)


def run(spark, scratch):
    stream = read_table_stream(spark, f"{scratch}/tables", "socket_chunks", max_files_per_trigger=1)
    job, lines = sockets.start_socket_lines(stream, f"{scratch}/out", f"{scratch}/cp")
    job.wait()
    return lines


def found(lines):
    return sorted(tuple(row) for row in lines.read().collect())


def test_lines_survive_any_cut_order_copy_and_restart(spark, scratch):
    text = "é漢 first\r\n\n{\"a\": 1}\n  \r\nlast 🙂 line\r\n".encode()
    connections = {1: text * 30, 2: b"x" * 500 + b"\nrest \xe6\xbc", 3: b"\n\n", 4: b"only"}
    rows = [row for n, (c, data) in enumerate(connections.items()) for row in chunks_of(c, data, (7, 40, 1, 9)[n], 10_000 * n)]
    random.Random(4).shuffle(rows)
    half = len(rows) // 2
    table = f"{scratch}/tables/socket_chunks.parquet"
    for part in (rows[:half], rows[:20] + rows[half:]):  # twenty chunks come twice, in different micro-batches
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(table)
        lines = run(spark, scratch)
    want = expected(connections)
    cut_off = [(2, 501, "rest �"), (4, 0, "only")]
    assert found(lines) == [row for row in want if row not in cut_off]
    lines.close_connections()
    lines.close_connections()
    assert found(lines) == want
    spark.createDataFrame(chunks_of(5, b"new\n", 2, 90_000), SCHEMA).write.mode("append").parquet(table)
    assert found(run(spark, scratch)) == sorted([*want, (5, 0, "new")])


def test_a_finished_batch_is_not_published_again(spark, scratch):
    sink = sockets.SocketLines(spark, scratch)
    sink(spark.createDataFrame(chunks_of(1, b"a\nb", 2, 0), SCHEMA), 0)
    sink(spark.createDataFrame(chunks_of(1, b"other\n", 9, 5), SCHEMA), 0)
    assert found(sink) == [(1, 0, "a")]


def test_one_busy_connection_is_shared_out(spark, scratch):
    data = b"".join(b"line %d\n" % i for i in range(4000))
    pieces = spark.createDataFrame(chunks_of(1, data, 11, 0), SCHEMA).mapInArrow(sockets._cut, sockets.PIECES)
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = sockets._joined(pieces.where(sockets.PARTIAL), f"{scratch}/ranges")
    assert [bytes(row.bytes) for row in joined.where(sockets.PARTIAL).collect()] == [b""]  # the next line begins there
    tasks = spark.read.parquet(f"{scratch}/ranges").selectExpr("_metadata.file_name AS task").groupBy("task").count().collect()
    assert len(tasks) > 3 and max(row["count"] for row in tasks) < 0.5 * sum(row["count"] for row in tasks)
