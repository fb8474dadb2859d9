"""Streaming jobs over the stored tables, run until the available input is consumed.

The log feed (``feed_lines``), the listener events (``query_events``) and
the metric lines (``metric_lines``) are read as file streams of their
stored tables, so new files landing in a table folder become new
micro-batches.  Each job runs in a fresh folder under the session's
checkpoint directory (checkpoints, sinks and quarantine tables), drains
the input available at start, and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.jsonlog import parse_weblog_lines
from logpulse.operators import lateness
from logpulse.plans.access_log import SQL_EVENT_TIME_OF
from logpulse.plans.metrics import GRAPHITE_LINE_PARSE_SQL, METRIC_PATH_LABELS_SQL
from logpulse.plans.telemetry import QUERY_LIFECYCLE_RUNS_SQL, STREAMING_PROGRESS_GAUGES_SQL
from logpulse.session import work_dir
from logpulse.sources.generators import queue_positions
from logpulse.streaming import jobs
from logpulse.streaming.sockets import SocketLines, start_socket_lines
from logpulse.tables import read_table, read_table_stream

FEED = "feed_lines"
EVENTS = "query_events"
METRIC_LINES = "metric_lines"
CHUNKS = "socket_chunks"


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the log feed's ``.json`` files, as a stream."""
    return jobs.log_file_lines(read_table_stream(spark, data_dir, FEED))


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    base = work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line (whatever its file) parsed into the five typed record fields."""
    return parse_weblog_lines(read_table(spark, data_dir, FEED), "value", keep=("line_no",))


def feed_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "feed-invalid-lines")
    return jobs.start_invalid_line_quarantine(feed_stream(spark, data_dir), out, cp).wait().result()


def url_window_ranks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "urlranks")
    job = jobs.start_url_window_ranks(feed_stream(spark, data_dir), out, cp, view_name="urlranks")
    return job.wait().result()


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hits of the feed would come too late for each watermark delay."""
    lines = jobs.log_file_lines(read_table(spark, data_dir, FEED)).select("arrived", "line_no", "value")
    hits = jobs.content_url_events(jobs.parse_lines(lines)).select("arrived", "line_no", "timestamp")
    return lateness.watermark_delay_losses(hits, "timestamp", ["arrived", "line_no"])


def received_lines(spark: SparkSession, data_dir: str) -> SocketLines:
    """The lines in all captured socket bytes, after the connections have ended."""
    out, cp = _folders(spark, "socket-lines")
    job, lines = start_socket_lines(read_table_stream(spark, data_dir, CHUNKS), out, cp)
    job.wait()
    lines.close_connections()
    return lines


def socket_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of text received over sockets, with its connection and place."""
    return received_lines(spark, data_dir).read()


def socket_url_window_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit counts per content URL and window, from nothing but the text received over sockets."""
    out, cp = _folders(spark, "socket-urlranks")
    text = received_lines(spark, data_dir).follow().select("value")
    return jobs.start_url_window_ranks(text, out, cp, view_name="urlranks").wait().result()


def streaming_daily_content_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "daily-content-counts-stream")
    return jobs.start_daily_content_counts(feed_stream(spark, data_dir), out, cp).wait().result()


def url_window_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "url-window-counts-merge")
    return jobs.start_url_window_counts_merge(feed_stream(spark, data_dir), out, cp).wait().result()


def url_window_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "url-window-counts-watermarked")
    return jobs.start_url_window_counts_watermarked(feed_stream(spark, data_dir), out, cp).wait().result()


def approx_url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "url-window-counts-bounded")
    return jobs.start_url_window_counts_bounded(feed_stream(spark, data_dir), out, cp).wait().result()


def approx_distinct_hosts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "distinct-hosts-per-window")
    return jobs.start_distinct_hosts_per_window(feed_stream(spark, data_dir), out, cp).wait().result()


def stream_interval_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "interval-line-counts")
    return jobs.start_interval_line_counts(feed_stream(spark, data_dir), out, cp).wait().result()


def progress_gauges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "progress-gauges")
    events = read_table_stream(spark, data_dir, EVENTS)
    return jobs.start_progress_gauges(events, out, cp).wait().result()


def query_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "query-runs")
    events = read_table_stream(spark, data_dir, EVENTS)
    return jobs.start_query_runs(events, out, cp).wait().result()


def metric_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _folders(spark, "metric-points")
    lines = read_table_stream(spark, data_dir, METRIC_LINES)
    return jobs.start_metric_points(lines, out, cp).wait().result()


def _log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.log_file_lines(read_table(spark, data_dir, FEED))


def first_log_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the log file that arrived first (ties by file name)."""
    lines = _log_files(spark, data_dir)
    first = (lines.groupBy("file_name").agg(F.min("arrived").alias("first_arrival"))
             .orderBy("first_arrival", "file_name").limit(1))
    return lines.join(first.select("file_name"), "file_name", "left_semi")


def constant_stream_ticks(spark: SparkSession, data_dir: str, n_batches: int = 3,
                          interval: str = "2 seconds") -> DataFrame:
    """The first log file emitted again in each of three micro-batches."""
    out, cp = _folders(spark, "constant-stream")
    dataset = first_log_file(spark, data_dir).select("line_no", "value")
    result = jobs.constant_stream_job(spark, dataset, n_batches, out, cp, interval)
    return result.select("batch_id", "line_no", "value")


def queue_stream_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log file queued as one dataset, fed one per micro-batch, first ten lines shown."""
    base = work_dir(spark, "queue-stream")
    queue_dir, out, cp = f"{base}/queue", f"{base}/out", f"{base}/checkpoint"
    lines = _log_files(spark, data_dir)
    queued = queue_positions(lines, "file_name", [F.min("arrived")], "position")
    (queued.select("position", "line_no", "value").repartition("position")
     .write.partitionBy("position").parquet(queue_dir))
    n_batches = spark.read.parquet(queue_dir).select("position").distinct().count()
    result = jobs.queue_stream_job(spark, queue_dir, n_batches, out, cp, "line_no")
    return result.select("batch_id", "rank", "line_no", "value")


# ------------------------------------------------------ expected-result SQL (DuckDB)


SQL_OBJECT = "coalesce(json_type(j) = 'OBJECT', false)"
SQL_PARSED_FEED = (
    "SELECT line_no, file_name, arrived, value, " + SQL_OBJECT + " AS readable, "
    "CASE WHEN json_type(j, '$.host') = 'VARCHAR' THEN j->>'$.host' END AS host, "
    + SQL_EVENT_TIME_OF.replace("{ts}", "CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' "
                                "THEN j->>'$.timestamp' END") + " AS timestamp, "
    "CASE WHEN json_type(j, '$.request') = 'VARCHAR' THEN j->>'$.request' END AS request, "
    "CASE WHEN json_type(j, '$.http_reply') IN ('UBIGINT', 'BIGINT') "
    "THEN TRY_CAST(j->>'$.http_reply' AS INTEGER) END AS http_reply, "
    "CASE WHEN json_type(j, '$.bytes') IN ('UBIGINT', 'BIGINT') "
    "THEN TRY_CAST(j->>'$.bytes' AS BIGINT) END AS bytes "
    "FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_lines)")
SQL_JSON_FEED = f"SELECT * FROM ({SQL_PARSED_FEED}) WHERE file_name LIKE '%.json'"
SQL_URL = r"regexp_extract(request, '(?s)\AGET (.+) HTTP/\d.\d\z', 1)"
SQL_CONTENT_FILTER = ("coalesce(" + SQL_URL + " <> '' AND regexp_extract(right(" + SQL_URL
                      + r", 5), '(?s)\..*', 0) IN ('.html', '.htm', ''), false)")
SQL_VALID_CONTENT_FEED = (f"SELECT *, {SQL_URL} AS url FROM ({SQL_JSON_FEED}) "
                          f"WHERE http_reply IS NOT NULL AND bytes IS NOT NULL AND {SQL_CONTENT_FILTER}")

PARSE_FEED_LINES_SQL = f"SELECT line_no, host, timestamp, request, http_reply, bytes FROM ({SQL_PARSED_FEED})"

FEED_INVALID_LINES_SQL = (
    "SELECT line_no, file_name, value, reason FROM (SELECT *, CASE WHEN NOT readable THEN 'unreadable' "
    "WHEN http_reply IS NULL AND bytes IS NULL THEN 'http_reply,bytes' WHEN http_reply IS NULL THEN 'http_reply' "
    f"WHEN bytes IS NULL THEN 'bytes' END AS reason FROM ({SQL_JSON_FEED})) WHERE reason IS NOT NULL")

URL_WINDOW_RANKS_STREAM_SQL = (
    "SELECT url AS request, date_trunc('minute', timestamp) - to_minutes(i) AS window_start, "
    "date_trunc('minute', timestamp) - to_minutes(i) + INTERVAL 5 MINUTE AS window_end, count(*) AS count "
    f"FROM ({SQL_VALID_CONTENT_FEED}), range(5) AS r(i) WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3")

WATERMARK_DELAY_LOSSES_SQL = (
    "WITH k AS (SELECT epoch_us(max(timestamp) OVER (ORDER BY arrived, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(timestamp) AS lag "
    f"FROM ({SQL_VALID_CONTENT_FEED}) WHERE timestamp IS NOT NULL) "
    "SELECT CAST(d AS INTEGER) AS delay_minutes, (SELECT count(*) FROM k) AS kept_rows, "
    "(SELECT count(*) FROM k WHERE lag > d::BIGINT * 60000000) AS late_rows, "
    "(SELECT count(*) FROM k WHERE lag > d::BIGINT * 60000000) / nullif((SELECT count(*) FROM k), 0) AS late_share "
    "FROM unnest([0, 1, 5, 10, 30, 60, 360]) AS u(d)")

# A connection's bytes in order, copies left out, cut at line feeds.
SOCKET_TEXT_INGEST_SQL = (
    "SELECT connection_id, CAST(sum(octet_length(encode(line)) + 1) OVER (PARTITION BY connection_id ORDER BY i) "
    "- octet_length(encode(line)) - 1 AS BIGINT) AS byte_offset, regexp_replace(line, '\\r\\z', '') AS value FROM ("
    "SELECT connection_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i, len(lines) AS n FROM ("
    "SELECT connection_id, string_split(decode(unhex(string_agg(hex(payload), '' ORDER BY byte_offset))), chr(10)) AS lines "
    "FROM (SELECT DISTINCT connection_id, byte_offset, payload FROM socket_chunks) GROUP BY connection_id)) "
    "WHERE i < n OR line <> ''")

SOCKET_URL_WINDOW_RANKS_SQL = URL_WINDOW_RANKS_STREAM_SQL.replace(
    "FROM feed_lines", f"FROM (SELECT 0 AS line_no, '.json' AS file_name, NULL AS arrived, value FROM ({SOCKET_TEXT_INGEST_SQL}))")

URL_WINDOW_COUNTS_MERGE_SQL = URL_WINDOW_RANKS_STREAM_SQL
APPROX_URL_WINDOW_COUNTS_SQL = URL_WINDOW_RANKS_STREAM_SQL

STREAMING_DAILY_CONTENT_COUNTS_SQL = (
    "SELECT CAST(day(timestamp) AS INTEGER) AS dayOfMonth, request, count(*) AS count "
    f"FROM ({SQL_VALID_CONTENT_FEED}) GROUP BY 1, 2")

STREAM_INTERVAL_LINE_COUNTS_SQL = (
    "WITH c AS (SELECT CAST(floor(epoch_us(arrived) / 2000000) AS BIGINT) AS k, count(*) AS n "
    "FROM feed_lines WHERE file_name LIKE '%.json' GROUP BY 1), "
    "g AS (SELECT range AS k FROM range((SELECT min(k) FROM c), (SELECT max(k) FROM c) + 1)) "
    "SELECT make_timestamp(g.k * 2000000) AS interval_start, coalesce(c.n, 0) AS count FROM g LEFT JOIN c ON g.k = c.k")

SQL_FILE_ORDER = ("SELECT file_name, row_number() OVER (ORDER BY min(arrived), file_name) - 1 AS position "
                  "FROM feed_lines WHERE file_name LIKE '%.json' GROUP BY file_name")

CONSTANT_STREAM_TICKS_SQL = (
    "SELECT CAST(b.batch_id AS BIGINT) AS batch_id, f.line_no, f.value FROM feed_lines AS f "
    f"JOIN ({SQL_FILE_ORDER}) AS o ON f.file_name = o.file_name AND o.position = 0, "
    "range(3) AS b(batch_id)")

QUEUE_STREAM_BATCH_PREVIEW_SQL = (
    "SELECT batch_id, rank, line_no, value FROM (SELECT CAST(o.position AS BIGINT) AS batch_id, "
    "CAST(row_number() OVER (PARTITION BY o.position ORDER BY f.line_no) AS INTEGER) AS rank, f.line_no, f.value "
    f"FROM feed_lines AS f JOIN ({SQL_FILE_ORDER}) AS o ON f.file_name = o.file_name) WHERE rank <= 10")

PROGRESS_GAUGES_STREAM_SQL = STREAMING_PROGRESS_GAUGES_SQL
QUERY_RUNS_STREAM_SQL = QUERY_LIFECYCLE_RUNS_SQL

METRIC_POINTS_STREAM_SQL = (
    "SELECT g.line_id, g.path, g.value, g.ts, l.name, l.labels "
    f"FROM ({GRAPHITE_LINE_PARSE_SQL}) AS g LEFT JOIN ({METRIC_PATH_LABELS_SQL}) AS l ON g.path = l.path "
    "WHERE g.ok")
