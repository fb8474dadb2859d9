"""Batch jobs over ``access_log``: raw web access-log records, all fields text.

Binding, content-page rankings, event-time windows and approximate
variants.  Reads are column-pruned by Catalyst (a ranking reads only
``timestamp`` and ``request``) and the regex predicates run inside
whole-stage code generation right above the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.once import computed_once
from logpulse.functions.times import event_time, written_date, written_day_of_month
from logpulse.operators import approx, binding, forecast, reports, traffic, visits, windows
from logpulse.schema import RAW_ACCESS_LOG_SCHEMA
from logpulse.session import work_dir
from logpulse.streaming.jobs import DAILY_COUNT_SCHEMA
from logpulse.streaming.sinks import read_partitioned
from logpulse.tables import read_table, table_path

TABLE = "access_log"


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def access_log_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records read with their declared schema (no inference)."""
    return spark.read.schema(RAW_ACCESS_LOG_SCHEMA).parquet(table_path(data_dir, TABLE))


def with_event_time(df: DataFrame, out_col: str = "event_time") -> DataFrame:
    return df.withColumn(out_col, event_time("timestamp"))


def content_url_events(df: DataFrame) -> DataFrame:
    """Content GET records as (request = URL, event_time), readable times only."""
    urls = traffic.content_urls(df)
    return (computed_once(urls, ["request"], {"event_time": event_time("timestamp")})
            .where(F.col("event_time").isNotNull()))


# ---------------------------------------------------------------- ingestion

def log_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record, before any cast, validation or filter."""
    return access_log(spark, data_dir).agg(F.count(F.lit(1)).alias("count"))


def http_status_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status text replaced by its integer value, null where it is not one."""
    return binding.cast_status(access_log(spark, data_dir))


def weblog_bind_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.bind_weblog(access_log(spark, data_dir), on_invalid="drop")


def weblog_bind_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding that fails the job on the first invalid record."""
    return binding.bind_weblog(access_log(spark, data_dir), on_invalid="fail")


def weblog_invalid_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.quarantine_invalid(access_log(spark, data_dir))


def invalid_record_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.invalid_reason_counts(access_log(spark, data_dir))


def request_day_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.day_projection(access_log(spark, data_dir))


def request_line_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.request_classification(access_log(spark, data_dir))


def content_page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.content_filter(access_log(spark, data_dir))


def content_url_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.content_urls(access_log(spark, data_dir))


def status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (dayOfMonth, integer status) after the lenient status cast."""
    df = binding.cast_status(access_log(spark, data_dir))
    return (df.groupBy(written_day_of_month("timestamp").alias("dayOfMonth"), F.col("http_reply"))
            .agg(F.count(F.lit(1)).alias("count")))


# ----------------------------------------------------------------- rankings

def daily_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line per day of month, largest first."""
    return traffic.order_by_count(traffic.daily_request_counts(access_log(spark, data_dir)))


def daily_top_request_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return traffic.top_by_count(traffic.daily_request_counts(access_log(spark, data_dir)), n)


def daily_content_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_content_counts(access_log(spark, data_dir))


def daily_content_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_content_url_counts(access_log(spark, data_dir))


def per_day_top_content_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    valid = binding.bind_weblog(access_log(spark, data_dir), on_invalid="drop")
    return traffic.per_day_top_content_pages(traffic.daily_content_counts(valid), n)


def top_content_pages(logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (dayOfMonth, request line) pairs among valid content records."""
    valid = binding.bind_weblog(logs, on_invalid="drop")
    return traffic.top_by_count(traffic.daily_content_counts(valid), n)


def daily_top_content_pages(spark: SparkSession, data_dir: str, n: int = 20,
                            quarantine_dir: str | None = None, report=print) -> DataFrame:
    """The whole batch ranking job.

    Reads the raw records with their declared schema, reports the record
    count before any filter, sets invalid records aside with the reason,
    binds the rest (lenient integer casts), keeps content GET requests and
    prints the ``n`` busiest (dayOfMonth, request line) pairs untruncated.
    The returned frame holds those ``n`` rows.
    """
    raw = access_log_declared(spark, data_dir)
    total = raw.agg(F.count(F.lit(1))).first()[0]
    report(f"access-log records: {total}")
    quarantine_dir = quarantine_dir or work_dir(spark, "access-log-quarantine")
    binding.quarantine_invalid(raw).write.mode("overwrite").parquet(quarantine_dir)
    top = top_content_pages(raw, n)
    result = spark.createDataFrame(top.collect(), top.schema)
    result.show(n, truncate=False)
    return result


def write_daily_content_counts(counts: DataFrame, output_dir: str) -> None:
    """Write counts partitioned by dayOfMonth, replacing only the days written.

    Days are spread over tasks by their size: a large one gets several files.
    """
    (counts.hint("rebalance", "dayOfMonth").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("dayOfMonth").parquet(output_dir))


def read_daily_content_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_partitioned(spark, output_dir, DAILY_COUNT_SCHEMA).select("dayOfMonth", "request", "count")


def daily_content_counts_partitioned_write(spark: SparkSession, data_dir: str,
                                           output_dir: str | None = None) -> DataFrame:
    """Write the daily content counts by day partition and read back what is stored."""
    output_dir = output_dir or work_dir(spark, "daily-content-counts")
    write_daily_content_counts(daily_content_counts(spark, data_dir), output_dir)
    return read_daily_content_counts(spark, output_dir)


# ------------------------------------------------------------------ windows

def sliding_url_counts(spark: SparkSession, data_dir: str, size: str = "5 minutes",
                       slide: str = "1 minute") -> DataFrame:
    events = content_url_events(access_log(spark, data_dir))
    return windows.url_window_counts(events, "event_time", size, slide)


def tumbling_url_counts(spark: SparkSession, data_dir: str, size: str = "5 minutes") -> DataFrame:
    events = content_url_events(access_log(spark, data_dir))
    return windows.url_window_counts(events, "event_time", size, None)


def event_window_assignment(spark: SparkSession, data_dir: str, size: str = "5 minutes",
                            slide: str = "1 minute") -> DataFrame:
    df = computed_once(access_log(spark, data_dir), ["log_id"], {"event_time": event_time("timestamp")})
    return (windows.sliding_windows(df.where(F.col("event_time").isNotNull()), "event_time", size, slide)
            .select("log_id", "event_time", "window_start", "window_end"))


def peak_window_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.peak_window_per_key(sliding_url_counts(spark, data_dir))


def window_url_top_ranks(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return windows.window_top_ranks(sliding_url_counts(spark, data_dir), n)


def event_interval_counts(spark: SparkSession, data_dir: str, interval_seconds: int = 600) -> DataFrame:
    df = computed_once(access_log(spark, data_dir), [], {"event_time": event_time("timestamp")})
    return windows.interval_counts(spark, df, "event_time", interval_seconds)


# ------------------------------------------------------------------- visits

def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client host's requests grouped into visits that a break of over 30 minutes ends."""
    return visits.visitor_sessions(access_log(spark, data_dir))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visitors move from content page to content page, and where their visits end."""
    return visits.page_flow(access_log(spark, data_dir))


def site_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the site was used on each date and overall."""
    return reports.site_usage_report(access_log(spark, data_dir))


def broken_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs that now answer 'not found', since when, and how many visitors that turned away."""
    return reports.broken_pages(access_log(spark, data_dir))


# ------------------------------------------------------ approximate answers

def approx_distinct_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = traffic.content_urls(access_log(spark, data_dir)).select(
        written_day_of_month("timestamp").alias("dayOfMonth"), F.col("request").alias("url"))
    return approx.approx_distinct(urls, ["dayOfMonth"], "url", "distinct_urls")


def approx_top_content_pages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    valid = binding.bind_weblog(access_log(spark, data_dir), on_invalid="drop")
    rows = traffic.content_filter(valid).select(
        written_day_of_month("timestamp").alias("dayOfMonth"), "request")
    return approx.approx_top_day_requests(rows, n)


def url_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hits per content URL from its daily hits (days as written in the log)."""
    daily = (traffic.content_urls(access_log(spark, data_dir))
             .select("request", written_date("timestamp").alias("date"))
             .where(F.col("date").isNotNull())
             .groupBy("request", "date").agg(F.count(F.lit(1)).alias("hits")))
    return forecast.linear_trend_forecast(spark, daily)


# ------------------------------------------------------ expected-result SQL (DuckDB)
# Expected results stated in SQL over the stored tables; tests run them in
# DuckDB and compare with the Spark jobs above.

SQL_URL = r"regexp_extract(request, '(?s)\AGET (.+) HTTP/\d.\d\z', 1)"
SQL_EXTENSION = r"regexp_extract(right({url}, 5), '(?s)\..*', 0)"
SQL_IS_CONTENT = "coalesce({url} <> '' AND " + SQL_EXTENSION + " IN ('.html', '.htm', ''), false)"
SQL_DAY = ("CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)') "
           "THEN CAST(day(TRY_CAST(substr(timestamp, 1, 10) AS DATE)) AS INTEGER) END")
SQL_EVENT_TIME_OF = ("CASE WHEN regexp_matches({ts}, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') "
                     "THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({ts}, '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') "
                     "THEN {ts} ELSE {ts} || 'Z' END AS TIMESTAMPTZ)) END")
SQL_EVENT_TIME = SQL_EVENT_TIME_OF.replace("{ts}", "timestamp")
SQL_INT = r"TRY_CAST(regexp_extract({x}, '^\s*([+-]?[0-9]+)\s*$', 1) AS {t})"
SQL_REPLY = SQL_INT.format(x="http_reply", t="INTEGER")
SQL_BYTES = SQL_INT.format(x="bytes", t="BIGINT")
SQL_CONTENT_ROWS = (f"SELECT *, {SQL_URL} AS url FROM access_log "
                    f"WHERE {SQL_IS_CONTENT.format(url=SQL_URL)}")
SQL_VALID_ROWS = f"SELECT * FROM access_log WHERE {SQL_REPLY} IS NOT NULL AND {SQL_BYTES} IS NOT NULL"
SQL_REASON = (f"CASE WHEN {SQL_REPLY} IS NULL AND {SQL_BYTES} IS NULL THEN 'http_reply,bytes' "
              f"WHEN {SQL_REPLY} IS NULL THEN 'http_reply' WHEN {SQL_BYTES} IS NULL THEN 'bytes' END")

LOG_RECORD_COUNT_SQL = "SELECT count(*) AS count FROM access_log"

HTTP_STATUS_CAST_SQL = (f"SELECT log_id, host, timestamp, request, {SQL_REPLY} AS http_reply, bytes "
                        "FROM access_log")

WEBLOG_BIND_DROP_INVALID_SQL = (f"SELECT log_id, host, timestamp, request, {SQL_REPLY} AS http_reply, "
                                f"{SQL_BYTES} AS bytes FROM ({SQL_VALID_ROWS})")

WEBLOG_INVALID_QUARANTINE_SQL = (f"SELECT * FROM (SELECT *, {SQL_REASON} AS reason FROM access_log) "
                                 "WHERE reason IS NOT NULL")

INVALID_RECORD_REASONS_SQL = (f"SELECT reason, count(*) AS count FROM ({WEBLOG_INVALID_QUARANTINE_SQL}) "
                              "GROUP BY reason")

REQUEST_DAY_PROJECTION_SQL = f"SELECT {SQL_DAY} AS dayOfMonth, request FROM access_log"

REQUEST_LINE_CLASSIFICATION_SQL = (
    f"SELECT request, url, {SQL_EXTENSION.format(url='url')} AS extension, "
    f"{SQL_IS_CONTENT.format(url='url')} AS is_content "
    f"FROM (SELECT DISTINCT request, {SQL_URL} AS url FROM access_log)")

CONTENT_PAGE_FILTER_SQL = (f"SELECT log_id, host, timestamp, request, http_reply, bytes "
                           f"FROM ({SQL_CONTENT_ROWS})")

CONTENT_URL_REWRITE_SQL = (f"SELECT log_id, host, timestamp, url AS request, http_reply, bytes "
                           f"FROM ({SQL_CONTENT_ROWS})")

STATUS_DAILY_COUNTS_SQL = (f"SELECT {SQL_DAY} AS dayOfMonth, {SQL_REPLY} AS http_reply, count(*) AS count "
                           "FROM access_log GROUP BY 1, 2")

DAILY_REQUEST_COUNTS_SQL = (f"SELECT {SQL_DAY} AS dayOfMonth, request, count(request) AS count "
                            "FROM access_log GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST")

DAILY_TOP_REQUEST_LINES_SQL = DAILY_REQUEST_COUNTS_SQL + " LIMIT 20"

DAILY_CONTENT_COUNTS_SQL = (f"SELECT {SQL_DAY} AS dayOfMonth, request, count(*) AS count "
                            f"FROM ({SQL_CONTENT_ROWS}) GROUP BY 1, 2")

DAILY_CONTENT_URL_COUNTS_SQL = (f"SELECT {SQL_DAY} AS dayOfMonth, url, count(*) AS count "
                                f"FROM ({SQL_CONTENT_ROWS}) GROUP BY 1, 2")

DAILY_TOP_CONTENT_PAGES_SQL = (
    f"SELECT {SQL_DAY} AS dayOfMonth, request, count(*) AS count "
    f"FROM ({SQL_CONTENT_ROWS}) WHERE {SQL_REPLY} IS NOT NULL AND {SQL_BYTES} IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 LIMIT 20")

PER_DAY_TOP_CONTENT_PAGES_SQL = (
    "SELECT dayOfMonth, rank, request, count FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY dayOfMonth ORDER BY count DESC, request) AS INTEGER) AS rank "
    f"FROM (SELECT {SQL_DAY} AS dayOfMonth, request, count(*) AS count FROM ({SQL_CONTENT_ROWS}) "
    f"WHERE {SQL_REPLY} IS NOT NULL AND {SQL_BYTES} IS NOT NULL GROUP BY 1, 2) "
    "WHERE dayOfMonth IS NOT NULL) WHERE rank <= 10")

SQL_CONTENT_EVENTS = (f"SELECT url AS request, {SQL_EVENT_TIME} AS event_time FROM ({SQL_CONTENT_ROWS})")

SLIDING_URL_COUNTS_SQL = (
    "SELECT request, date_trunc('minute', event_time) - to_minutes(i) AS window_start, "
    "date_trunc('minute', event_time) - to_minutes(i) + INTERVAL 5 MINUTE AS window_end, count(*) AS count "
    f"FROM ({SQL_CONTENT_EVENTS}), range(5) AS r(i) WHERE event_time IS NOT NULL GROUP BY 1, 2, 3")

TUMBLING_URL_COUNTS_SQL = (
    "SELECT request, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, "
    "time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS count "
    f"FROM ({SQL_CONTENT_EVENTS}) WHERE event_time IS NOT NULL GROUP BY 1, 2, 3")

EVENT_WINDOW_ASSIGNMENT_SQL = (
    "SELECT log_id, event_time, date_trunc('minute', event_time) - to_minutes(i) AS window_start, "
    "date_trunc('minute', event_time) - to_minutes(i) + INTERVAL 5 MINUTE AS window_end "
    f"FROM (SELECT log_id, {SQL_EVENT_TIME} AS event_time FROM access_log), range(5) AS r(i) "
    "WHERE event_time IS NOT NULL")

PEAK_WINDOW_PER_URL_SQL = (
    "SELECT request, window_start, window_end, count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY request ORDER BY count DESC, window_start) AS rn "
    f"FROM ({SLIDING_URL_COUNTS_SQL})) WHERE rn = 1")

WINDOW_URL_TOP_RANKS_SQL = (
    "SELECT window_start, window_end, rank, request, count FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, request) AS INTEGER) AS rank "
    f"FROM ({SLIDING_URL_COUNTS_SQL})) WHERE rank <= 3")

EVENT_INTERVAL_COUNTS_SQL = (
    "WITH b AS (SELECT CAST(floor(epoch_us(event_time) / 600000000) AS BIGINT) AS k "
    f"FROM (SELECT {SQL_EVENT_TIME} AS event_time FROM access_log) WHERE event_time IS NOT NULL), "
    "c AS (SELECT k, count(*) AS n FROM b GROUP BY k), "
    "g AS (SELECT range AS k FROM range((SELECT min(k) FROM c), (SELECT max(k) FROM c) + 1)) "
    "SELECT make_timestamp(g.k * 600000000) AS interval_start, coalesce(c.n, 0) AS count "
    "FROM g LEFT JOIN c ON g.k = c.k")

SQL_VISITED = (
    "SELECT *, sum(CASE WHEN t <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY t, log_id) AS visit FROM ("
    "SELECT *, lag(t) OVER (PARTITION BY host ORDER BY t, log_id) AS before FROM ("
    "SELECT DISTINCT ON (log_id) log_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, "
    f"{SQL_EVENT_TIME} AS t, CASE WHEN {SQL_IS_CONTENT.format(url=SQL_URL)} THEN {SQL_URL} END AS page FROM access_log) "
    "WHERE host IS NOT NULL AND t IS NOT NULL)")

VISITOR_SESSIONS_SQL = (
    "SELECT host, min(t) AS session_start, max(t) AS session_end, count(*) AS requests, count(page) AS content_pages, "
    "first(page ORDER BY t, log_id) FILTER (WHERE page IS NOT NULL) AS entry_page, "
    f"last(page ORDER BY t, log_id) FILTER (WHERE page IS NOT NULL) AS exit_page FROM ({SQL_VISITED}) GROUP BY host, visit")

PAGE_FLOW_SQL = (
    "SELECT page, next_page, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share FROM ("
    "SELECT page, lead(page) OVER (PARTITION BY host, visit ORDER BY t, log_id) AS next_page "
    f"FROM ({SQL_VISITED}) WHERE page IS NOT NULL) GROUP BY page, next_page")

SQL_VISITOR = "translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
SQL_USAGE = (
    f"count(*) AS requests, count(DISTINCT {SQL_VISITOR}) AS visitors, count(*) FILTER (WHERE {SQL_IS_CONTENT.format(url=SQL_URL)}) AS page_views, "
    f"CAST(coalesce(sum({SQL_BYTES}), 0) AS DECIMAL(38, 0)) AS bytes_sent, count(*) FILTER (WHERE {SQL_REPLY} BETWEEN 400 AND 599) AS failed_requests "
    "FROM (SELECT DISTINCT ON (log_id) * FROM access_log)")
SQL_DATE = f"CASE WHEN {SQL_DAY} IS NOT NULL THEN TRY_CAST(substr(timestamp, 1, 10) AS DATE) END"

SITE_USAGE_REPORT_SQL = (f"SELECT {SQL_DATE} AS date, {SQL_USAGE} WHERE {SQL_DATE} IS NOT NULL GROUP BY 1 "
                         f"UNION ALL SELECT CAST(NULL AS DATE) AS date, {SQL_USAGE}")

BROKEN_PAGES_SQL = (
    f"WITH r AS (SELECT DISTINCT ON (log_id) {SQL_URL} AS url, {SQL_EVENT_TIME} AS t, {SQL_REPLY} AS status, {SQL_VISITOR} AS visitor FROM access_log), "
    "g AS (SELECT url, max(t) AS last_good FROM r WHERE status BETWEEN 200 AND 399 GROUP BY url) "
    "SELECT url, last_good, min(t) AS broken_since, count(*) AS failed_requests, count(DISTINCT visitor) AS visitors "
    "FROM r LEFT JOIN g USING (url) WHERE url <> '' AND t IS NOT NULL AND status = 404 AND (last_good IS NULL OR t > last_good) GROUP BY url, last_good")
