"""End-to-end streaming jobs over log lines, listener events and metric lines.

Each ``start_*`` function wires a streaming DataFrame to its sinks and
starts the queries; it returns a ``RunningJob`` whose ``wait`` blocks
until the queries stop (immediately useful with ``drain=True``, which
processes the input available at start and stops) and whose ``result``
reads what the sinks hold.  Every query has its own checkpoint folder, so
a job restarted with the same folders resumes from its saved progress and
counts no input twice.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)

from logpulse.functions.jsonlog import parse_weblog_lines
from logpulse.functions.requests import CONTENT_EXTENSIONS
from logpulse.operators import binding, metrics, telemetry, traffic, windows
from logpulse.session import session_settings
from logpulse.streaming.listener import EventJournal
from logpulse.streaming.runner import RunningJob, start_query, start_together, unique_name
from logpulse.streaming.sinks import (MergeByKey, PublishedTable, read_partitioned, write_batch_partition,
                                     write_small_batch)

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
LOG_FILE_SUFFIX = ".json"


# ------------------------------------------------------------ transforms

def log_file_lines(lines: DataFrame, suffix: str = LOG_FILE_SUFFIX) -> DataFrame:
    """Lines of log files only (temporary and text files next to them are skipped)."""
    return lines.where(F.col("file_name").endswith(suffix))


def parse_lines(lines: DataFrame, keep=("*",)) -> DataFrame:
    """JSON lines with the five typed fields and a ``readable`` flag."""
    return parse_weblog_lines(lines, "value", keep=keep, readable_col="readable")


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("http_reply").isNotNull() & F.col("bytes").isNotNull())


def line_invalid_reason(parsed: DataFrame):
    return F.when(~F.col("readable"), F.lit("unreadable")).otherwise(
        binding.invalid_reason(F.col("http_reply"), F.col("bytes")))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become valid log records, with the reason and whatever tells where they come from."""
    return (parsed.withColumn("reason", line_invalid_reason(parsed))
            .where(F.col("reason").isNotNull())
            .select(*invalid_line_schema(parsed).fieldNames()))


def content_url_events(parsed: DataFrame, extensions=CONTENT_EXTENSIONS) -> DataFrame:
    """Valid content GET records with a readable event time; request becomes the URL."""
    return (traffic.content_urls(valid_records(parsed), extensions)
            .where(F.col("timestamp").isNotNull()))


def utc_day_of_month(ts_col: str = "timestamp"):
    """Day of month of an instant in UTC, whatever the session time zone."""
    return F.dayofmonth(F.to_utc_timestamp(F.col(ts_col), F.current_timezone()))


# ------------------------------------------------------------------ jobs

URL_WINDOW_SCHEMA = StructType([
    StructField("request", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("count", LongType()),
])

# Columns that tell where a line comes from, kept in quarantine if the stream has them.
LINE_ORIGIN = ("line_no", "file_name", "connection_id", "byte_offset")


def invalid_line_schema(lines: DataFrame) -> StructType:
    """Columns of the quarantine of ``lines``: a plain text stream has ``value`` and ``reason`` only."""
    origin = [lines.schema[name] for name in LINE_ORIGIN if name in lines.columns]
    return StructType([*origin, StructField("value", StringType()), StructField("reason", StringType())])


def start_invalid_line_quarantine(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                                  drain: bool = True, interval: str | None = None) -> RunningJob:
    """Write the lines that cannot become valid log records, with the reason, as they arrive."""
    spark = lines.sparkSession
    quarantined = invalid_lines(parse_lines(lines))
    writer = quarantined.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    query = start_query(writer, checkpoint_dir, unique_name("invalid_lines"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, out_dir, invalid_line_schema(lines)))


def start_url_window_ranks(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                           drain: bool = True, interval: str | None = None,
                           view_name: str | None = "urlranks", size: str = WINDOW_SIZE,
                           slide: str = WINDOW_SLIDE, record_events: bool = True,
                           on_publish: Callable[[DataFrame, int], None] | None = None,
                           state_partitions: int | None = None) -> RunningJob:
    """Running hit counts per content URL over sliding event-time windows.

    ``lines`` needs no column but ``value``, so any text stream will do.
    Lines are parsed against the fixed five-field record; invalid records
    are dropped from the counts and quarantined under ``out_dir/invalid``;
    the whole count table is published after every micro-batch as a new
    version under ``out_dir/ranks`` and as the view ``view_name``.  Late
    rows still count: no watermark, complete output.  Query start, progress
    and termination events are stored in ``out_dir/events`` as they happen.
    ``on_publish`` is called with every published table and its batch id; the
    batch counts as done only when it returns.  The counts are kept in
    ``state_partitions`` partitions (the session's shuffle partitions unless
    given) from the first start on.  Every batch runs a task and writes a file
    for each, so many small batches want no more of them than there are cores.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    counts = windows.url_window_counts(content_url_events(parsed), "timestamp", size, slide)
    published = PublishedTable(spark, f"{out_dir}/ranks", view_name, URL_WINDOW_SCHEMA)

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        published(batch_df, batch_id)
        if on_publish is not None:
            on_publish(published.read(), batch_id)

    ranks = counts.writeStream.outputMode("complete").foreachBatch(publish)
    quarantine = invalid_lines(parsed).writeStream.format("parquet").option("path", f"{out_dir}/invalid").outputMode("append")
    names = unique_name("urlranks"), unique_name("invalid_lines")
    journal = EventJournal(spark, f"{out_dir}/events", names).attach() if record_events else None
    settings = {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(state_partitions)}
    try:
        with session_settings(spark, settings):
            queries = start_together(lambda: start_query(ranks, f"{checkpoint_dir}/ranks", names[0], drain, interval),
                                     lambda: start_query(quarantine, f"{checkpoint_dir}/invalid", names[1], drain, interval))
    except BaseException:
        if journal is not None:
            journal.close()
        raise
    return RunningJob(queries, published.read, [] if journal is None else [lambda: journal.close(queries)])


DAILY_COUNT_SCHEMA = StructType([
    StructField("dayOfMonth", IntegerType()), StructField("request", StringType()),
    StructField("count", LongType()),
])


def start_daily_content_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                               drain: bool = True, interval: str | None = None,
                               view_name: str | None = None) -> RunningJob:
    """The daily content-page counts kept up to date over a line stream.

    Valid content records (whole request line) are counted per UTC day of
    month of their event time; the full table is published after every
    micro-batch.
    """
    spark = lines.sparkSession
    rows = traffic.content_filter(valid_records(parse_lines(lines)))
    counts = (rows.groupBy(utc_day_of_month("timestamp").alias("dayOfMonth"), F.col("request"))
              .agg(F.count(F.lit(1)).alias("count")))
    published = PublishedTable(spark, out_dir, view_name, DAILY_COUNT_SCHEMA)
    query = start_query(counts.writeStream.outputMode("complete").foreachBatch(published),
                        checkpoint_dir, unique_name("daily_content_counts"), drain, interval)
    return RunningJob([query], published.read)


def _window_partials(size: str, slide: str):
    def partial(batch_df: DataFrame) -> DataFrame:
        counts = windows.url_window_counts(batch_df, "timestamp", size, slide)
        return counts.withColumn("window_day", F.to_date(F.col("window_start")))
    return partial


def _sum_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("window_day", "request", "window_start", "window_end")
            .agg(F.sum("count").alias("count")))


def start_url_window_counts_merge(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                                  drain: bool = True, interval: str | None = None,
                                  size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> RunningJob:
    """URL window counts kept in a stored table that each micro-batch merges into by key.

    No streaming state is kept: every batch counts its own events per (URL,
    window) and adds those counts to the table.  A batch run again after a
    restart changes nothing.
    """
    spark = lines.sparkSession
    events = content_url_events(parse_lines(lines)).select("request", "timestamp")
    sink = MergeByKey(spark, out_dir, "window_day", _window_partials(size, slide), _sum_counts,
                      StructType(URL_WINDOW_SCHEMA.fields + [StructField("window_day", DateType())]))
    query = start_query(events.writeStream.foreachBatch(sink), checkpoint_dir,
                        unique_name("url_window_counts_merge"), drain, interval)
    return RunningJob([query], lambda: sink.read().select("request", "window_start", "window_end", "count"))


def start_url_window_counts_watermarked(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                                        drain: bool = True, interval: str | None = None,
                                        delay: str = "10 minutes", size: str = WINDOW_SIZE,
                                        slide: str = WINDOW_SLIDE) -> RunningJob:
    """URL window counts with an event-time watermark, appending closed windows to files.

    State is bounded: a window is emitted once and forgotten when the
    watermark (latest event time minus ``delay``) passes its end; events
    behind the watermark are dropped.
    """
    spark = lines.sparkSession
    events = content_url_events(parse_lines(lines)).withWatermark("timestamp", delay)
    counts = windows.url_window_counts(events, "timestamp", size, slide)
    writer = counts.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    query = start_query(writer, checkpoint_dir, unique_name("url_window_counts_watermarked"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, out_dir, URL_WINDOW_SCHEMA))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_url_window_counts_bounded(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                                    drain: bool = True, interval: str | None = None,
                                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> RunningJob:
    """URL window counts whose streaming state lives in RocksDB with bounded memory.

    The counts are exact; the state is kept on local disk by RocksDB with
    a capped memory budget (and checkpointed), instead of in JVM heap, so
    feeds whose state outgrows memory keep running.  The state store
    provider is recorded in the checkpoint when the query first starts.
    """
    spark = lines.sparkSession
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        counts = windows.url_window_counts(content_url_events(parse_lines(lines)), "timestamp", size, slide)
        published = PublishedTable(spark, out_dir, None, URL_WINDOW_SCHEMA)
        query = start_query(counts.writeStream.outputMode("complete").foreachBatch(published),
                            checkpoint_dir, unique_name("url_window_counts_bounded"), drain, interval)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return RunningJob([query], published.read)


HOST_WINDOW_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("distinct_hosts", LongType()),
])


def start_distinct_hosts_per_window(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                                    drain: bool = True, interval: str | None = None,
                                    size: str = WINDOW_SIZE, rsd: float = 0.01) -> RunningJob:
    """Approximate distinct client hosts per tumbling event-time window (HyperLogLog++ state)."""
    spark = lines.sparkSession
    rows = parse_lines(lines).where(F.col("timestamp").isNotNull())
    counts = (rows.groupBy(F.window("timestamp", size).alias("w"))
              .agg(F.approx_count_distinct("host", rsd).alias("distinct_hosts"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "distinct_hosts"))
    published = PublishedTable(spark, out_dir, None, HOST_WINDOW_SCHEMA)
    query = start_query(counts.writeStream.outputMode("complete").foreachBatch(published),
                        checkpoint_dir, unique_name("distinct_hosts_per_window"), drain, interval)
    return RunningJob([query], published.read)


GAUGE_SCHEMA = StructType([
    StructField("id", StringType()), StructField("runId", StringType()), StructField("name", StringType()),
    StructField("batchId", LongType()), StructField("input_rate", DoubleType()),
    StructField("processing_rate", DoubleType()), StructField("latency_ms", LongType()),
    StructField("watermark_ms", LongType()), StructField("state_rows", LongType()),
    StructField("state_bytes", LongType()),
])


def start_progress_gauges(events: DataFrame, out_dir: str, checkpoint_dir: str,
                          drain: bool = True, interval: str | None = None) -> RunningJob:
    """Per-batch streaming gauges appended as progress events arrive.

    Repeated events (same ``event_id``) are dropped even when the copies
    arrive in different micro-batches: the ids seen are kept as streaming
    state, which the checkpoint restores after a restart.
    """
    spark = events.sparkSession
    progress = events.where(F.col("kind") == "progress").dropDuplicates(["event_id"])
    gauges = telemetry.progress_reports(progress, deduplicate=False).select(*telemetry.GAUGE_COLUMNS)
    writer = gauges.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    query = start_query(writer, checkpoint_dir, unique_name("progress_gauges"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, out_dir, GAUGE_SCHEMA))


def start_query_runs(events: DataFrame, out_dir: str, checkpoint_dir: str,
                     drain: bool = True, interval: str | None = None) -> RunningJob:
    """A live table of query runs and their status, merged by run as events arrive.

    Each batch folds its events into per-run partial facts (max/min
    aggregates, so repeated or out-of-order events give the same result)
    and writes only the rows of the runs it saw.
    """
    spark = events.sparkSession

    sink = MergeByKey(spark, out_dir, "id", telemetry.run_partials, telemetry.combine_run_partials)
    query = start_query(events.writeStream.foreachBatch(sink), checkpoint_dir,
                        unique_name("query_runs"), drain, interval)

    def result() -> DataFrame:
        try:
            stored = sink.read()
        except FileNotFoundError:
            stored = spark.createDataFrame([], "id string, runId string, app_id string, name string, "
                                               "started_at timestamp, ended_at timestamp, exception string, "
                                               "has_ended boolean")
        return telemetry.run_status(stored)
    return RunningJob([query], result)


POINT_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("path", StringType()), StructField("value", DoubleType()),
    StructField("ts", TimestampType()), StructField("name", StringType()),
    StructField("labels", MapType(StringType(), StringType())),
])
MALFORMED_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])


def start_metric_points(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                        drain: bool = True, interval: str | None = None) -> RunningJob:
    """Parse and label metric lines as they arrive; malformed lines go to quarantine.

    Each micro-batch appends its points under ``out_dir/points`` and its
    malformed lines under ``out_dir/malformed``, both in the batch's own
    partition, so a batch that runs again replaces what it wrote.
    """
    spark = lines.sparkSession
    points_dir, malformed_dir = f"{out_dir}/points", f"{out_dir}/malformed"

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = metrics.parse_metric_lines(batch_df).persist()
        try:
            good = parsed.where(F.col("ok"))
            labelled = metrics.label_metric_paths(good.withColumn("metric_path", metrics.strip_prefix(F.col("path"))))
            write_batch_partition(labelled.select(*POINT_SCHEMA.fieldNames()), points_dir, batch_id)
            write_batch_partition(parsed.where(~F.col("ok")).select(*MALFORMED_SCHEMA.fieldNames()),
                                  malformed_dir, batch_id)
        finally:
            parsed.unpersist()

    query = start_query(lines.writeStream.foreachBatch(each_batch), checkpoint_dir,
                        unique_name("metric_points"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, points_dir, POINT_SCHEMA).select(*POINT_SCHEMA.fieldNames()))


def start_interval_line_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                               interval_seconds: int = 2, time_col: str = "arrived",
                               drain: bool = True, interval: str | None = None,
                               report=print) -> RunningJob:
    """Lines received per fixed interval of arrival time, idle intervals as 0.

    Every micro-batch reports its line count and stores its per-interval
    counts in its own partition; the result sums them per interval and
    fills the idle intervals between the first and the last.
    """
    spark = lines.sparkSession
    counts_dir = f"{out_dir}/batches"
    schema = StructType([StructField("bucket", LongType()), StructField("count", LongType()),
                         StructField("batch_id", LongType())])

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        busy = windows.busy_intervals(batch_df, time_col, interval_seconds).persist()
        try:
            total = busy.agg(F.sum("count")).first()[0] or 0
            report(f"batch {batch_id}: {total} lines")
            write_batch_partition(busy, counts_dir, batch_id)
        finally:
            busy.unpersist()

    query = start_query(lines.writeStream.foreachBatch(each_batch), checkpoint_dir,
                        unique_name("interval_line_counts"), drain, interval)

    def result() -> DataFrame:
        busy = read_partitioned(spark, counts_dir, schema).select("bucket", "count")
        return windows.fill_idle_intervals(spark, busy, interval_seconds)
    return RunningJob([query], result)


def start_batch_line_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                            drain: bool = True, interval: str | None = None) -> RunningJob:
    """Lines of every micro-batch counted by file, each batch on its own (no running total).

    Each batch's counts are stored under its batch id; a rerun replaces them.
    """
    spark = lines.sparkSession
    schema = StructType([StructField("file_name", StringType()), StructField("count", LongType()),
                         StructField("batch_id", LongType())])

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        # One row per file of the batch: few enough to bring to the driver and store directly.
        counts = batch_df.groupBy("file_name").agg(F.count(F.lit(1)).alias("count")).collect()
        write_small_batch(spark, [tuple(r) for r in counts], ["file_name", "count"], out_dir, batch_id)

    query = start_query(lines.writeStream.foreachBatch(each_batch), checkpoint_dir,
                        unique_name("batch_line_counts"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, out_dir, schema, fmt="json")
                      .select("batch_id", "file_name", "count"))


def start_batch_file_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                            drain: bool = True, interval: str | None = None) -> RunningJob:
    """Files and lines of every micro-batch of a replay, stored under the batch id."""
    spark = lines.sparkSession
    schema = StructType([StructField("files", LongType()), StructField("lines", LongType()),
                         StructField("batch_id", LongType())])

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counted while the lines are read, in one stage: a shuffle takes longer than a batch of a few files.
        seen = Observation()
        batch_df.observe(seen, F.size(F.collect_set("file_name")).alias("files"), F.count(F.lit(1)).alias("lines")).write.format("noop").mode("overwrite").save()
        write_small_batch(spark, [(seen.get["files"], seen.get["lines"])], ["files", "lines"], out_dir, batch_id)

    query = start_query(lines.writeStream.foreachBatch(each_batch), checkpoint_dir,
                        unique_name("batch_file_counts"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, out_dir, schema, fmt="json")
                      .select("batch_id", "files", "lines"))


def start_replay_sink(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                      drain: bool = True, interval: str | None = None) -> RunningJob:
    """Deliver every replayed line to a file sink exactly once, across stops and restarts."""
    spark = lines.sparkSession
    schema = StructType([StructField("file_name", StringType()), StructField("value", StringType())])
    writer = lines.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    query = start_query(writer, checkpoint_dir, unique_name("log_replay"), drain, interval)
    return RunningJob([query], lambda: read_partitioned(spark, out_dir, schema))


def run_ticks(spark: SparkSession, n_batches: int, each_batch: Callable[[int], None],
              checkpoint_dir: str, interval: str | None = None, timeout_s: float | None = None) -> None:
    """Run ``each_batch(tick)`` for micro-batches 0..n_batches-1 of a ticking stream, then stop.

    Ticks come on a processing-time cadence (``interval``), idle or not; a
    rerun of a tick after a restart calls ``each_batch`` again with the
    same number.
    """
    from logpulse.sources.generators import ticks
    done = threading.Event()
    errors: list[BaseException] = []

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= n_batches:
            done.set()
            return
        try:
            each_batch(int(batch_id))
        except BaseException as exc:
            errors.append(exc)
            done.set()
            raise
        if batch_id == n_batches - 1:
            done.set()

    writer = ticks(spark).writeStream.foreachBatch(handle)
    query = start_query(writer, checkpoint_dir, unique_name("ticks"), False, interval)
    try:
        if not done.wait(timeout_s):
            raise TimeoutError(f"{n_batches} ticks not done in {timeout_s} s")
    finally:
        query.stop()
    if errors:
        raise errors[0]


def constant_stream_job(spark: SparkSession, dataset: DataFrame, n_batches: int, out_dir: str,
                        checkpoint_dir: str, interval: str | None = "2 seconds",
                        preview_rows: int = 10, show: bool = True) -> DataFrame:
    """Emit ``dataset`` again in every one of ``n_batches`` micro-batches.

    Each batch prints its first rows and is stored under its batch id.
    """
    def each_batch(tick: int) -> None:
        batch = dataset.withColumn("batch_id", F.lit(tick).cast("long"))
        if show:
            batch.show(preview_rows, truncate=False)
        write_batch_partition(dataset, out_dir, tick)

    run_ticks(spark, n_batches, each_batch, checkpoint_dir, interval)
    schema = StructType(dataset.schema.fields + [StructField("batch_id", LongType())])
    return read_partitioned(spark, out_dir, schema)


def queue_stream_job(spark: SparkSession, queue_dir: str, n_batches: int, out_dir: str,
                     checkpoint_dir: str, order_col: str, preview_rows: int = 10,
                     position_col: str = "position", interval: str | None = None,
                     show: bool = True) -> DataFrame:
    """Feed the queued datasets one per micro-batch, first in first out, and preview each.

    ``queue_dir`` holds the queue stored partitioned by ``position_col``;
    micro-batch ``n`` reads only the folder of position ``n``, however long the queue, and keeps its first
    ``preview_rows`` rows by ``order_col`` (ranked 1..k), printed and
    stored under the batch id.
    """
    fields = [f for f in spark.read.parquet(queue_dir).schema.fields if f.name != position_col]
    preview_schema = StructType(fields + [StructField("rank", IntegerType())])

    def each_batch(tick: int) -> None:
        batch = read_partitioned(spark, f"{queue_dir}/{position_col}={tick}", StructType(fields))
        # A distributed top-k; the k kept rows are small enough to rank and print locally.
        first = batch.orderBy(F.col(order_col).asc()).limit(preview_rows).collect()
        rows = [(*row, rank) for rank, row in enumerate(first, start=1)]
        if show:
            print(f"batch {tick}")
            for row in rows:
                print("  ", *row)
        write_small_batch(spark, rows, preview_schema.fieldNames(), out_dir, tick)

    run_ticks(spark, n_batches, each_batch, checkpoint_dir, interval)
    schema = StructType(fields + [StructField("rank", IntegerType()), StructField("batch_id", LongType())])
    return read_partitioned(spark, out_dir, schema, fmt="json")
