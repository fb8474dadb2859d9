"""Batch jobs over ``metric_dumps`` (registry snapshots) and ``metric_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import metrics
from logpulse.tables import read_table


def metrics_dump_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.flatten_snapshots(read_table(spark, data_dir, "metric_dumps"))


def metric_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latest_metric_values(metrics.flatten_snapshots(read_table(spark, data_dir, "metric_dumps"), deduplicate=False))


def histogram_stat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.distribution_table(read_table(spark, data_dir, "metric_dumps"))


def graphite_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = metrics.parse_metric_lines(read_table(spark, data_dir, "metric_lines"))
    return parsed.select("line_id", "received_at", "ok", "path", "value", "ts")


def metric_path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = metrics.metric_path_labels(read_table(spark, data_dir, "metric_lines"))
    return labelled.select("path", "metric_path", "name", "labels")


def metric_series_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_per_minute(read_table(spark, data_dir, "metric_lines"))


# ------------------------------------------------------ expected-result SQL (DuckDB)

SQL_TRIMMED = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"
SQL_PARTS = f"regexp_split_to_array({SQL_TRIMMED}, '\\s+')"
SQL_OK = ("(len(parts) = 3 AND parts[1] <> '' "
          r"AND (lower(parts[2]) = 'nan' OR regexp_matches(parts[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) "
          r"AND regexp_matches(parts[3], '^[+-]?[0-9]+$') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL)")
SQL_PARSED_LINES = (
    f"SELECT line_id, received_at, coalesce({SQL_OK}, false) AS ok, parts FROM "
    f"(SELECT line_id, received_at, {SQL_PARTS} AS parts FROM metric_lines)")

GRAPHITE_LINE_PARSE_SQL = (
    "SELECT line_id, received_at, ok, CASE WHEN ok THEN parts[1] END AS path, "
    "CASE WHEN ok THEN CASE WHEN lower(parts[2]) = 'nan' THEN CAST('nan' AS DOUBLE) ELSE CAST(parts[2] AS DOUBLE) END END AS value, "
    "CASE WHEN ok THEN to_timestamp(CAST(parts[3] AS BIGINT)) END AS ts "
    f"FROM ({SQL_PARSED_LINES})")

METRIC_SERIES_PER_MINUTE_SQL = (
    "SELECT path, date_trunc('minute', ts) AS minute, count(*) AS points, min(value) AS min_value, "
    "max(value) AS max_value, avg(value) AS avg_value FROM ("
    "SELECT path, ts, arg_max(value, line_id) AS value "
    f"FROM ({GRAPHITE_LINE_PARSE_SQL}) WHERE ok GROUP BY path, ts) WHERE NOT isnan(value) GROUP BY 1, 2")

SQL_SNAPSHOT_METRICS = (
    "WITH d AS (SELECT dump_id, any_value(app_id) AS app_id, any_value(taken_at) AS taken_at, "
    r"regexp_replace(any_value(document), '^([ \t]*//[^\n]*\n|[ \t\r]*\n)*', '') AS t "
    "FROM metric_dumps GROUP BY dump_id), "
    "v AS (SELECT dump_id, app_id, taken_at, CAST(t AS JSON) AS j FROM d WHERE json_valid(t)), "
    "s AS (SELECT dump_id, app_id, taken_at, k.kind, json_extract(j, '$.' || k.kind) AS sec FROM v, "
    "(VALUES ('gauges'), ('counters'), ('histograms'), ('meters'), ('timers')) AS k(kind)), "
    "m AS (SELECT dump_id, app_id, taken_at, kind, unnest(map_entries(CAST(sec AS MAP(VARCHAR, JSON)))) AS e "
    "FROM s WHERE json_type(sec) = 'OBJECT') "
    "SELECT dump_id, app_id, taken_at, kind, e.key AS path, e.value AS stats FROM m")

METRICS_DUMP_FLATTEN_SQL = (
    "WITH x AS (SELECT dump_id, app_id, taken_at, kind, path, "
    "unnest(map_entries(CAST(stats AS MAP(VARCHAR, JSON)))) AS e "
    f"FROM ({SQL_SNAPSHOT_METRICS}) WHERE json_type(stats) = 'OBJECT') "
    "SELECT dump_id, app_id, taken_at, kind, path, e.key AS stat, CAST(e.value AS DOUBLE) AS value "
    "FROM x WHERE json_type(e.value) IN ('UBIGINT', 'BIGINT', 'DOUBLE')")

METRIC_LATEST_VALUES_SQL = (
    "SELECT app_id, kind, path, stat, max(taken_at) AS taken_at, arg_max(value, (taken_at, dump_id)) AS value "
    f"FROM ({METRICS_DUMP_FLATTEN_SQL}) GROUP BY 1, 2, 3, 4")

HISTOGRAM_STAT_TABLE_SQL = (
    "SELECT dump_id, path, kind, "
    + ", ".join(
        f"CASE WHEN json_type(stats->'{s}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(stats->'{s}' AS DOUBLE) END AS {s}"
        for s in ("count", "min", "max", "mean", "stddev", "p50", "p75", "p95", "p99", "p999"))
    + f" FROM ({SQL_SNAPSHOT_METRICS}) WHERE kind IN ('histograms', 'timers')")

METRIC_PATH_LABELS_SQL = (
    "WITH p AS (SELECT DISTINCT regexp_split_to_array(" + SQL_TRIMMED + r", '\s+')[1] AS path "
    "FROM metric_lines WHERE " + SQL_TRIMMED + " <> ''), "
    "q AS (SELECT path, CASE WHEN starts_with(path, 'prod.weblab.') THEN substr(path, 13) "
    "WHEN starts_with(path, 'weblab.') THEN substr(path, 8) ELSE path END AS metric_path FROM p), "
    r"r AS (SELECT path, metric_path, string_split(metric_path, '.') AS s FROM q) "
    "SELECT path, metric_path, "
    "CASE WHEN len(s) = 5 AND s[3] = 'jvm' AND s[1] <> '' AND s[2] <> '' AND s[4] <> '' AND s[5] <> '' THEN 'jvm_memory_usage' "
    "WHEN len(s) = 6 AND s[3] = 'jvm' AND s[4] = 'pools' AND s[1] <> '' AND s[2] <> '' AND s[5] <> '' AND s[6] <> '' THEN 'jvm_memory_pools' "
    "WHEN len(s) = 5 AND s[3] = 'BlockManager' AND s[1] <> '' AND s[2] <> '' AND s[4] <> '' AND s[5] <> '' THEN 'block_manager' "
    "WHEN len(s) = 5 AND s[3] = 'DAGScheduler' AND s[1] <> '' AND s[2] <> '' AND s[4] <> '' AND s[5] <> '' THEN 'DAG_scheduler' "
    "WHEN len(s) = 6 AND s[3] = 'app' AND s[4] = 'StreamingMetrics' AND s[1] <> '' AND s[2] <> '' AND s[5] <> '' AND s[6] <> '' THEN 'app_Metrics' END AS name, "
    "CASE WHEN len(s) = 5 AND s[3] = 'jvm' AND s[1] <> '' AND s[2] <> '' AND s[4] <> '' AND s[5] <> '' "
    "THEN MAP {'application': s[1], 'executor_id': s[2], 'mem_type': s[4], 'qty': s[5]} "
    "WHEN len(s) = 6 AND s[3] = 'jvm' AND s[4] = 'pools' AND s[1] <> '' AND s[2] <> '' AND s[5] <> '' AND s[6] <> '' "
    "THEN MAP {'application': s[1], 'executor_id': s[2], 'mem_type': s[5], 'qty': s[6]} "
    "WHEN len(s) = 5 AND s[3] IN ('BlockManager', 'DAGScheduler') AND s[1] <> '' AND s[2] <> '' AND s[4] <> '' AND s[5] <> '' "
    "THEN MAP {'application': s[1], 'executor_id': s[2], 'type': s[4], 'qty': s[5]} "
    "WHEN len(s) = 6 AND s[3] = 'app' AND s[4] = 'StreamingMetrics' AND s[1] <> '' AND s[2] <> '' AND s[5] <> '' AND s[6] <> '' "
    "THEN MAP {'application': s[1], 'executor_id': s[2], 'type': s[5], 'qty': s[6]} END AS labels FROM r")
