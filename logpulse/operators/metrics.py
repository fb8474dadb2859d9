"""Metric telemetry as tables: registry snapshots and plaintext metric lines.

Registry snapshots are JSON documents with five sections (gauges,
counters, histograms, meters, timers), each mapping a dotted metric path
to an object of statistics.  They are flattened to one row per snapshot,
metric and *numeric* statistic; text statistics (unit names) and nulls
are left out.  Plaintext lines (``<path> <value> <epoch seconds>``) are
parsed and checked field by field; malformed lines are flagged, not
dropped silently.  Dotted paths are turned into a metric name and labels
by wildcard rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.jsonlog import json_document
from logpulse.functions.once import computed_once

SECTIONS = ("gauges", "counters", "histograms", "meters", "timers")

# Statistic columns of a histogram or timer, in output order.
DISTRIBUTION_STATS = ("count", "min", "max", "mean", "stddev", "p50", "p75", "p95", "p99", "p999")

# Leading '//' comment lines (and blank lines) that snapshot files may start with.
LEADING_COMMENTS = r"\A(?:[ \t]*//[^\n]*\n|[ \t\r]*\n)*"

# Variant type names that hold a JSON number.
JSON_NUMBER_TYPES = r"\A(?:BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))\z"

# Wildcard mapping rules from dotted metric paths to a metric name and labels,
# tried in order; '*' is exactly one non-empty path segment and labels take
# the wildcard segments in order.
METRIC_PATH_RULES = (
    ("*.*.jvm.*.*", "jvm_memory_usage", ("application", "executor_id", "mem_type", "qty")),
    ("*.*.jvm.pools.*.*", "jvm_memory_pools", ("application", "executor_id", "mem_type", "qty")),
    ("*.*.BlockManager.*.*", "block_manager", ("application", "executor_id", "type", "qty")),
    ("*.*.DAGScheduler.*.*", "DAG_scheduler", ("application", "executor_id", "type", "qty")),
    ("*.*.app.StreamingMetrics.*.*", "app_Metrics", ("application", "executor_id", "type", "qty")),
)

# Prefixes a metrics exporter may put in front of the application segment,
# longest first.
PATH_PREFIXES = ("prod.weblab.", "weblab.")

# A plaintext metric value: a decimal number, or 'nan' in any case.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# The last epoch second that a timestamp of microseconds can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


# ----------------------------------------------------------- registry dumps

def snapshot_document(document: Column | str) -> Column:
    """The snapshot parsed as a VARIANT after its leading comment lines; null if invalid."""
    document = F.col(document) if isinstance(document, str) else document
    return json_document(F.regexp_replace(document, LEADING_COMMENTS, ""))


def is_json_number(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike(JSON_NUMBER_TYPES), F.lit(False))


def json_number(value: Column) -> Column:
    return F.when(is_json_number(value), F.try_variant_get(value, "$", "double"))


def snapshot_metrics(dumps: DataFrame, sections: Sequence[str] = SECTIONS,
                     keep=("dump_id", "app_id", "taken_at")) -> DataFrame:
    """One row per (snapshot, section kind, metric path) with its statistics object."""
    doc = snapshot_document("document")
    parsed = dumps.select(*keep, doc.alias("__doc"))
    entries = F.array(*[
        F.struct(F.lit(kind).alias("kind"),
                 F.try_variant_get(F.col("__doc"), f"$.{kind}", "map<string,variant>").alias("metrics"))
        for kind in sections])
    by_section = parsed.select(*keep, F.explode(entries).alias("__s"))
    return (by_section.select(*keep, F.col("__s.kind").alias("kind"),
                              F.explode(F.col("__s.metrics")).alias("path", "__stats"))
            .select(*keep, "kind", "path", F.try_variant_get("__stats", "$", "map<string,variant>").alias("stats")))


def flatten_snapshots(dumps: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per snapshot, metric and numeric statistic.

    Repeated snapshots count once unless ``deduplicate`` is off.  Copies are dropped when the
    documents are parsed down to numbers, so no document is shuffled.
    """
    numbers = F.map_filter(F.transform_values("stats", lambda _, value: json_number(value)), lambda _, value: value.isNotNull())
    metrics = snapshot_metrics(dumps).withColumn("stats", numbers)
    if deduplicate:
        metrics = metrics.dropDuplicates(["dump_id", "kind", "path"])
    return metrics.select("dump_id", "app_id", "taken_at", "kind", "path", F.explode("stats").alias("stat", "value"))


def latest_metric_values(flat: DataFrame) -> DataFrame:
    """Per (app_id, kind, path, stat): value of the latest snapshot holding it.

    Ties on ``taken_at`` go to the larger ``dump_id``, and repeated snapshots change nothing.
    One aggregation, combined map-side, so a busy application is never gathered in one task.
    """
    latest = F.max_by(F.struct("taken_at", "value"), F.struct("taken_at", "dump_id"))
    return (flat.groupBy("app_id", "kind", "path", "stat").agg(latest.alias("__l"))
            .select("app_id", "kind", "path", "stat", F.col("__l.taken_at").alias("taken_at"),
                    F.col("__l.value").alias("value")))


def distribution_table(dumps: DataFrame) -> DataFrame:
    """One row per histogram or timer metric per snapshot, statistics as columns."""
    metrics = snapshot_metrics(dumps, ("histograms", "timers"), keep=("dump_id",))
    stat_cols = [json_number(F.col("stats")[name]).alias(name) for name in DISTRIBUTION_STATS]
    return metrics.select("dump_id", "path", "kind", *stat_cols).dropDuplicates(["dump_id", "path", "kind"])


# ------------------------------------------------------------ metric lines

# A well-formed plaintext metric line: path, decimal or 'nan' value and integer
# epoch seconds, separated by white space, with white space allowed around.
METRIC_LINE = (r"\A\s*(\S+)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|[Nn][Aa][Nn])"
               r"\s+([+-]?[0-9]+)\s*\z")


def parse_metric_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ok``, ``path``, ``value`` (double, NaN for 'nan') and ``ts`` to each line.

    A line is well formed when, trimmed of white space, it splits on runs
    of white space into exactly a path, a decimal or 'nan' value and an
    integer of epoch seconds (that fits 64 bits; beyond the range of
    timestamps ``ts`` is null).  Malformed lines get
    ``ok = false`` and nulls.  One regex decides and captures the fields.
    """
    line = F.col(line_col)
    value_text = F.regexp_extract(line, METRIC_LINE, 2)
    seconds = F.regexp_extract(line, METRIC_LINE, 3).try_cast("bigint")
    ok = F.coalesce(line.rlike(METRIC_LINE) & seconds.isNotNull(), F.lit(False))
    value = F.when(F.lower(value_text) == F.lit("nan"), F.lit(float("nan"))).otherwise(value_text.try_cast("double"))
    return computed_once(lines, ["*"], {
        "ok": ok,
        "path": F.when(ok, F.regexp_extract(line, METRIC_LINE, 1)),
        "value": F.when(ok, value),
        "ts": F.when(ok & seconds.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds)),
    })


def first_field(line: Column | str) -> Column:
    """The first white-space separated field of a trimmed line; null for an empty line."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(line, r"\A\s+|\s+\z", "")
    return F.when(trimmed != "", F.get(F.split(trimmed, r"\s+"), 0))


def strip_prefix(path: Column, prefixes: Sequence[str] = PATH_PREFIXES) -> Column:
    """``path`` without the first of ``prefixes`` it starts with."""
    out = path
    # Wrap in reverse so the first listed prefix is the outermost test.
    for prefix in reversed(prefixes):
        out = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(out)
    return out


def rule_match(segments: Column, pattern: str) -> tuple[Column, list[Column]]:
    """Whether dotted ``segments`` match a wildcard pattern, and the wildcard values."""
    parts = pattern.split(".")
    cond = F.size(segments) == len(parts)
    captured = []
    for i, part in enumerate(parts):
        seg = F.get(segments, i)
        if part == "*":
            cond = cond & F.coalesce(seg != "", F.lit(False))
            captured.append(seg)
        else:
            cond = cond & F.coalesce(seg == part, F.lit(False))
    return cond, captured


def label_metric_paths(df: DataFrame, path_col: str = "metric_path", rules=METRIC_PATH_RULES) -> DataFrame:
    """Add ``name`` and ``labels`` (map) from the first rule the path matches; null when none."""
    segments = F.split(F.col(path_col), r"\.", -1)
    name = F.lit(None).cast("string")
    labels = F.lit(None).cast("map<string,string>")
    for pattern, rule_name, label_names in reversed(rules):
        cond, captured = rule_match(segments, pattern)
        pairs = []
        for label, value in zip(label_names, captured):
            pairs += [F.lit(label), value]
        name = F.when(cond, F.lit(rule_name)).otherwise(name)
        labels = F.when(cond, F.create_map(*pairs)).otherwise(labels)
    return df.withColumn("name", name).withColumn("labels", labels)


def metric_path_labels(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per distinct path found in metric lines: the path without prefix, name and labels."""
    paths = lines.select(first_field(line_col).alias("path")).where(F.col("path").isNotNull()).distinct()
    return label_metric_paths(paths.withColumn("metric_path", strip_prefix(F.col("path"))))


def labelled_points(lines: DataFrame) -> DataFrame:
    """Well-formed metric lines as labelled points."""
    parsed = parse_metric_lines(lines).where(F.col("ok"))
    labelled = label_metric_paths(parsed.withColumn("metric_path", strip_prefix(F.col("path"))))
    return labelled.select("line_id", "path", "value", "ts", "name", "labels")


def series_per_minute(lines: DataFrame) -> DataFrame:
    """Per (path, minute): points (latest line per path and second), min, max and mean.

    A point is (path, ts) and takes the value of its line with the largest
    ``line_id``; points whose value is NaN are dropped, so a later 'nan'
    report supersedes an earlier number.  Lines whose time is out of range are left out.

    A path's lines of one minute are shuffled and sorted together once, and the windows below
    all follow that order.  Minutes come first in it, since many paths begin alike.
    """
    minute = Window.partitionBy("minute", "path")
    points = (parse_metric_lines(lines)
              .where("ok AND ts IS NOT NULL")
              .withColumn("minute", F.date_trunc("minute", "ts"))
              .withColumn("next_ts", F.lead("ts").over(minute.orderBy("ts", "line_id")))
              .where("(next_ts IS NULL OR next_ts > ts) AND NOT isnan(value)"))
    return (points.select("path", "minute", F.count(F.lit(1)).over(minute).alias("points"), F.min("value").over(minute).alias("min_value"),
                          F.max("value").over(minute).alias("max_value"), F.avg("value").over(minute).alias("avg_value"),
                          "ts", F.max("ts").over(minute).alias("last_ts"))
            .where("ts = last_ts").drop("ts", "last_ts"))
