"""Idempotent ``foreachBatch`` sinks.

A micro-batch can run again after a failure or restart, so every sink
here gives the same stored result whether a batch runs once or twice:

* ``write_batch_partition`` replaces the ``batch_id`` partition it writes.
* ``PublishedTable`` writes each complete result as a new version folder
  and points a view at it, so readers never see a half-written table.
* ``MergeByKey`` adds each batch's partial aggregates to a keyed table
  under the batch's own name, and merges them step by step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logpulse.session import session_settings

BATCH_ID = "batch_id"

# Quicker to write than Spark's usual 96-bit form, which counts when a whole table is written for every batch.
PLAIN_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver; readers see it whole or not at all."""
    fs, target = _fs(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    if not fs.rename(hidden, target):
        raise OSError(f"could not write {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name in one step."""
    fs, path = _fs(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_fs(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)


def names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what lies in a folder; none if it doesn't exist."""
    fs, folder = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def write_batch_partition(df: DataFrame, path: str, batch_id: int, col: str = BATCH_ID) -> None:
    """Write ``df`` as the ``col=batch_id`` partition of ``path``, replacing it if present."""
    df.drop(col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{col}={int(batch_id)}")


def write_small_batch(spark: SparkSession, rows, columns, path: str, batch_id: int,
                      col: str = BATCH_ID) -> None:
    """Store a few rows already on the driver as the ``col=batch_id`` partition of ``path``.

    For per-batch results of a handful of rows (a preview, a count): one
    JSON-lines file written through the Hadoop file system API, replaced on
    a rerun, with no Spark job.  Read back with ``read_partitioned(..., fmt="json")``.
    """
    import json
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{col}={int(batch_id)}/part-00000.json")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    text = "".join(json.dumps(dict(zip(columns, row)), ensure_ascii=False) + "\n" for row in rows)
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A table written by batch partitions; empty with ``schema`` when nothing was written yet."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def memory_sink(sdf: DataFrame, name: str, mode: str = "complete", checkpoint_dir: str | None = None):
    """Start ``sdf`` into an in-memory table queryable as ``spark.table(name)``.

    The table lives in driver memory, so this suits small results and
    tests; ``PublishedTable`` publishes large results as files instead.
    """
    writer = sdf.writeStream.format("memory").queryName(name).outputMode(mode)
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.start()


class PublishedTable:
    """Publishes the complete result of every micro-batch as a new table version."""

    VERSION = "version="

    def __init__(self, spark: SparkSession, path: str, view_name: str | None = None,
                 schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.view_name = view_name
        self.schema = schema
        self._written: list[str] = []

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/{self.VERSION}{int(batch_id)}"
        with session_settings(batch_df.sparkSession, PLAIN_TIMESTAMPS):
            batch_df.write.mode("overwrite").parquet(target)
        if self.view_name:
            # With the schema given, no job has to look it up in the files.
            self.spark.read.schema(batch_df.schema).parquet(target).createOrReplaceTempView(self.view_name)
        # Drop only the versions this publisher wrote earlier in this run.
        for old in self._written:
            if old != target:
                fs, hpath = _fs(self.spark, old)
                fs.delete(hpath, True)
        self._written = [target]

    def latest_version(self) -> str | None:
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return None
        best = None
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(self.VERSION):
                done = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                number = int(name[len(self.VERSION):])
                if done and (best is None or number > best[0]):
                    best = (number, status.getPath().toString())
        return best[1] if best else None

    def read(self) -> DataFrame:
        latest = self.latest_version()
        if latest is None:
            if self.schema is None:
                raise FileNotFoundError(f"no published version under {self.path}")
            df = self.spark.createDataFrame([], self.schema)
        else:
            df = self.spark.read.parquet(latest)
        if self.view_name:
            df.createOrReplaceTempView(self.view_name)
        return df


class MergeByKey:
    """A stored table of aggregates by key that every micro-batch adds to, writing its own keys only.

    ``partial(batch_df)`` aggregates one batch to a row per key; ``combine(rows)`` merges such rows
    of any number of batches into one per key.  A batch's rows are stored as a *run*.  Whenever
    ``MERGED`` runs of one size are complete they are merged into a larger one, so the table is
    a few runs at any time, each row is rewritten once per size, and a batch costs the same on
    average however many came before it.  Runs are sorted by ``sort_col`` for readers that filter on it.
    They are named by the batches that they hold and appear whole, so a batch that runs again
    changes nothing.
    """

    MERGED = 8

    def __init__(self, spark: SparkSession, path: str, sort_col: str,
                 partial: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
                 table_schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.sort_col = sort_col
        self.partial = partial
        self.combine = combine
        self.table_schema = table_schema
        self._made: set[str] = set()
        self._merged: list[str] = []

    def _runs(self, first: int = 0, last: int | None = None) -> list[str]:
        """The fewest runs that hold the batches from ``first`` to ``last``."""
        spans = sorted((tuple(map(int, name.split("-"))) for name in names(self.spark, f"{self.path}/runs")), key=lambda span: (span[0], -span[1]))
        chosen, end = [], first - 1
        for start, stop in spans:
            if start > end and (last is None or stop <= last):
                chosen.append(self._run(start, stop))
                end = stop
        return chosen

    def _run(self, first: int, last: int) -> str:
        return f"{self.path}/runs/{first:09d}-{last:09d}"

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        hidden = f"{self.path}/_new/{first:09d}-{last:09d}"
        rows.sortWithinPartitions(self.sort_col).write.mode("overwrite").parquet(hidden)
        move(self.spark, hidden, self._run(first, last))
        self._made.add(self._run(first, last))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = int(batch_id)
        for run in self._merged:  # readers had a batch's time to finish with them
            fs, path = _fs(self.spark, run)
            fs.delete(path, True)
        self._merged = []
        if not self._runs(batch, batch):
            self._store(self.partial(batch_df), batch, batch)
        size = self.MERGED
        while (batch + 1) % size == 0:
            first = batch + 1 - size
            parts = self._runs(first, batch)
            if parts != [self._run(first, batch)]:
                self._store(self.combine(self._read(parts)), first, batch)
                self._merged += [run for run in parts if run in self._made]
            size *= self.MERGED

    def _read(self, runs: list[str]) -> DataFrame:
        reader = self.spark.read if self.table_schema is None else self.spark.read.schema(self.table_schema)
        return reader.parquet(*runs)

    def read(self) -> DataFrame:
        runs = self._runs()
        if runs:
            return self.combine(self._read(runs))
        if self.table_schema is None:
            raise FileNotFoundError(self.path)
        return self.spark.createDataFrame([], self.table_schema)
