"""Streaming queries that start, run and end together as one job."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# How long one look at a running query waits for its end.
LOOK_S = 0.2

CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass
class RunningJob:
    """Started queries of one job and a reader of its stored result."""
    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]
    on_finish: list[Callable[[], None]] = field(default_factory=list)

    def wait(self, timeout_s: float | None = None) -> RunningJob:
        """Wait until all queries have ended, without a limit unless one is given.

        All are watched: as soon as one fails, the others are stopped and its
        error is raised.  The closing actions run in any case.
        """
        deadline = None if timeout_s is None else time.monotonic() + timeout_s
        running = list(self.queries)
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(LOOK_S)]
                if running and deadline is not None and time.monotonic() > deadline:
                    raise TimeoutError(f"query {running[0].name or running[0].id} still running after {timeout_s} s")
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop what still runs, then take the closing actions (once)."""
        for query in self.queries:
            query.stop()
        while self.on_finish:
            self.on_finish.pop(0)()


def unique_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:8]}"


def choose_checkpoint_files(spark: SparkSession, checkpoint: str) -> None:
    """Let the next query write its checkpoint in the way that suits the file system, unless the session names one.

    A micro-batch writes several small files.  On local and mounted disks Spark's usual way
    starts shell commands for each of them, which takes longer than a small batch itself.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    named = spark.conf.get(CHECKPOINT_FILES, None)
    if local and named is None:
        spark.conf.set(CHECKPOINT_FILES, PLAIN_CHECKPOINT_FILES)
    elif not local and named == PLAIN_CHECKPOINT_FILES:
        spark.conf.unset(CHECKPOINT_FILES)


def start_query(writer: DataStreamWriter, checkpoint: str, name: str, drain: bool, interval: str | None) -> StreamingQuery:
    """Start a query at a fixed cadence (``interval``) or, with ``drain``, until the input there now is used up."""
    choose_checkpoint_files(writer._spark, checkpoint)
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_together(*starts: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start several queries; if one can't start, none is left running."""
    started: list[StreamingQuery] = []
    try:
        for start in starts:
            started.append(start())
    except BaseException:
        for query in started:
            query.stop()
        raise
    return started
