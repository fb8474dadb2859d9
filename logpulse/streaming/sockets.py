"""Text lines from the bytes of many connections, as they are received.

A connection's bytes arrive in chunks that end anywhere: within lines, within characters,
between the two bytes of a line end.  Most lines lie within one chunk and are cut out of
it at once.  What is left at a chunk's borders are pieces of lines.  They are sorted by
connection and position over all tasks, so even a connection with most of the bytes
is shared out, and joined where one ends and the next begins.  Pieces whose neighbours
haven't arrived yet are stored and taken up by the next micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logpulse.streaming.runner import RunningJob, start_query, unique_name
from logpulse.streaming.sinks import make_folder, move, names
from logpulse.tables import path_exists

# Columns of a line: where its first byte lies in its connection's bytes, and its text.
LINE_SCHEMA = StructType([StructField("connection_id", LongType()), StructField("byte_offset", LongType()), StructField("value", StringType())])
# A piece of a line; ``opened`` if it begins the line, ``closed`` if it has the line's end.
PIECES = "connection_id bigint, byte_offset bigint, bytes binary, opened boolean, closed boolean"
NAMES = "connection_id", "byte_offset", "bytes", "opened", "closed"
WHOLE, PARTIAL = "opened AND closed", "NOT (opened AND closed)"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.bool_()
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, types)], NAMES)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines and pieces of lines in each chunk."""
    for batch in batches:
        rows = []
        for connection, at, payload in zip(*(batch[name].to_pylist() for name in ("connection_id", "byte_offset", "payload"))):
            opened = at == 0
            *whole, rest = payload.split(b"\n")
            for piece in [*(line + b"\n" for line in whole), rest]:  # an empty rest says that a line begins here
                closed = piece.endswith(b"\n")
                rows.append((connection, at, piece, opened, closed))
                at, opened = at + len(piece), closed
        yield _batch(rows)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by connection and position, joined where one ends at the next one's first byte."""
    held: list[tuple] = []  # adjoining pieces of one line

    def joined() -> tuple:
        return (*held[0][:2], b"".join(piece[2] for piece in held), held[0][3], held[-1][4])

    for batch in batches:
        rows = []
        for piece in zip(*(batch[name].to_pylist() for name in NAMES)):
            if held and (held[-1][4] or held[-1][0] != piece[0] or held[-1][1] + len(held[-1][2]) != piece[1]):
                rows.append(joined())
                held = []
            held.append(piece)
        yield _batch(rows)
    if held:
        yield _batch([joined()])


def _joined(pieces: DataFrame, folder: str) -> DataFrame:
    """Pieces of lines joined as far as they adjoin.

    First within ranges of about equal size, then across their borders, where a range leaves
    only the pieces that reach beyond it.  ``folder`` takes the rows in between.
    """
    place = "connection_id", "byte_offset"
    order = *place, F.length("bytes")
    ranges = pieces.repartitionByRange(*place).sortWithinPartitions(*order).mapInArrow(_join, PIECES)
    ranges = _stored(ranges, folder)
    rest = ranges.where(PARTIAL).repartition("connection_id").sortWithinPartitions(*order).mapInArrow(_join, PIECES)
    return ranges.where(WHOLE).union(rest)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class SocketLines:
    """``foreachBatch`` sink that turns chunks of bytes into a table of lines under ``folder``.

    A micro-batch's lines appear all at once and never again, so another stream can follow the
    table.  ``pieces/<batch>`` keeps what the next batch has to go on with.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.folder}/{kind}/{int(batch_id):09d}"

    def _left(self, batch_id: int) -> DataFrame:
        """Pieces that were unfinished after a batch."""
        path = self._path("pieces", batch_id)
        if not path_exists(self.spark, path) or path_exists(self.spark, self._path("lines", batch_id) + "-closed"):
            return self.spark.createDataFrame([], PIECES)
        return self.spark.read.schema(PIECES).parquet(path)

    def _publish(self, pieces: DataFrame, path: str) -> None:
        text = F.regexp_replace(F.make_valid_utf8(F.col("bytes").cast("string")), r"\r?\n\z", "")
        hidden = f"{self.folder}/_new/{path.rsplit('/', 1)[1]}"
        pieces.select("connection_id", "byte_offset", text.alias("value")).write.mode("overwrite").parquet(hidden)
        move(self.spark, hidden, path)

    def __call__(self, chunks: DataFrame, batch_id: int) -> None:
        if path_exists(self.spark, self._path("lines", batch_id)):
            return  # the batch was finished before a restart
        cut = chunks.select("connection_id", "byte_offset", "payload").mapInArrow(_cut, PIECES).persist()
        try:
            joined = _joined(cut.where(PARTIAL).union(self._left(batch_id - 1)), self._path("joined", batch_id))
            _stored(joined.where(PARTIAL), self._path("pieces", batch_id))
            self._publish(cut.where(WHOLE).union(joined.where(WHOLE)), self._path("lines", batch_id))
        finally:
            cut.unpersist()

    def close_connections(self) -> None:
        """Publish the text after the last line end of each connection as a line of its own.

        Call it when no connection will send more: until then such text may be half a line.
        """
        done = names(self.spark, f"{self.folder}/lines")
        if done and not done[-1].endswith("-closed"):
            last = int(done[-1])
            self._publish(self._left(last).where("opened AND length(bytes) > 0"), self._path("lines", last) + "-closed")

    def read(self) -> DataFrame:
        return self._reader(self.spark.read)

    def follow(self) -> DataFrame:
        """The lines as a stream."""
        return self._reader(self.spark.readStream)

    def _reader(self, reader) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/lines")
        return reader.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.folder}/lines")


def start_socket_lines(chunks: DataFrame, folder: str, checkpoint_dir: str, drain: bool = True,
                       interval: str | None = None) -> tuple[RunningJob, SocketLines]:
    """Keep a table of the lines in a stream of received bytes.

    ``chunks`` has ``chunk_id``, ``connection_id``, ``byte_offset`` (place of the chunk's first byte
    in its connection's bytes) and ``payload``.  Chunks captured more than once count once,
    whenever the copies come.  A line's text is without its end (line feed, or carriage return
    and line feed); bytes that aren't UTF-8 become replacement characters.
    """
    lines = SocketLines(chunks.sparkSession, folder)
    once = chunks.select("chunk_id", "connection_id", "byte_offset", "payload").dropDuplicates(["chunk_id"])
    query = start_query(once.writeStream.foreachBatch(lines), checkpoint_dir, unique_name("socket_lines"), drain, interval)
    return RunningJob([query], lines.read), lines
