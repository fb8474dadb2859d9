"""Newline-delimited text read from a TCP socket as a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 9999


def socket_lines(spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT) -> DataFrame:
    """A streaming ``value`` column of the lines a TCP server sends.

    The socket source keeps no replayable offsets, so it suits demos and
    tests only; the jobs accept any stream with a ``value`` column.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
