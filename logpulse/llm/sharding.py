"""A reproducible shuffle of documents into shards.

Rows are numbered in the order of their ids.  A keyed Feistel network permutes
those numbers: it maps the 2^(2b) numbers around the row count onto themselves,
and numbers that land beyond the last row are mapped again until they fall inside
(cycle walking).  Shard and slot follow from the permuted number alone, so any
row's place can be computed, or undone, without the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import saved

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = x.astype(np.uint64) + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Where the shuffle puts each of ``numbers`` among ``0 .. total - 1``."""
    half = np.uint64(max(1, -(-(max(total, 2) - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(seed * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 % 2**64 for i in range(ROUNDS)]
    out = np.asarray(numbers, dtype=np.uint64).copy()
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & mask)
        out[outside] = left << half | right
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number all rows from 0 in the given order, in a column ``row_number``; also their count.

    Spark range-partitions and sorts the rows and writes them once with their
    place in their partition.  Only the partitions' sizes come to the driver.
    """
    place = F.monotonically_increasing_id()
    parts = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("*", F.shiftrightunsigned(place, 33).alias("part"),
                          place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "numbered")
    sizes = dict(parts.groupBy("part").count().collect())
    starts, total = [], 0
    for part in sorted(sizes):
        starts.append((part, total))
        total += sizes[part]
    offsets = rows.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    return (parts.join(F.broadcast(offsets), "part").withColumn("row_number", F.col("start") + F.col("place"))
            .drop("part", "place", "start"), total)


def sharded(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document.

    Shards ``0 .. shards - 1`` get row counts that differ by one at most (the law
    ``rows``), each numbered from slot 0 without gaps.  ``size`` is the UTF-8
    length of the text plus 16.  Null texts count as empty.  Equal texts are
    spread like any others.  Rows that are equal in id, size and checksum are
    interchangeable; null ids come first.  The order, and so the outcome, depends
    on the rows and ``seed`` only.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    rows, total = numbered(rows, "doc_id", "size", "text_crc32")

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    return (rows.withColumn("to", place("row_number"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), (F.col("to") % shards).cast("int").alias("shard"),
                    F.floor(F.col("to") / shards).cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
