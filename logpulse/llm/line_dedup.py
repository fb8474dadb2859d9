"""Removing passages that repeat across documents, line by line.

A passage counts when its repeated lines hold ``min_words`` words together.  Around
every line lie two windows of just that many words, one forward and one backward, so
each long enough repeated run consists of windows that are equal in all its copies.
The smallest line hash of a window is its fingerprint (winnowing): equal windows have
equal fingerprints, and a window whose fingerprint lies in one place only is unique.
Windows at shared fingerprints are compared as wholes, which extends a match both
ways; those that occurred before are deleted.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.storage import saved


def _version():
    """Rows with the same id and text are edited alike; with different texts they are two documents."""
    return F.xxhash64("text")


def _lines(docs: DataFrame) -> DataFrame:
    """Hash, words and place of every line that is not blank."""
    lines = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", _version().alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select("doc_id", "version", "line", F.xxhash64(F.trim("content")).alias("hash"),
                     F.regexp_count("content", F.lit(r"\S+")).cast("bigint").alias("words")).where("words > 0"))
    in_order = Window.partitionBy("doc_id", "version").orderBy("line")
    return (lines.withColumn("before", F.lag("line").over(in_order))
            .where("before IS NULL OR before < line")  # a row that occurs twice gives its lines once
            .withColumn("end", F.sum("words").over(in_order)).withColumn("start", F.col("end") - F.col("words")).drop("before"))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The two windows of each line that are complete: first and last line, fingerprint and its line, hash of the whole."""
    doc = Window.partitionBy("doc_id", "version")
    forward = doc.orderBy("start").rangeBetween(0, min_words - 1)
    backward = doc.orderBy("end").rangeBetween(1 - min_words, 0)

    def window(frame):
        return F.struct(F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
                        F.sum("words").over(frame).alias("size"), F.min(F.struct("hash", "line")).over(frame).alias("least"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("whole"))

    return (_lines(docs).select("doc_id", "version", window(forward).alias("f"), window(backward).alias("b"))
            .select("doc_id", "version", F.inline(F.array("f", "b"))).where(F.col("size") >= min_words)
            .select("doc_id", "version", "first", "last", F.col("least.hash").alias("fingerprint"), F.col("least.line").alias("at"), "whole"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, version, runs``: line ranges (first, last, from 0) that repeat an earlier passage.

    Earlier means a smaller ``doc_id``, or further up in the same document.  Where a
    passage runs into its own repetition, as equal lines in a row do, its first
    ``min_words`` words stay whole.
    """
    windows = saved(_windows(docs, min_words), "line-windows")
    place = F.struct("doc_id", "version", "at")
    shared = (windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
              .where("a != b").select("fingerprint"))
    # One key for both hashes: tasks then combine a frequent passage before it is shuffled, and its join can be split.
    copies = (windows.join(shared, "fingerprint", "left_semi")
              .select(F.struct("fingerprint", "whole").alias("passage"), F.struct("doc_id", "version", "first", "last").alias("here")))
    sources = copies.groupBy("passage").agg(F.min("here").alias("source"), F.max("here").alias("latest")).where("source != latest").drop("latest")
    apart = "here.doc_id != source.doc_id OR here.version != source.version OR here.first > source.last"
    later = copies.join(sources, "passage").where(apart).select("here.*")
    upwards = Window.partitionBy("doc_id", "version").orderBy("first", "last")
    reached = F.max("last").over(upwards.rowsBetween(Window.unboundedPreceding, -1))
    return (later.distinct().withColumn("opens", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(upwards))
            .groupBy("doc_id", "version", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines``: how many lines went.

    All rows and other columns stay (a column ``removed_lines`` is replaced).  The
    first copy of a passage keeps it.  Null texts and ids are left as they are.  A
    document that only repeats others ends up with an empty text.
    """
    rows = docs.select("doc_id", _version().alias("version"), F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))
    joined = rows.join(repeated_runs(docs, min_words), ["doc_id", "version"], "left")
    lines, found = F.split("row.text", "\n"), F.col("runs")

    def kept(k):  # the lines between the run before k and run k
        begin = F.when(k == 0, F.lit(0)).otherwise(F.get(found, k - 1)["last"] + 1)
        end = F.when(k == F.size(found), F.size(lines)).otherwise(F.get(found, k)["first"])
        return F.slice(lines, begin + 1, end - begin)

    text = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(found)), kept)), "\n")
    removed = F.aggregate(found, F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    edited = F.when(found.isNull(), F.col("row.text")).otherwise(text)
    others = [edited.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name != "removed_lines"]
    return joined.select(*others, F.coalesce(removed, F.lit(0)).alias("removed_lines"))
