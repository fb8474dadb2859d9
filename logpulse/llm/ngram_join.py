"""Groups of documents whose word n-grams overlap, found by prefixes of token combinations.

A document is the set of its word n-grams (tokens).  If all documents list their
tokens in one order, two that are similar enough share k tokens within the first
``n - least overlap + k``.  Rare tokens come first and are indexed one by one.
Frequent tokens would gather many documents that only share a passage, so they are
indexed as pairs (k = 2).  Documents that meet in the index are compared exactly.

Only groups are wanted, so documents are first compared with one leader of each index
entry.  What an entry then still holds apart is compared in full: no link between
groups is lost, and the copies within a group do not all meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.graph import components
from logpulse.llm.storage import saved

#: A token is frequent if more documents than this hold it, or than it takes for a table of so many tokens.
FREQUENT, FREQUENT_TOKENS = 4, 1_000_000
#: Tokens that one group adds up at a time.
RANGE_TOKENS = 1_000_000
#: Longer documents index frequent tokens one by one, as their pairs would be too many.
PAIRED_TOKENS = 400
#: Words whose hashes a worker remembers at most.
KNOWN_WORDS = 500_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_hashes(text: str, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Distinct hashes of the text's word n-grams; a shorter text is one n-gram.

    Words are runs without ASCII white space, with A-Z in lower case.
    """
    words = np.array([*map(hashes.__getitem__, text.encode().lower().split())], dtype=np.uint64)
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    out = np.full(count, min(size, len(words)), dtype=np.uint64)
    for i in range(min(size, len(words))):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    return np.unique(out)


def ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n, set_id, tokens``: equal sets have the same id; tokens are sorted 32-bit hashes.

    A set's size and identity come from 64-bit hashes.  32 bits keep the table small
    and make one pair of documents in some ten thousand share a token too many.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [ngram_hashes(text.as_py() or "", size, hashes) for text in batch["text"]]
            ids = [int(_mixed(_mixed(own).sum(keepdims=True) + np.uint64(len(own)))[0].astype(np.int64)) if len(own) else None for own in found]
            tokens = [np.unique(own.astype(np.uint32)).view(np.int32) for own in found]
            ends = np.cumsum([0, *map(len, tokens)])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n": pa.array([len(own) for own in found], pa.int64()), "set_id": pa.array(ids, pa.int64()),
                "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *tokens])))})

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id bigint, n bigint, set_id bigint, tokens array<int>")


def _possible(a, b, n_a, n_b, percent: int):
    """Whether sets of ``n_a`` and ``n_b`` tokens that share ``a`` and ``b`` at most can be similar."""
    return (100 + percent) * F.least(a, b) >= percent * (n_a + n_b)


def _frequent_tokens(sets: DataFrame) -> DataFrame:
    """``token, count``: tokens that more than ``FREQUENT`` sets hold.

    Tasks add up their own tokens first and deal them out in ranges of about
    ``RANGE_TOKENS``.  Copies count once in a task; more would only change the order.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    bits = min(20, (total // RANGE_TOKENS).bit_length())

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            fresh = []
            for i, set_id in enumerate(batch["set_id"].to_pylist()):
                if set_id not in seen:
                    seen.add(set_id)
                    fresh.append(i)
            tokens, counts = np.unique(batch["tokens"].take(pa.array(fresh, pa.int64())).flatten().to_numpy(), return_counts=True)
            ranges = tokens.astype(np.int64) + (1 << 31) >> 32 - bits
            starts = np.flatnonzero(np.diff(ranges, prepend=-1))
            ends = pa.array([*starts, len(tokens)], pa.int32())
            yield pa.record_batch({"range": pa.array(ranges[starts], pa.int64()), "tokens": pa.ListArray.from_arrays(ends, pa.array(tokens)),
                                   "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))})

    def added(table: pa.Table) -> pa.Table:
        tokens, place = np.unique(table["tokens"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        counts = np.bincount(place, table["counts"].combine_chunks().flatten().to_numpy(), len(tokens)).astype(np.int64)
        often = counts > FREQUENT
        return pa.table({"token": tokens[often], "count": counts[often]})

    return (sets.select("set_id", "tokens").mapInArrow(tallies, "range bigint, tokens array<int>, counts array<int>")
            .groupBy("range").applyInArrow(added, "token int, count bigint"))


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """``key, set_id, n, most, short, label``: sets that share an index entry with another one.

    If an entry is the first thing two sets share, they share no more than ``most`` of
    either.  The smaller of two similar sets then has ``most`` close to its size
    (``short``), so entries without such a set are left out.  Each set is its own group yet.
    """
    counts = saved(_frequent_tokens(sets), "frequent-tokens")
    often = np.array([tuple(row) for row in counts.groupBy("count").agg(F.count("*").alias("tokens")).orderBy("count").collect()], dtype=np.int64).reshape(-1, 2)
    beyond = often[:, 1].sum() - often[:, 1].cumsum()  # tokens above each count
    limit = max([FREQUENT, *often[beyond > FREQUENT_TOKENS, 0] + 1])
    frequent = counts.where(F.col("count") > int(limit)).orderBy("count", "token").select("token").toArrow()["token"].to_numpy()
    order = np.argsort(frequent)
    table = sets.sparkSession.sparkContext.broadcast((frequent[order], order))  # FREQUENT_TOKENS entries at most

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = table.value
        seen = set()  # a task indexes copies once
        for batch in batches:
            keys, owners, sizes, most = [], [], [], []
            for set_id, n, tokens in zip(batch["set_id"].to_pylist(), batch["n"].to_pylist(), batch["tokens"]):
                if set_id in seen:
                    continue
                seen.add(set_id)
                own = tokens.values.to_numpy()
                place = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                common = known[place] == own if len(known) else np.zeros(len(own), bool)
                length = n - -(-n * percent // 100) + 2  # similar sets share two tokens among these
                rare = own[~common][:length].astype(np.int64)
                often = ranks[place[common]] if len(known) else np.zeros(0, np.int64)
                often = np.sort(often)[:length - len(rare)]
                found, shared = [rare], [n - np.arange(len(rare))]
                places = len(rare) + np.arange(len(often))
                if len(own) <= PAIRED_TOKENS and len(often) > 1:
                    a, b = np.triu_indices(len(often), 1)
                    found.append((1 << 40) + often[a] * (1 << 20) + often[b])
                    shared.append(n - places[b] + 1)
                if len(own) > PAIRED_TOKENS * percent // 100:  # of similar sets both are in one of the ranges
                    found.append((1 << 41) + often)
                    shared.append(n - places)
                keys += found
                most += shared
                owners.append(np.full(sum(map(len, found)), set_id))
                sizes.append(np.full(sum(map(len, found)), n))
            joined = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (keys, owners, sizes, most)]
            yield pa.record_batch(dict(zip(("key", "set_id", "n", "most"), joined)))

    key = Window.partitionBy("key")
    return (sets.where("n > 0").select("set_id", "n", "tokens").mapInArrow(entries, "key bigint, set_id bigint, n bigint, most bigint")
            .withColumn("short", _possible(F.col("most"), F.col("most"), F.col("n"), F.col("n"), percent))
            .withColumn("label", F.col("set_id")).withColumn("usable", F.max("short").over(key))
            .withColumn("first", F.min("set_id").over(key)).withColumn("last", F.max("set_id").over(key))
            .where("usable AND first != last").drop("usable", "first", "last").distinct())


def _still_apart(index: DataFrame, labels: DataFrame) -> DataFrame:
    """The index under new group labels (``node, label``), without entries that hold one group only."""
    key = Window.partitionBy("key")
    return (index.drop("label").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
            .withColumn("first", F.min("label").over(key)).withColumn("last", F.max("label").over(key)).where("first != last")
            .select(index.columns))


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of ``x`` and ``y`` (index rows) that are in different groups and can be similar."""
    a, b = F.least("x", "y"), F.greatest("x", "y")
    return (met.where(F.col("x.label") != F.col("y.label"))
            .where(_possible(F.col("x.most"), F.col("y.most"), F.col("x.n"), F.col("y.n"), percent))
            .select(F.struct("x.set_id", "x.n").alias("x"), F.struct("y.set_id", "y.n").alias("y"))
            .select(a["set_id"].alias("a"), b["set_id"].alias("b"), a["n"].alias("n_a"), b["n"].alias("n_b")).distinct())


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b`` with sizes ``n_a, n_b``) whose sets overlap enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b"))


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when the Jaccard similarity of their word ``size``-grams
    is ``percent`` / 100 at least; ``component_id`` is the smallest id reachable by
    links.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents without words (null, empty, blank) are linked with nothing.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must lie between 67 and 100: less similar texts may share a single n-gram")
    sets = saved(ngram_sets(docs, size), "ngram-sets")
    index = saved(_index(sets, percent), "ngram-index")
    wanted = saved(sets.select("set_id", "tokens").join(index.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "compared-sets")
    key, row = Window.partitionBy("key"), F.struct("set_id", "n", "most", "label")
    # The set with the fewest tokens of its own leads: it is nearest to what the others were copied from.
    order = F.when(F.col("short"), F.struct(F.col("n") - F.col("most"), F.col("set_id")))
    met = index.select(row.alias("x"), F.min_by(row, order).over(key).alias("y"))
    links = saved(_similar(_pairs(met, percent), wanted, percent), "links")
    index = saved(_still_apart(index, components(links)), "still-apart")
    partners = F.when(F.col("short"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))  # one of two is short
    outside = (index.withColumn("largest", F.mode("label").over(key)).where("label != largest")
               .select("key", row.alias("x"), F.explode(partners).alias("short")))
    met = outside.join(index.select("key", "short", row.alias("y")), ["key", "short"])
    labels = components(links.union(_similar(_pairs(met, percent), wanted, percent)))
    members = (sets.select("doc_id", "n", "set_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("label", F.coalesce("label", "set_id")))
    smallest = members.groupBy("label").agg(F.min("doc_id").alias("least"))
    return members.join(smallest, "label", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
