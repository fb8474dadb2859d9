"""Near copies by SimHash fingerprints, found with a hierarchical index in Gray order.

Fingerprints sorted by their rank in the Gray code lie next to others that differ in few
bits.  Runs of them form the index's nodes.  A node holds the bits that all its members
share, less those that its parent holds already, so a search adds up differences on its
way down and drops a whole node once they exceed the limit.

With at most d differing bits, one of d + 1 blocks of bits is equal in both fingerprints.
The index's top nodes share such a block (two blocks of d + 2 in a larger index, and so on),
and Spark deals the fingerprints out to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.graph import components
from logpulse.llm.storage import saved

#: Children of a node, and fingerprints that a top node holds on average.
FANOUT, TOP = 4, 256
#: Shingles hashed and fingerprints searched for at a time.
SHINGLES, QUERIES = 1 << 16, 1024
BITS = 64


def fingerprint(text: str | None, size: int = 4) -> int:
    """The text's fingerprint: each bit that over half of its shingles' hashes have.

    Words are runs without ASCII white space, with A-Z in lower case; shingles are ``size``
    words joined by spaces, repeats included.  A shorter text is one shingle, and the
    fingerprint of a text without words is 0.
    """
    words = (text or "").encode().lower().split()
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = np.r_[0, ends[:-1]][:max(1, len(words) - size + 1)]
    ends = ends[min(size, len(words)) - 1:] - 1
    ones, total = np.zeros(BITS, dtype=np.int64), len(ends)
    for at in range(0, total, SHINGLES):
        spans = zip(starts[at:at + SHINGLES].tolist(), ends[at:at + SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the sequence in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Different codes in Gray order under nodes of shared bits; ``group`` numbers the codes known to be linked."""

    def __init__(self, codes: np.ndarray, distance: int):
        self.codes, self.distance = codes[np.argsort(gray_rank(codes))], distance
        far = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) > distance
        self.group = np.r_[0, np.cumsum(far)]
        mask, bits = np.full(len(codes), 2**BITS - 1, dtype=np.uint64), self.codes
        self.levels = []  # from the codes up: the bits that a node shares beyond its parent's, and their values
        while len(mask) > 1:
            starts = np.arange(0, len(mask), FANOUT)
            of = np.arange(len(mask)) // FANOUT
            above = np.bitwise_and.reduceat(mask & ~(bits ^ bits[starts][of]), starts)
            own = mask & ~above[of]
            self.levels.append((own, bits & own))
            mask, bits = above, bits[starts] & above
        self.levels.append((mask, bits))

    def _links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query (a place in ``codes``) and a code near it, unless they are in the same group already."""
        ends = [(self.group, self.group)]  # least and greatest group in each node
        for _ in self.levels[1:]:
            starts = np.arange(0, len(ends[-1][0]), FANOUT)
            ends.append((np.minimum.reduceat(ends[-1][0], starts), np.maximum.reduceat(ends[-1][1], starts)))
        node = np.zeros(len(queries), dtype=np.int64)
        differences = np.zeros(len(queries), dtype=np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            (mask, bits), (least, greatest) = self.levels[level], ends[level]
            differences = differences + np.bitwise_count((self.codes[queries] & mask[node]) ^ bits[node])
            own = self.group[queries]
            open_ = (differences <= self.distance) & ((least[node] != own) | (greatest[node] != own))
            queries, node, differences = queries[open_], node[open_], differences[open_]
            if level:
                below = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = below < len(self.levels[level - 1][0])
                queries, node, differences = np.repeat(queries, FANOUT)[inside], below[inside], np.repeat(differences, FANOUT)[inside]
        return queries, node

    def linked(self) -> np.ndarray:
        """For every code the place of the first code that it is linked with, directly or through others."""
        for at in range(0, len(self.codes), QUERIES):
            a, b = self._links(np.arange(at, min(at + QUERIES, len(self.codes))))
            if len(a):
                self._merge(np.unique(np.stack([self.group[a], self.group[b]], 1), axis=0))
        _, first, group = np.unique(self.group, return_index=True, return_inverse=True)
        return first[group]

    def _merge(self, pairs: np.ndarray) -> None:
        """Give linked groups the smallest number among them."""
        parent = np.arange(self.group.max() + 1)
        a, b = pairs.T
        while len(a):
            low, high = np.minimum(a, b), np.maximum(a, b)
            np.minimum.at(parent, high, low)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[low], parent[high]
            a, b = a[a != b], b[a != b]
        self.group = parent[self.group]


def top_masks(distance: int, depth: int) -> list[int]:
    """Masks of ``depth`` bits, as signed numbers: codes with at most ``distance`` differing bits are equal under one of them.

    Of ``distance + n`` blocks of bits ``n`` stay equal; deeper masks take more such blocks.
    """
    equal = 1
    while depth > equal * (BITS // (distance + equal)):
        equal += 1
    blocks = np.array_split(np.arange(BITS), distance + equal)
    masks = [sum(1 << int(bit) for bit in np.concatenate(chosen)[:depth]) for chosen in combinations(blocks, equal)]
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def _links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all ``code`` values with at most ``distance`` differing bits, directly or through others."""
    tops = [F.col("code").bitwiseAND(F.lit(mask)) for mask in top_masks(distance, (codes.count() // TOP).bit_length())]

    def near(table: pa.Table) -> pa.Table:
        index = GrayIndex(table["code"].to_numpy().view(np.uint64), distance)
        first = index.linked()
        a, b = index.codes.view(np.int64), index.codes[first].view(np.int64)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return (codes.select("code", F.posexplode(F.array(*tops)).alias("mask", "top"))
            .groupBy("mask", "top").applyInArrow(near, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, size: int = 5, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable by links.  Shingles have ``size`` words.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts without
    words (null, empty, blank) have the fingerprint 0 and are linked like any other.
    Repeated rows each stay.  An empty table gives no rows.
    """
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), size) for text in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "code": found.view(np.int64)})

    members = saved(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(codes, "doc_id bigint, code bigint"), "fingerprints")
    least = saved(members.groupBy("code").agg(F.min("doc_id").alias("least")), "different-fingerprints")
    labels = components(_links(least.select("code"), distance)).withColumnRenamed("node", "code")
    grouped = least.join(labels, "code", "left").withColumn("label", F.coalesce("label", "code"))
    first = grouped.groupBy("label").agg(F.min("least").alias("component_id"))
    named = grouped.join(first, "label").select("code", "component_id")
    return members.join(named, "code").select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
