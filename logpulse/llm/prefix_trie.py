"""A trie of the prefixes that conversations share, built by halving the depth.

Every conversation is cut at half of the greatest depth, both parts at half of theirs,
and so on.  All parts of one size are worked on together, so the steps grow with the
logarithm of the depth, and no task ever needs a whole conversation or a whole branch.

* Names: a block of turns is named by the names of its halves.  The blocks cut off in
  front of a turn, one for each set bit of its depth, name the prefix that ends there.
* Totals: the trees below a cut are complete before the one above it.  Their sums are
  grafted onto the node at the cut and all nodes over it in the upper half.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.sharding import numbered
from logpulse.llm.storage import saved

#: Conversation ids in one range of so many numbers are joined to one piece of text before hashing.
ID_RANGE = 1 << 16
#: Characters by which turns with equal numbers are ordered, before their digest decides.
COMPARED = 64


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, content, n_bytes``: every turn with its place from 1, a digest of role and text, and the text's bytes.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, null first, and equal ones by role and text.  Null
    roles and texts count as empty.  Repeated rows are turns of their own.  Rows without
    ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", role.alias("role"), F.substring(text, 1, COMPARED).alias("opening"),
        content.alias("content"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    rows, _ = numbered(rows, "conv_id", "turn", "role", "opening", "content")
    first = rows.groupBy("conv_id").agg(F.min("row_number").alias("first"))
    return rows.join(first, "conv_id").select("conv_id", (F.col("row_number") - F.col("first") + 1).cast("int").alias("depth"), "content", "n_bytes")


def _named(turns: DataFrame, levels: int) -> DataFrame:
    """``conv_id, depth, name, n_bytes``: prefixes of one depth have the same name if they are equal."""
    block = saved(turns.select("conv_id", (F.col("depth") - 1).alias("block"), F.col("content").alias("name")), "turn-blocks")
    blocks = [block.withColumn("level", F.lit(0))]
    for level in range(1, levels):
        half = lambda odd: F.max(F.when(F.col("block") % 2 == odd, F.col("name")))
        block = saved(block.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(half(0).alias("left"), half(1).alias("right"))
                      .where("right IS NOT NULL").select("conv_id", "block", F.unhex(F.md5(F.concat("left", "right"))).alias("name")), "turn-blocks")
        blocks.append(block.withColumn("level", F.lit(level)))
    cut_off = F.filter(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda level: F.struct(
        level.alias("level"), (F.call_function("shiftright", F.col("depth"), level) - 1).alias("block"))), lambda cut: cut["block"] % 2 == 0)
    return (turns.select("conv_id", "depth", "n_bytes", F.inline(cut_off))
            .join(functools.reduce(DataFrame.unionByName, blocks), ["conv_id", "level", "block"])
            .groupBy("conv_id", "depth").agg(F.max("n_bytes").alias("n_bytes"), F.array_sort(F.collect_list(F.struct("level", "name"))).alias("names"))
            .select("conv_id", "depth", "n_bytes", F.md5(F.concat_ws("", F.transform("names", lambda part: F.hex(part["name"])))).alias("name")))


def _grafted(nodes: DataFrame, members: DataFrame, levels: int) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens`` of every node, summed over its subtree."""
    sums = F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    parts = [nodes.select("conv_id", "depth", "n_leaves", "saved_tokens")]
    above = nodes.select("conv_id", "depth", F.col("parent_conv_id").alias("cut"))
    for level in range(levels):
        place = F.col("depth") - 1
        starts_lower_half = place % (2 << level) == 1 << level
        roots = functools.reduce(DataFrame.unionByName, [part.where(starts_lower_half) for part in parts])
        at_cut = (roots.join(above.where(starts_lower_half), ["conv_id", "depth"])
                  .groupBy(F.col("cut").alias("through"), F.shiftright(place - 1, level).alias("block")).agg(*sums))
        upper_half = members.select(F.col("conv_id").alias("through"), F.shiftright(place, level).alias("block"), F.col("node").alias("conv_id"), "depth")
        parts.append(saved(upper_half.where("block % 2 = 0").join(at_cut, ["through", "block"]).groupBy("conv_id", "depth").agg(*sums), "grafted-totals"))
    return functools.reduce(DataFrame.unionByName, parts).groupBy("conv_id", "depth").agg(*sums)


def _ids_hashed(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: the hash of each node's ``member`` ids, ascending and joined by commas."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda member: member.cast("string")), ",")
    pieces = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in ("conv_id", "depth", "ids"))):
                if key != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    return (pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
            .mapInArrow(hashed, "conv_id bigint, depth int, ends_sha256 string"))


def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    ids, depths, digests = zip(*done) if done else ((), (), ())
    return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "depth": pa.array(depths, pa.int32()), "ends_sha256": pa.array(digests, pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different prefix of the conversations, the empty one (the root) included.

    ``turns`` are those of ``turns_in_order``; ``conversations`` lists the ``conv_id`` of all
    conversations if some have no turns.  A node is known by ``conv_id``, the smallest id of
    the conversations that start with it, and ``depth``, its number of turns.  Columns:
    ``parent_conv_id`` (null for the root); ``n_convs``, conversations that start with it;
    ``n_children``; ``n_leaves``, childless nodes in its subtree, which includes itself;
    ``saved_tokens``, the text bytes that needn't be processed again, summed over its subtree: each
    node's last text times the conversations that share it, less one; ``ends_sha256``,
    a hash of the ids that end at it, ascending and joined by commas.  No conversations, no rows.
    """
    turns = saved(turns.select("conv_id", "depth", "content", "n_bytes"), "turns")
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    everyone = saved(everyone.where("conv_id IS NOT NULL").distinct(), "conversations")
    levels = (turns.agg(F.max("depth")).first()[0] or 1).bit_length()
    root, count = everyone.agg(F.min("conv_id"), F.count("*")).first()

    named = saved(_named(turns, levels), "named-prefixes")
    shared = named.groupBy("depth", "name").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    shared = saved(shared, "shared-prefixes")
    members = saved(named.drop("n_bytes").join(shared.select("depth", "name", "node"), ["depth", "name"]).select("conv_id", "depth", "node"), "prefix-members")

    over = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("over"))
    nodes = (shared.withColumnRenamed("node", "conv_id").join(over, ["conv_id", "depth"], "left")
             .select("conv_id", "depth", F.coalesce("over", F.lit(root)).alias("parent_conv_id"), "n_convs", "n_bytes"))
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), "trie-nodes")

    top = nodes.agg(F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                    F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).where(F.lit(count > 0))
    top = top.select(F.lit(root).cast("bigint").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
                     F.lit(count).cast("bigint").alias("n_convs"), "n_children", "n_leaves", "saved_tokens")
    nodes_with_totals = nodes.drop("n_leaves", "saved_tokens").join(_grafted(nodes, members, levels), ["conv_id", "depth"])

    length = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = (members.join(length, ["conv_id", "depth"]).select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
            .union(everyone.join(length, "conv_id", "left_anti").select(F.lit(root).cast("bigint"), F.lit(0), "conv_id")))
    return (nodes_with_totals.unionByName(top).join(_ids_hashed(ends), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
