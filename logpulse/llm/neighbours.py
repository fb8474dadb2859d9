"""Nearest vectors by inner product, with space-filling curves.

Vectors are projected to a few dimensions and ordered along several shifted Hilbert
curves.  Vectors that are close tend to lie close on one of the curves, so each query
is compared with the rows around it on every curve and the windows are merged.

How good the windows are depends on the data; in many even dimensions no order keeps
neighbours together.  So the windows only set the score that a result must reach.
Blocks of vectors that are consecutive on the first curve are then searched for better
ones, except where a block's centre and radius show that it can't hold any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.sharding import numbered
from logpulse.llm.storage import saved

CURVES, PROJECTED, BITS = 3, 8, 7
#: Rows looked at on each side of a query, vectors in a block.
REACH, BLOCK = 32, 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows of coordinates below ``2**bits``)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):  # undo the rotations of each level
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = axis >> level & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[i] = axes[i] ^ swapped
            axes[0] = axes[0] ^ (np.where(high, below, swapped) if i else np.where(high, below, 0))
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ flips) >> level & 1
    return key


def curve_keys(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """One key per vector and curve; each curve has its own projection and shift."""
    rng = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(PROJECTED, vectors.shape[1]))))[0]
        places = 0.5 + unit @ axes * np.sqrt(vectors.shape[1]) / 8 + rng.uniform(-0.1, 0.1, axes.shape[1])
        keys.append(hilbert_keys(np.clip(places * 2**BITS, 0, 2**BITS - 1), BITS))
    return np.stack(keys, 1)


def _usable(vectors: DataFrame) -> DataFrame:
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & sound)
    width = vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
    return vectors.where(F.size("embedding") == F.lit(width))


def _floors(placed: DataFrame, query_every: int, k: int) -> DataFrame:
    """For every query the k-th best score among its neighbours on the curves."""
    along = placed.select("vec_id", "embedding", F.posexplode("keys").alias("curve", "key"))
    along = along.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), np.stack(batch["embedding"])
            asked = np.flatnonzero(ids % query_every == 0)
            around = asked[:, None] + np.r_[-REACH:0, 1:REACH + 1]
            inside = (around >= 0) & (around < len(ids))
            around = np.where(inside, around, 0)
            scores = np.stack([vectors[rows] @ vectors[query] for query, rows in zip(asked, around)]) if len(asked) else np.zeros((0, 2 * REACH))
            query, place = np.nonzero(inside & (ids[around] != ids[asked][:, None]))
            yield pd.DataFrame({"query_id": ids[asked][query], "vec_id": ids[around][query, place], "score": scores[query, place]})

    found = along.mapInPandas(near, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor")))


def nearest(vectors: DataFrame, query_every: int = 20, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; other columns are ignored.
    Queries are the rows whose id ``query_every`` divides; every row but the query's
    own is a candidate.  Null and zero vectors, those with null or non-finite
    components, and those of another length than most take no part.  Ties go to
    the smaller id.  Fewer candidates than ``k`` are all returned.
    """
    vectors = _usable(vectors)

    @F.pandas_udf("array<bigint>")
    def keys(batch: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(np.stack(batch))) if len(batch) else [], dtype=object)

    placed = saved(vectors.withColumn("keys", keys("embedding")), "vectors-on-curves")
    ordered, total = numbered(placed.select("vec_id", "embedding", F.get("keys", F.lit(0)).alias("key")), "key", "vec_id")
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = F.collect_list(F.struct("vec_id", "embedding")).alias("block")
    blocks = (ordered.groupBy(F.floor(F.col("row_number") / min(BLOCK, -(-total // lanes) or 1)).alias("number")).agg(members)  # BLOCK rows at most
              .withColumn("lane", F.col("number") % lanes))
    groups = total // (BLOCK * query_every) + 1
    asked = (ordered.where(F.col("vec_id") % query_every == 0).join(_floors(placed, query_every, k), F.col("vec_id") == F.col("query_id"), "left")
             .groupBy((F.col("row_number") % groups).alias("group")).agg(F.collect_list(F.struct("vec_id", "embedding", "floor")).alias("queries")))
    pairs = (blocks.withColumn("group", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")))
             .join(asked.withColumn("lane", F.explode(F.expr(f"sequence(0L, {lanes - 1}L)"))), ["group", "lane"])
             .select("block", "queries"))

    def search(batches: Iterator) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, queries in zip(batch["block"], batch["queries"]):
                yield _best(block, queries, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _best(block, queries, k: int) -> pd.DataFrame:
    """The block's rows that may be among the ``k`` nearest of each query."""
    ids, rows = np.array([b["vec_id"] for b in block]), np.stack([b["embedding"] for b in block])
    asked, points = np.array([q["vec_id"] for q in queries]), np.stack([q["embedding"] for q in queries])
    floors = np.array([-np.inf if q["floor"] is None else q["floor"] for q in queries], dtype=float)
    norms = np.linalg.norm(points, axis=1)
    floors = floors - 1e-12 * norms * np.linalg.norm(rows, axis=1).max()  # rounding differs between sums
    centre = rows.mean(0)
    reachable = np.flatnonzero(points @ centre + norms * np.linalg.norm(rows - centre, axis=1).max() >= floors)
    scores = points[reachable] @ rows.T
    scores[ids == asked[reachable][:, None]] = np.nan
    query, row = np.nonzero(scores >= floors[reachable][:, None])
    exact = (points[reachable[query]] * rows[row]).sum(1)  # the same sum wherever a vector lies
    found = pd.DataFrame({"query_id": asked[reachable[query]], "vec_id": ids[row], "score": exact})
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
