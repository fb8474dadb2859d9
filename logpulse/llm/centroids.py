"""Clustering of vectors around centroids, with distances looked up instead of computed.

Components are scaled and rounded down to integers, so few different values occur.
For each of them, dimension and centroid, the squared difference is tabulated once;
a vector's distance to a centroid is then a sum of table entries.  All sums are exact
integers, so the outcome doesn't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import saved

#: Scaled components are held within this distance of 0, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Inertia beyond this largest 64-bit number is given as this number.
LONGEST = 2**63 - 1
#: Rows whose distances are summed at a time, and different values that one table covers.
ROWS, VALUES = 4096, 1024


def scaled(batch: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components of the batch's sound vectors."""
    vectors = batch["embedding"].cast(pa.list_(pa.float64()))
    right = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
    parts = vectors.take(pa.array(right)).flatten()
    rows = parts.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    sound = np.isfinite(rows).all(1)
    with np.errstate(over="ignore"):  # an infinite product is held back like any large one
        rows = np.clip(np.floor(rows[sound] * scale), -LARGEST, LARGEST).astype(np.int64)
    return batch["vec_id"].to_numpy(zero_copy_only=False)[right[sound]], rows


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centroid, summed from tables of squared differences."""
    out = np.zeros((len(rows), len(centroids)), dtype=np.int64)
    for column, middle in zip(rows.T, centroids.T):
        least = int(column.min(initial=0))
        if int(column.max(initial=0)) - least < VALUES:
            values, place = np.arange(least, int(column.max(initial=0)) + 1), column - least
        else:
            values, place = np.unique(column, return_inverse=True)
        table = (values[:, None] - middle) ** 2
        out += table[place]
    return out


def nearest_centroid(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smallest of equals) and the squared distance to it."""
    number, least = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
    for start in range(0, len(rows), ROWS):
        found = distances(rows[start:start + ROWS], centroids)
        number[start:start + ROWS], least[start:start + ROWS] = found.argmin(1), found.min(1)
    return number, least


def _first_centroids(vectors: DataFrame, clusters: int, width: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first, in that order."""
    def sound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = scaled(batch, width, scale)
            yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "place": pa.array(list(rows), pa.list_(pa.int64()))})

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.mapInArrow(sound, "vec_id bigint, place array<bigint>").orderBy(drawn, "place").limit(clusters).collect()
    return np.array([row.place for row in first], dtype=np.int64).reshape(-1, width)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid's new place: the mean of its vectors, rounded down; without any it stays."""
    clusters, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((clusters, width), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            _, rows = scaled(batch, width, scale)
            number, _ = nearest_centroid(rows, centroids)
            counts += np.bincount(number, minlength=clusters)
            for cluster in np.unique(number):
                totals[cluster] += rows[number == cluster].sum(0)
        cluster, dimension = np.divmod(np.arange(clusters * width), width)
        yield pa.record_batch({"cluster": cluster, "dimension": dimension, "total": totals.ravel(), "rows": counts[cluster]})

    added = (vectors.mapInArrow(sums, "cluster bigint, dimension bigint, total bigint, rows bigint").where("rows > 0")
             .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")))
    moved = centroids.copy()
    for cluster, dimension, total, rows in added.collect():  # a number for each component of each centroid
        moved[cluster, dimension] = total // rows
    return moved


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every sound vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Rows without an
    id and vectors that are null, of another length than ``width``, or hold null or non-finite
    components are left out.  Components count as ``floor(scale * x)``, held within ±2^26.  The first
    centroids are the vectors whose ids hash lowest under ``seed``; fewer vectors than ``clusters``
    give as many centroids.  ``distance`` is squared, inertia is its sum over the cluster and over all.
    Repeated rows each count.  An empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL")
    centroids = _first_centroids(vectors, clusters, width, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, scale)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = scaled(batch, width, scale)
            if len(ids):
                number, least = nearest_centroid(rows, centroids)
                yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "cluster": number.astype(np.int32), "distance": least})

    members = saved(vectors.mapInArrow(assigned, "vec_id bigint, cluster int, distance bigint"), "clustered-vectors")
    sums = {row.cluster: int(row.inertia) for row in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest() for middle in centroids.tolist()]
    summary = [(cluster, min(own, LONGEST), min(sum(sums.values()), LONGEST), names[cluster]) for cluster, own in sums.items()]
    about = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
