"""Centroid clustering against a plain computation with Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from logpulse.llm import centroids

COLUMNS = "vec_id bigint, embedding array<float>, cluster string, distance int"  # the last two clash with results


def expected(vectors, clusters, rounds, width, scale=64):
    """Cluster and squared distance by id, and the final centroids."""
    rows = {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in vectors.items()
            if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    middles = [rows[i] for i in first]

    def nearest(row):
        return min((sum((a - b) ** 2 for a, b in zip(row, m)), c) for c, m in enumerate(middles))

    for _ in range(rounds):
        groups = {}
        for row in rows.values():
            groups.setdefault(nearest(row)[1], []).append(row)
        middles = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else m for c, m in enumerate(middles)]
    return {i: nearest(row) for i, row in rows.items()}, middles


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=6) / 3).round(2).tolist() for i in range(300)}
    vectors |= {300: None, 301: [], 302: [0.1] * 5, 303: [0.1] * 7, 304: [None] + [0.1] * 5, 305: [math.nan] * 6, 306: [math.inf] + [0.0] * 5,
                307: [0.0] * 6, 308: vectors[0], 309: [-900.5, 4000.0, 0.0, 0.0, 0.0, 0.0]}
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors.items()] + [(None, [0.5] * 6, "x", 1)], COLUMNS)
    want, middles = expected(vectors, clusters=5, rounds=3, width=6)
    for parts in (1, 7):
        rows = centroids.clustered(table.repartition(parts), clusters=5, rounds=3, width=6).collect()
        assert {r.vec_id: (r.distance, r.cluster) for r in rows} == want and len(rows) == len(want)
        for r in rows:
            assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster) and r.inertia == sum(d for d, _ in want.values())
            assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest()


def test_few_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(3)], COLUMNS)
    assert {(r.cluster, r.distance, r.inertia) for r in centroids.clustered(table, width=2).collect()} == {(0, 0, 0)}
    assert centroids.clustered(table.limit(0), width=2).count() == 0
    huge = spark.createDataFrame([(i, [(-1) ** i * 3e38] * 2, "x", 1) for i in range(3)], COLUMNS)
    assert centroids.clustered(huge, width=2, rounds=0).count() == 3
