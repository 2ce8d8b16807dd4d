"""Clusters against a plain search for the nearest centroid with Python's integers."""

from __future__ import annotations

import math
import os
from hashlib import sha256

import numpy as np

from eventscope.llm import queries
from eventscope.llm.centroids import Bisectors, clusters


def _expected(rows: list[tuple], count: int = 16, size: int = 64) -> dict:
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    centres = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        number = {i: nearest(v)[1] for i, v in kept.items()}
        groups = [[kept[i] for i, k in number.items() if k == c] for c in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    out = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, k in out.values() if k == c) for c in range(len(centres))]
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (k, d, inertia[k], sum(inertia), digest[k]) for i, (d, k) in out.items()}


def test_clusters_match_plain_search(spark, scratch_dir):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.integers(-3, 3, 64) / 64 if k % 3 else rng.normal(size=64)).tolist()) for k in range(600)]
    rows += [(700 + k, rows[0][1]) for k in range(40)]
    odd = [(901, None), (902, []), (903, [None] + [1.0] * 63), (904, [math.inf] * 64), (905, [math.nan] * 64), (906, [1.0] * 63), (907, [0.0] * 64)]
    frame = spark.createDataFrame([(i, v, 4) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    frame.write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = queries.embedding_clusters(spark, scratch_dir).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _expected(rows + odd)


def test_ties_go_to_the_smaller_number():
    bisectors = Bisectors(np.array([[4, 0], [0, 0], [0, 0], [2, 2], [-4, 0]]))
    vectors = np.array([[2, 0], [0, 0], [-2, 0], [1, 1], [9, -9]])
    number = bisectors.winners(vectors)
    assert number.tolist() == [((v - bisectors.centroids) ** 2).sum(axis=1).argmin() for v in vectors]
    assert bisectors.distances(vectors, number).tolist() == [4, 0, 4, 2, 106]


def test_few_and_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3e6, 0.0]), (3, [-1.5, 0.0])]
    got = clusters(spark.createDataFrame(rows, schema), size=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0), (3, 0)]
    assert clusters(spark.createDataFrame([], schema)).collect() == []


def test_clusters_of_the_odd_sample(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [(r.vec_id, r.embedding) for r in queries.table(spark, folder, "embeddings").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in queries.embedding_clusters(spark, folder).collect()} == _expected(rows)
