"""Clusters against plain k-means in Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from stockroom.llm.clustering import centroid_clusters


def plain(vectors: list[tuple], k: int, rounds: int) -> dict:
    own = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    order = sorted(own, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]
    pick = lambda v: min((far(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in own:
            groups.setdefault(pick(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c
                     for i, c in enumerate(centroids)]
    found = {i: pick(v) for i, v in own}
    inertia = [sum(d for d, c in found.values() if c == i) for i in range(k)]
    return {i: (c, d, inertia[c], sum(inertia), centroids[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("n, spread", [(300, 0.3), (40, 0.002), (3, 1.0)])
def test_same_as_plain_clustering(spark, n, spread):
    r = random.Random(n)
    middles = [[r.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    vectors = [(i, [round(m + r.gauss(0, spread), 3) for m in r.choice(middles)]) for i in range(n)]
    vectors[1:3] = [(1, vectors[0][1]), (2, vectors[0][1])]  # equal vectors tie
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [float("nan")] + [0.0] * 5),
           (905, [0.0] * 5 + [float("-inf")]), (906, [0.0] * 7)]
    table = spark.createDataFrame([(*v, 5) for v in vectors + odd], "vec_id long, embedding array<double>, cluster int")
    got = centroid_clusters(table.repartition(4), clusters=5, rounds=4, dimensions=6)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert {row[0]: tuple(row)[1:] for row in got.collect()} == plain(vectors, 5, 4)


def test_odd_tables(spark):
    rows = [(None, [0.5, 0.25]), (None, [0.5, 0.25]), (7, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert centroid_clusters(table.limit(0), dimensions=2).count() == 0
    assert sorted(r.distance for r in centroid_clusters(table, dimensions=2).collect()) == [0, 0, 0]
