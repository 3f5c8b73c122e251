"""Clusters of vectors against a plain version in Python integers, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from newsgauge.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, total int"


def plain_clusters(vectors, clusters, rounds):
    """(id, components) pairs to {id: (cluster, distance)} and the centroids."""
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:clusters]]
    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in vectors]
        for i in range(len(centroids)):
            members = [v for (_, v), c in zip(vectors, own, strict=True) if c == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: nearest(v) for i, v in vectors}, centroids


def test_clusters_equal_plain_version(spark):
    rng = random.Random(4)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.6))) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(40)] + [(300, [0.0] * 6), (301, [-0.5, 0.25] * 3)]
    odd = [(400, None), (401, [1.0] * 5), (402, [None] + [1.0] * 5), (403, [math.nan] * 6), (404, [math.inf] + [0.0] * 5), (405, []), (406, [1e30] * 6)]
    table = spark.createDataFrame([(i, v, "c", 1) for i, v in rows + odd], SCHEMA).repartition(5)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    for clusters in (1, 8):
        own, centroids = plain_clusters(whole, clusters, 10)
        total = sum(d for _, d in own.values())
        found = {r["vec_id"]: tuple(r)[1:] for r in vector_clusters.cluster_vectors(table, size=6, clusters=clusters).collect()}
        assert found == {i: (c, d, sum(e for b, e in own.values() if b == c), total,
                             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, (c, d) in own.items()}


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], "", 0), (2, [0.5, 0.5], "", 0), (None, [3.0, 1.0], "", 0)], SCHEMA)
    found = {r["vec_id"]: (r["cluster"] , r["distance"], r["inertia"]) for r in vector_clusters.cluster_vectors(table, size=2).collect()}
    assert found[1] == found[2] and {d for _, d, _ in found.values()} == {0}
    assert vector_clusters.cluster_vectors(table.limit(0), size=2).count() == 0


def test_ties_go_to_the_smaller_number():
    planes = vector_clusters.Bisectors(np.array([[0, 0], [2, 0], [0, 0], [1, 2]]))
    cluster, distance = planes.nearest(np.array([[1, 0], [0, 0], [2, 0], [1, 1]]))
    assert cluster.tolist() == [0, 0, 1, 3] and distance.tolist() == [1, 0, 0, 1]
