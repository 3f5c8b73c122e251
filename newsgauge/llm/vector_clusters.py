"""K-means clusters of embeddings in exact integer arithmetic.

Every component becomes ``floor(scale * x)``, so results do not depend on the
order of additions or the number of tasks.  The nearest of k centroids is
found by a tournament: centroid j beats the leader i where

    2 (c_j - c_i) . x  >  |c_j|**2 - |c_i|**2

that is, where x lies beyond the plane that bisects the two.  The normals and
thresholds of all centroid pairs are worked out once a round, each vector then
takes k - 1 sign tests, and only the winner's distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.session import materialize

# Sums over a vector's squared differences stay below 2**63 for components under this.
_MOST = 1 << 27


class Bisectors:
    """The planes between all pairs of centroids, as integer normals and thresholds."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        squares = (self.centroids ** 2).sum(1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid (of equals the smallest) and its squared distance."""
        leader = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", self.normals[leader, rival], vectors)
            leader[side > self.thresholds[leader, rival]] = rival
        return leader, ((vectors - self.centroids[leader]) ** 2).sum(1)


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """The usable vectors as ``id`` and ``components``, little-endian 32-bit integers.

    A vector is usable if it has ``size`` components and none is null, NaN,
    infinite or so large (2**27 after scaling) that a distance would not fit a long.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"]
            values = np.asarray(vectors.flatten(), np.float64).reshape(-1, size)
            whole = np.floor(scale * values)
            fits = (np.abs(whole) < _MOST).all(1)
            rows = np.ascontiguousarray(whole[fits].astype("<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].filter(pa.array(fits)), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["id", "components"])

    vector = F.col(vector_column)
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
    # A null component makes the test null, as a null vector does, and such rows go.
    complete = (F.size("vector") == size) & ~F.exists("vector", lambda x: x.isNull())
    return rows.where(complete).mapInArrow(whole, "id long, components binary")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def _totals(vectors: DataFrame, planes: Bisectors) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster: how many vectors it has, their distances' sum and their componentwise sums.

    Tasks add up their own vectors first, so k rows per task are exchanged and k rows reach the driver.
    """
    size = planes.centroids.shape[1]
    names = ["cluster", "place", "total"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(planes.centroids), size + 2), np.int64)
        for batch in batches:
            rows = _matrix(batch["components"], size)
            cluster, distance = planes.nearest(rows)
            for i in np.unique(cluster):
                own = cluster == i
                sums[i] += np.concatenate(([own.sum(), distance[own].sum()], rows[own].sum(0)))
        filled = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(filled, size + 2)), pa.array(np.tile(np.arange(size + 2), len(filled))),
             pa.array(sums[filled].ravel())], names)

    added = vectors.select("components").mapInArrow(add, "cluster long, place long, total long")
    found: dict[int, list[int]] = {}
    for row in added.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        found.setdefault(row["cluster"], [0] * (size + 2))[row["place"]] = int(row["total"])
    return {cluster: (sums[0], sums[1], sums[2:]) for cluster, sums in found.items()}


def cluster_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Cluster all usable vectors (see :func:`integer_vectors`); other columns are ignored.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``, fewer than ``clusters`` if there are fewer vectors.  Each
    round assigns every vector to its nearest centroid and moves each centroid
    to the floor of its vectors' mean; one without vectors stays.  Rows with a
    null or repeated id count like any other.  Returns per vector its id,
    ``cluster``, squared ``distance``, the distance sum of its cluster and of
    all (``cluster_inertia``, ``inertia``) and ``centroid_sha256`` of the
    centroid's components.  No usable vectors give no rows.
    """
    vectors = materialize(integer_vectors(table, id_column, vector_column, size, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    schema = f"{id_column} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return table.sparkSession.createDataFrame([], schema)
    planes = Bisectors(np.array([np.frombuffer(r["components"], "<i4") for r in first]))
    for _ in range(rounds):
        moved = planes.centroids.copy()
        for cluster, (count, _, sums) in _totals(vectors, planes).items():
            moved[cluster] = [total // count for total in sums]
        if (moved == planes.centroids).all():
            break
        planes = Bisectors(moved)
    inertia = {cluster: distance for cluster, (_, distance, _) in _totals(vectors, planes).items()}
    of_cluster = np.array([inertia.get(i, 0) for i in range(len(first))])
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in planes.centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = planes.nearest(_matrix(batch["components"], size))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(cluster, pa.int32()), pa.array(distance), pa.array(of_cluster[cluster]),
                 pa.array(np.full(len(cluster), of_cluster.sum())), digests.take(pa.array(cluster))],
                [id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(assign, schema)
