"""Exact k-means over integer vectors, with most of its distances ruled out by Ptolemy's inequality.

For any pivots p and s, Ptolemy's inequality bounds the distance of a vector v to a centroid c:

    d(v, c) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)| / d(p, s)

Pivots stay fixed, so each vector's distances to them are computed once and stored with it.  In
every round a vector is compared exactly only with centroids whose bound doesn't exceed the best
distance found so far.  How many that spares depends on the data: vectors in separate clusters
need few comparisons, vectors spread evenly in all directions need most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.integer_vectors import SUMS, floor_means, integer_vectors, matrix, slot_sums
from salesmart.runtime import stored
from salesmart.sources.tables import read_table

VECTOR_LENGTH = 64
CLUSTERS = 40
ROUNDS = 5
PIVOTS = 16
# Far above the rounding errors of the few double-precision steps behind a bound.
SLACK = 1e-12


def distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of each vector to each of the others."""
    squares = [((vectors - other) ** 2).sum(axis=1) for other in others]
    return np.sqrt(np.array(squares, float).reshape(len(others), len(vectors)).T)


def choose_pivots(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` distinct vectors, each the farthest from those chosen before it."""
    chosen = list(range(min(1, len(vectors))))
    far = distances(vectors, vectors)
    while 0 < len(chosen) < most and far[chosen].min(axis=0).max() > 0:
        chosen.append(int(far[chosen].min(axis=0).argmax()))
    return vectors[chosen]


class PivotBounds:
    """Lower bounds of distances to the centroids, from distances to pivots."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        self.to_pivots = distances(centroids, pivots)
        self.apart = distances(pivots, pivots)

    def lower(self, near: np.ndarray) -> np.ndarray:
        """For each vector (given by its pivot distances) and centroid, a bound never above their distance."""
        bounds = np.zeros((len(near), len(self.centroids)))
        for p in range(near.shape[1] - 1):
            one = near[:, [p]] * self.to_pivots[:, p + 1]
            two = near[:, [p + 1]] * self.to_pivots[:, p]
            np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / self.apart[p, p + 1], out=bounds)
        return bounds * (1 - SLACK)

    def nearest(self, vectors: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each vector's nearest centroid (ties: the smaller number), its squared distance, and the exact comparisons made."""
        bounds = self.lower(near)
        cluster = bounds.argmin(axis=1)
        best = ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)
        first, compared = cluster.copy(), len(vectors)
        squares = bounds * bounds * (1 - SLACK)
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((squares[:, number] <= best) & (first != number))
            exact = ((vectors[rows] - centroid) ** 2).sum(axis=1)
            closer = (exact < best[rows]) | ((exact == best[rows]) & (number < cluster[rows]))
            best[rows[closer]], cluster[rows[closer]] = exact[closer], number
            compared += len(rows)
        return cluster, best, compared


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    length: int = VECTOR_LENGTH,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = 2,
) -> DataFrame:
    """Cluster the vectors of ``length`` components, each component x taken as floor(256 * x).

    Centroids start as the vectors whose keys have the smallest SHA-256 with the seed.  Each round
    assigns all vectors and moves every centroid to its vectors' mean, rounded down; a centroid
    without vectors stays.  Returns the key, ``cluster``, its squared ``distance``, the cluster's
    final ``centroid``, ``cluster_inertia`` (distances summed over the cluster) and ``inertia``
    (over all).

    Vectors that are null, have another length or hold a null or non-finite component have no
    row.  Rows that repeat a key are vectors of their own; a null key is returned as it is and
    starts a centroid only where others are too few.  With fewer vectors than clusters, each vector starts one.
    An empty table gives an empty result.  Other columns are ignored.
    """
    rows = integer_vectors(vectors, length, vector, key=key)
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(ticket.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, length)
    pivots = choose_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = distances(matrix(batch["vector"], len(batch)), pivots)
            yield batch.append_column("near", pa.array(list(near), pa.list_(pa.float64())))

    kind = rows.schema["key"].dataType.simpleString()
    rows = stored(spark, rows.mapInArrow(measure, f"vector array<int>, key {kind}, near array<double>"), "vectors")

    def sums(bounds: PivotBounds) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def assigned():
                for batch in batches:
                    points = matrix(batch["vector"], len(batch))
                    yield bounds.nearest(points, matrix(batch["near"], len(batch)))[0], points

            yield from slot_sums(assigned(), len(bounds.centroids), length)

        return rows.select("vector", "near").mapInArrow(add, SUMS)

    for _ in range(rounds):
        means = floor_means(sums(PivotBounds(pivots, centroids)), length)
        centroids = np.array([means.get(i, c.tolist()) for i, c in enumerate(centroids)], np.int64).reshape(-1, length)
    bounds = PivotBounds(pivots, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, best, _ = bounds.nearest(matrix(batch["vector"], len(batch)), matrix(batch["near"], len(batch)))
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "cluster": pa.array(cluster, pa.int32()), "distance": best})

    assigned = stored(spark, rows.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = [(i, centroids[i].tolist(), inertia[i], sum(inertia.values())) for i in inertia]
    facts = spark.createDataFrame(found, "cluster int, centroid array<int>, cluster_inertia long, inertia long")
    # One row per cluster, so the broadcast is bounded by the number of clusters.
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, with a checksum of its centroid."""
    found = cluster_vectors(spark, read_table(spark, tables_dir, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
