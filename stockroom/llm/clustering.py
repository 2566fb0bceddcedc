"""K-means clusters of embedding vectors in whole numbers, with a table of pivot distances (LAESA).

The distances of every vector to a few fixed pivots are stored once.  In each round the difference
between a vector's and a centroid's distance to a pivot is a lower bound of the distance between
the two, so most centroids are ruled out without looking at the vector.  The others get an exact
distance in integers, so a result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import stored

#: Components are whole multiples of 1 / SCALE.  Beyond the greatest whole number, squared distances
#: of long vectors would exceed 64 bits.
SCALE, GREATEST = 1024, 1 << 26
#: Vectors that are compared at once.
BLOCK = 8_192


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A row per vector with its distance to each pivot."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], 1).astype(float))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, of equally near ones the first, and its squared distance."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for own, others in zip(to_pivots.T, pivot_distances(centroids, pivots).T):
        np.maximum(bounds, np.abs(own[:, None] - others), out=bounds)
    cluster = bounds.argmin(axis=1)
    best = np.einsum("ij,ij->i", *[vectors - centroids[cluster]] * 2)
    first = cluster.copy()
    for c, centroid in enumerate(centroids):
        # The margin covers the rounding of the square roots.
        rows = np.flatnonzero((bounds[:, c] <= np.sqrt(best) * (1 + 1e-9) + 1e-6) & (first != c))
        distance = squared_distances(vectors[rows], centroid)
        nearer = (distance < best[rows]) | (distance == best[rows]) & (c < cluster[rows])
        cluster[rows[nearer]], best[rows[nearer]] = c, distance[nearer]
    return cluster, best


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The rows of a column of packed numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int,
            pivots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            yield (part, _matrix(part.column("vector"), np.int32, dimensions).astype(np.int64),
                   _matrix(part.column("to_pivots"), np.float64, pivots))


def whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``vector`` of the vectors with so many components, none NULL or non-finite."""
    @F.arrow_udf("binary")
    def whole(column: pa.Array) -> pa.Array:
        numbers = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
        if (np.abs(numbers) > GREATEST).any():
            raise OverflowError(f"a component exceeds {GREATEST // SCALE}")
        return _packed(numbers.astype(np.int32).reshape(-1, dimensions))

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where((F.size("embedding") == dimensions) & finite)
            .select("vec_id", whole("embedding").alias("vector")))


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The rounded-down means of the vectors nearest to each centroid; one without vectors stays."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, own, to_pivots in _blocks(batches, dimensions, len(pivots)):
            cluster, _ = nearest(own, to_pivots, centroids, pivots)
            count += np.bincount(cluster, minlength=k)
            for c in range(k):
                total[c] += own[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": count, "total": list(total)})

    # A task sends one row per cluster, and the driver gets one row per cluster.
    parts = vectors.mapInArrow(sums, "cluster long, n long, total array<long>")
    wide = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(dimensions)]
    new = centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *wide).collect():
        if n:
            new[cluster] = [int(t) // n for t in total]
    return new


def centroid_clusters(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                      seed: int = 3) -> DataFrame:
    """Per vector: ``vec_id``, its ``cluster``, the squared ``distance`` to the cluster's centroid,
    the distances summed over the cluster (``cluster_inertia``) and over all vectors (``inertia``),
    and ``centroid``, the centroid's components in units of 1 / 1024.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors of another
    length or with a NULL, NaN or infinite component are left out.  The first centroids are the
    vectors whose ids have the smallest seeded hashes; with fewer vectors than clusters each starts
    its own.  Repeated rows count as often as they occur; a NULL id hashes as an empty text.  A
    component beyond 65,536 raises an error, since its squared distances could exceed a long.
    """
    whole = stored(whole_vectors(embeddings, dimensions), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(clusters).select("vector").collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return (embeddings.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>"))
    pivots = centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64)

    @F.arrow_udf("binary")
    def to_pivots(column: pa.Array) -> pa.Array:
        return _packed(pivot_distances(_matrix(column, np.int32, dimensions).astype(np.int64), pivots))

    vectors = stored(whole.withColumn("to_pivots", to_pivots("vector")), "pivot-distances")
    for _ in range(rounds):
        centroids = _next_centroids(vectors, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, to_pivots in _blocks(batches, dimensions, len(pivots)):
            cluster, distance = nearest(own, to_pivots, centroids, pivots)
            yield pa.RecordBatch.from_arrays([part.column("vec_id").cast(pa.int64()), pa.array(cluster, pa.int32()),
                                              pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, schema), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    about = embeddings.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
