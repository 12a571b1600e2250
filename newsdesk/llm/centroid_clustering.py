"""K-means with exact integer arithmetic and bounds that spare most distance computations.

After a vector has met all centroids, its distances to the nearest and to the
second nearest are kept with the round of that scan. All earlier centroids are
kept too. In a later round each centroid has moved by the norm of its total
displacement since the scan, which is often far less than the sum of its steps.
While the nearest centroid, moved away by its displacement, is still closer than
any other could have come, the vector stays without a computation; otherwise it
meets all centroids again.

Vectors never move between tasks. A round passes over them once and sends sums
of the vectors that changed their cluster, a few numbers for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.groups import staged
from newsdesk.llm.vectors import integer_vectors, matrix

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
DIMENSIONS = 64
START_SALT = "3:"
STORE_EVERY = 20
SLACK = 1e-9
_STATE = "vec_id long, v binary, cluster int, before int, scanned int, near double, far double"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact for integer vectors within ``largest_component``."""
    return (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(1)


def failed_bounds(history: np.ndarray, cluster: np.ndarray, scanned: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Whether another centroid may be as near as the vector's own.

    ``history`` holds the centroids of every round up to now, ``scanned`` the
    round of the vector's last scan (-1: never), ``near`` and ``far`` its
    distances to its own and to the next centroid in that round.
    """
    moved = np.sqrt(((history[-1] - history) ** 2).sum(2))
    ranked = np.sort(moved, 1)
    others = np.where(moved == ranked[:, -1:], ranked[:, -2:-1] if moved.shape[1] > 1 else 0.0, ranked[:, -1:])
    return (scanned < 0) | ((near + moved[scanned, cluster]) * (1 + SLACK) + SLACK >= (far - others[scanned, cluster]) * (1 - SLACK))


def _assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Every vector with its cluster under the last centroids of ``history``, and the one before."""
    last, dimensions = len(history) - 1, history.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, scanned, near, far = (batch.column(name).to_numpy().copy() for name in ("cluster", "scanned", "near", "far"))
            cluster = before.copy()
            again = np.flatnonzero(failed_bounds(history, cluster, scanned, near, far))
            if len(again):
                squares = squared_distances(matrix(batch.column("v").take(pa.array(again)), dimensions), history[-1])
                cluster[again], scanned[again] = squares.argmin(1), last
                two = np.sqrt(np.partition(squares, 1, 1)[:, :2]) if len(history[-1]) > 1 else np.column_stack([np.sqrt(squares), np.full(len(again), np.inf)])
                near[again], far[again] = two.T
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), *map(pa.array, (cluster, before, scanned, near, far))],
                                             ["vec_id", "v", "cluster", "before", "scanned", "near", "far"])

    return state.mapInArrow(assign, _STATE)


def _changes(state: DataFrame, clusters: int, dimensions: int) -> np.ndarray:
    """What the vectors that changed their cluster add to each cluster's component sums and, last, to its size."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            vectors = np.column_stack([matrix(batch.column("v"), dimensions).astype(np.int64), np.ones(batch.num_rows, np.int64)])
            for name, sign in (("cluster", 1), ("before", -1)):
                own = batch.column(name).to_numpy()
                for k in np.unique(own[own >= 0]).tolist():
                    sums[k] += sign * vectors[own == k].sum(0)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "change"])

    changes = np.zeros(clusters * (dimensions + 1), object)
    parts = state.where("cluster != before").select("v", "cluster", "before").mapInArrow(add_up, "place long, change long")
    for place, change in parts.groupBy("place").agg(F.sum(F.col("change").cast("decimal(20,0)"))).collect():
        changes[place] = int(change)
    return changes.reshape(clusters, dimensions + 1)


def _distances(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) with the exact squared distance."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            squares = ((matrix(batch.column("v"), centroids.shape[1]) - centroids[cluster.to_numpy()]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), cluster, pc.cast(pa.array(squares), pa.int64())], ["vec_id", "cluster", "distance"])

    return state.select("vec_id", "v", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long")


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, dimensions: int = DIMENSIONS,
                    store_every: int = STORE_EVERY) -> DataFrame:
    """Cluster the vectors of ``rows`` (vec_id, embedding) around ``clusters`` centroids.

    Components count as ``floor(scale * x)``. Vectors that are null, of another
    length than ``dimensions`` or hold a null or non-finite component, and rows
    without vec_id, are left out; repeated rows count each time. The first
    centroids are the vectors with the smallest SHA-256 of their id. Every round
    assigns each vector to the nearest centroid, on a tie to the smaller number,
    and moves each centroid to the floor of its vectors' mean; one without
    vectors stays. With fewer vectors than ``clusters``, each starts a cluster;
    without any the result is empty.

    A round's assignment is kept by the executors and can be made again from
    the input; every ``store_every`` rounds it is stored, which bounds what a
    lost executor costs.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (sums
    of distances over the cluster and over all), centroid_sha256.
    """
    vectors = integer_vectors(rows, scale, dimensions)
    start = vectors.orderBy(F.sha2(F.concat(F.lit(START_SALT), F.col("vec_id").cast("string")), 256), "v").limit(clusters)
    found = start.select("v").toArrow().column("v").combine_chunks()
    if not len(found):
        return _with_sums(staged(vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance")), np.zeros((0, dimensions)))
    history, sums = matrix(found, dimensions)[None], 0
    state = vectors.selectExpr("vec_id", "v", "-1 AS cluster", "-1 AS before", "-1 AS scanned", "0D AS near", "0D AS far")
    for number in range(1, rounds + 1):
        kept, assigned = state, _assign(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        sums = sums + _changes(assigned, len(found), dimensions)
        kept.unpersist()
        state = assigned
        if number % store_every == 0:
            state = staged(assigned)
            assigned.unpersist()
        means = [[int(value) // int(total[-1]) for value in total[:-1]] if total[-1] else old for total, old in zip(sums, history[-1].tolist())]
        history = np.concatenate([history, np.array(means, np.float64)[None]])
    measured = staged(_distances(_assign(state, history), history[-1]))
    state.unpersist()
    return _with_sums(measured, history[-1])


def _with_sums(measured: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's and the total sum of distances and the centroid's hash; there are few clusters."""
    per_cluster = dict(measured.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(str(int(x)) for x in centroid).encode()).hexdigest() for centroid in centroids]
    known = measured.sparkSession.createDataFrame(
        [(cluster, own, sum(per_cluster.values()), hashes[cluster]) for cluster, own in per_cluster.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
