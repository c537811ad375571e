"""Exact clustering of vectors around centroids, with distances pruned by a pivot table.

The distances of every vector to a few fixed pivots are measured once and stored beside it.
In each round the same distances of a centroid tell how far it is from a vector at least,
by the triangle inequality.  Only centroids that this bound leaves in the race are compared
with the vector, in whole numbers, so rounding never decides an assignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.neighbours import usable
from hashtally.llm.tables import by_bytes, keep

#: Fixed points that all distances are bounded by.
PIVOTS = 8
#: Components beyond this take no part: their squared distances may not fit 64 bits.
LARGEST = 2**27
_ASSIGNED = "id long, cluster int, distance long"


def first_by_hash(vectors: DataFrame, wanted: int, prefix: str = "", id_column: str = "vec_id") -> DataFrame:
    """The ``wanted`` vectors whose prefixed id has the smallest SHA-256, in that order."""
    digest = F.sha2(F.concat(F.lit(prefix), F.col(id_column).cast("string")), 256)
    return vectors.orderBy(digest, "vector").limit(wanted)


def _matrix(packed: pd.Series, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=kind).reshape(len(packed), width)


def _far_apart(points: np.ndarray, wanted: int) -> np.ndarray:
    """Some of the points, each the farthest from those before it."""
    chosen = [0]
    gaps = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(wanted, len(points)):
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in pivots], axis=1).astype(float))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and their squared distance; ties go to the first.

    A centroid is compared exactly with a vector only if the pivots don't show that it is
    farther away than the best one so far.
    """
    from_pivots = _distances(centroids, pivots)
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - from_pivots[:, p]), out=least)
    least = least * (1 - 1e-9) - 1e-6  # room for the rounding of square roots
    cluster = least.argmin(axis=1)
    best = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for c, centroid in enumerate(centroids):
        near = np.flatnonzero(least[:, c] <= np.sqrt(best))
        exact = ((vectors[near] - centroid) ** 2).sum(axis=1)
        better = (exact < best[near]) | ((exact == best[near]) & (c < cluster[near]))
        cluster[near[better]], best[near[better]] = c, exact[better]
    return cluster, best


def cluster(vectors: DataFrame, starts: DataFrame, rounds: int, id_column: str = "vec_id",
            ) -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of every vector after some rounds, and the centroids.

    ``vectors`` holds ids and whole-number arrays ``vector`` of one length; ``starts`` holds
    the first centroids, a few rows.  Each round assigns every vector to its nearest centroid
    by squared Euclidean distance (ties: the first) and moves every centroid that has vectors
    to their mean, rounded down; then all are assigned once more.  Rows that repeat count as
    often as they occur.  Vectors that are NULL, of another length than the starts, or with a
    component beyond ``LARGEST`` take no part; without starts the result is empty.
    """
    spark = by_bytes(vectors.sparkSession)
    first = [row[0] for row in starts.select("vector").collect()]
    if not first:
        return spark.createDataFrame([], _ASSIGNED), []
    width, centroids = len(first[0]), np.array(first, dtype=np.int64)
    pivots = _far_apart(centroids, PIVOTS)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.array(batch["vector"].tolist(), dtype=np.int64).reshape(len(batch), width)
            table = _distances(points, pivots)
            yield pd.DataFrame({"id": batch["id"], "vector": [p.tobytes() for p in points.astype("<i4")],
                                "to_pivots": [t.tobytes() for t in table]})

    rows = vectors.where(fits("vector", width)).select(F.col(id_column).alias("id"), "vector")
    table = keep(rows.mapInPandas(measure, "id long, vector binary, to_pivots binary"), "pivot-table")

    def assign(batch: pd.DataFrame, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _matrix(batch["vector"], "<i4", width).astype(np.int64)
        return points, *nearest_centroids(points, _matrix(batch["to_pivots"], "<f8", len(pivots)), around, pivots)

    for _ in range(rounds):
        around = centroids

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """The sum and number of this task's vectors by cluster."""
            sums, sizes = np.zeros(around.shape, np.int64), np.zeros(len(around), np.int64)
            for batch in batches:
                points, near, _ = assign(batch, around)
                np.add.at(sums, near, points)
                sizes += np.bincount(near, minlength=len(around))
            yield pd.DataFrame({"cluster": np.arange(len(around)), "size": sizes, "sums": sums.tolist()})

        parts = table.mapInPandas(add, "cluster int, size long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("size"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]))
        centroids = around.copy()
        for number, size, sums in totals.collect():  # a row per centroid
            if size:
                centroids[number] = [total // size for total in sums]
    final = centroids

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, near, distance = assign(batch, final)
            yield pd.DataFrame({"id": batch["id"], "cluster": near, "distance": distance})

    return keep(table.mapInPandas(place, _ASSIGNED), "clusters"), final.tolist()


def fits(vector: str, width: int) -> Column:
    """Whether an array has ``width`` components, none NULL or too large."""
    small = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return F.coalesce((F.size(vector) == width) & small, F.lit(False))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Every component scaled and rounded down; NULL unless all are finite and fit."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    small = F.forall(scaled, lambda x: F.abs(x) < LARGEST)
    return F.when(usable(vector) & small, F.transform(scaled, lambda x: F.floor(x)))


def described(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Every vector's cluster and distance with the inertia of its cluster and of all, and
    the SHA-256 of its centroid."""
    each = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    found = dict(each.collect())  # a row per centroid
    if not found:
        nothing = [F.lit(0).cast("long").alias(c) for c in ("cluster_inertia", "inertia")]
        return assigned.select("*", *nothing, F.lit("").alias("centroid_sha256"))
    inertia = F.array(*[F.lit(found.get(c, 0)).cast("long") for c in range(len(centroids))])
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids])
    return assigned.select("*", F.get(inertia, "cluster").alias("cluster_inertia"),
                           F.lit(sum(found.values())).cast("long").alias("inertia"),
                           F.get(digests, "cluster").alias("centroid_sha256"))
