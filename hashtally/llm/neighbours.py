"""Exact nearest vectors of a query set by inner product, as a Voronoi join.

Pivots divide the queries into groups and the points into cells.  With one more coordinate
that gives all points the same length, the largest inner products are the smallest distances,
so the triangle inequality holds.  Summaries bound what is needed: how far a group's queries
lie from its pivot, how near the pivot's own k + 1 nearest points of different ids are, and
how near and far the points of each cell lie from theirs.  Points are copied only to groups
whose bound they meet, and queries only to cells that can hold one of their nearest.  Small
cells share a block and large ones are split, as are large groups; each pair of blocks is
solved in a task of its own, and the results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtally.llm.tables import by_bytes, keep
from hashtally.operators.ranking import top_k_per_group

#: A pivot's queries on average, as a multiple of the root of their number.  Groups and what is
#: broadcast both grow with that root.
GROUP_ROOTS = 8
#: Points and queries in one block of a group, about.
BLOCK_POINTS, BLOCK_QUERIES = 16_384, 8_192
#: Queries scored against a block at once.
SCORED_QUERIES = 64


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype="<f8").reshape(len(packed), width)


def _packed(rows: DataFrame, width: int, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors as bytes, filled up with zeros to a common width."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.pad(np.asarray(v, dtype="<f8"), (0, width - len(v))).tobytes() for v in vectors])

    return rows.select(F.col(id_column).alias("id"), pack(vector_column).alias("vector"))


def _dealt(sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """First block and number of blocks of every cell, and the number of all blocks.

    Cells that follow each other in ``order`` share a block while they fit.
    """
    first, parts = np.zeros(len(sizes), dtype=np.int64), np.maximum(1, -(-sizes // BLOCK_POINTS))
    used = room = 0
    for cell in order:
        if sizes[cell] > room or not used:
            first[cell], used = used, used + int(parts[cell])
            room = BLOCK_POINTS - int(sizes[cell])  # negative for cells of several blocks
        else:
            first[cell], room = used - 1, room - int(sizes[cell])
    return first, parts, used


def nearest(queries: DataFrame, points: DataFrame, k: int, id_column: str = "vec_id",
            vector_column: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` points of largest inner product.

    Points with the query's id don't count, and ties go to the smaller id.  Vectors that are
    NULL or hold NULL or non-finite numbers take no part, nor do rows without an id; shorter
    vectors count as filled up with zeros.  Rows that repeat an id are points and queries of
    their own, so a repeated query has its ranks once for each of its rows.
    Scores are exact for whole numbers while they stay below 2^53.
    """
    by_bytes(points.sparkSession)
    real = F.col(id_column).isNotNull() & usable(F.col(vector_column))
    points, queries = points.where(real), queries.where(real)
    square = F.aggregate(vector_column, F.lit(0.0), lambda total, x: total + x * x)
    facts = points.agg(F.count(F.lit(1)), F.max(F.size(vector_column)), F.max(square)).first()
    query_facts = queries.agg(F.count(F.lit(1)), F.max(F.size(vector_column))).first()
    width, longest = max(facts[1] or 0, query_facts[1] or 0), float(facts[2] or 0.0)
    if not facts[0] or not query_facts[0]:
        empty = points.select(F.col(id_column).alias("query_id"), F.lit(1).alias("rank"), F.col(id_column).alias("vec_id"),
                              F.lit(0.0).alias("score"))
        return empty.limit(0)
    queries = keep(_packed(queries, width, id_column, vector_column).withColumn("row", F.monotonically_increasing_id()),
                   "queries")
    wanted = max(1, round(query_facts[0] ** 0.5 / GROUP_ROOTS))
    pivots = _matrix(queries.orderBy(F.xxhash64("id"), "id").limit(wanted).toPandas()["vector"], width)

    def from_pivots(vectors: np.ndarray, level: bool) -> np.ndarray:
        """Distances to all pivots; ``level`` adds the coordinate that makes lengths equal."""
        lengths = np.full(len(vectors), longest) if level else (vectors**2).sum(axis=1)
        return np.sqrt(np.maximum(lengths[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, 0))

    def to_nearest(level: bool):
        def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                distance = from_pivots(_matrix(batch["vector"], width), level)
                yield batch.assign(group=distance.argmin(axis=1).astype(np.int32), distance=distance.min(axis=1))

        return group

    points = keep(_packed(points, width, id_column, vector_column).mapInPandas(
        to_nearest(True), "id long, vector binary, group int, distance double"), "points")

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The k + 1 nearest points of different ids to each pivot; one of them may be a query's own."""
        best = pd.DataFrame({"group": np.array([], np.int32), "id": np.array([], np.int64), "distance": np.array([], float)})
        for batch in batches:
            batch = batch.sort_values("id")
            ids, firsts = np.unique(batch["id"].to_numpy(), return_index=True)
            distance = np.minimum.reduceat(from_pivots(_matrix(batch["vector"], width), level=True), firsts, axis=0)
            near = np.argsort(distance, axis=0)[: k + 1]
            found = pd.DataFrame({"group": np.tile(np.arange(len(pivots), dtype=np.int32), len(near)),
                                  "id": ids[near].ravel(), "distance": np.take_along_axis(distance, near, axis=0).ravel()})
            best = pd.concat([best, found]).sort_values("distance").drop_duplicates(["group", "id"]).groupby("group").head(k + 1)
        yield best

    grouped = keep(queries.mapInPandas(to_nearest(False), "id long, vector binary, row long, group int, distance double"),
                   "query-groups")
    groups = grouped.groupBy("group").agg(F.max("distance"), F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES)).collect()
    reach, parts = {g: far for g, far, _ in groups}, {g: int(n) for g, _, n in groups}
    near = points.select("id", "vector").mapInPandas(closest, "group int, id long, distance double").groupBy("group", "id").agg(
        F.min("distance").alias("distance"))
    near = top_k_per_group(near, k + 1, ["group"], [F.col("distance").asc()])
    # With fewer ids than that, every point is needed.
    kth = dict(near.groupBy("group").agg(F.when(F.count(F.lit(1)) > k, F.max("distance")).otherwise(float("inf"))).collect())
    slack = 1e-6 * (1 + np.sqrt(longest))
    # A query's k nearest lie within its distance from its pivot + kth, hence this near to the pivot.
    bounds = np.array([2 * reach[g] + kth[g] if g in reach else -np.inf for g in range(len(pivots))]) + slack
    sizes, inner, outer = np.zeros(len(pivots), dtype=np.int64), np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for cell, size, least, most in points.groupBy("group").agg(
            F.count(F.lit(1)), F.min("distance"), F.max("distance")).collect():
        sizes[cell], inner[cell], outer[cell] = size, least, most
    first, splits, _ = _dealt(sizes, from_pivots(pivots[:1], level=False)[0].argsort(kind="stable"))
    sharing: dict[tuple[int, int], list[int]] = {}  # cells by their blocks
    for cell in np.flatnonzero(sizes):
        sharing.setdefault((int(first[cell]), int(splits[cell])), []).append(int(cell))

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Points for every group that may need them."""
        for batch in batches:
            near = from_pivots(_matrix(batch["vector"], width), level=True) <= bounds
            cell, lot = batch["group"].to_numpy(), pd.util.hash_array(batch["id"].to_numpy())
            batch = batch[["id", "vector"]].assign(block=first[cell] + (lot % splits[cell].astype(np.uint64)).astype(np.int64))
            for to in np.flatnonzero(near.any(axis=0)):
                for part in range(parts[to]):
                    yield batch[near[:, to]].assign(group=np.int32(to), part=np.int32(part))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries for every block with a cell that may hold one of their nearest points."""
        for batch in batches:
            own = batch["group"].to_numpy()
            within = (batch["distance"].to_numpy() + np.array([kth[g] for g in own]) + slack)[:, None]
            away = from_pivots(_matrix(batch["vector"], width), level=False)
            needed = (away - within <= outer) & (away + within >= inner)
            lot = pd.util.hash_array(batch["row"].to_numpy())
            batch = batch[["row", "id", "vector", "group"]].assign(
                part=(lot % np.array([parts[g] for g in own], dtype=np.uint64)).astype(np.int32))
            for (start, count), cells in sharing.items():
                some = batch[needed[:, cells].any(axis=1)]
                for block in range(start, start + count if len(some) else start):
                    yield some.assign(block=block)

    copied = points.mapInPandas(copy, "id long, vector binary, block long, group int, part int")
    asked = grouped.mapInPandas(ask, "row long, id long, vector binary, group int, part int, block long")

    def solve(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("id", kind="stable")
        ids, vectors, found = own["id"].to_numpy(), _matrix(own["vector"], width), []
        for start in range(0, len(asked) if len(own) else 0, SCORED_QUERIES):
            some = asked.iloc[start : start + SCORED_QUERIES]
            names = some["id"].to_numpy()
            scores = _matrix(some["vector"], width) @ vectors.T
            scores[names[:, None] == ids] = -np.inf
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            best = pd.DataFrame({"row": some["row"].to_numpy()[row], "query_id": names[row], "vec_id": ids[column],
                                 "score": scores[row, column]})
            found.append(best.sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
                         .groupby("row").head(k))
        return pd.concat(found) if found else pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})

    solved = asked.groupBy("group", "part", "block").cogroup(copied.groupBy("group", "part", "block")).applyInPandas(
        solve, "row long, query_id long, vec_id long, score double")
    best = top_k_per_group(solved, k, ["row"], [F.col("score").desc(), F.col("vec_id").asc()])
    return best.select("query_id", "rank", "vec_id", "score")
