"""Exact top-k inner products by searching two cover trees together.

Vectors are split into blocks, and each block of candidates is searched with
each block of queries.  A cover tree over either side groups vectors into
balls.  For two balls, their centres' inner product, norms and radii bound
every score between them; a pair is skipped if that bound stays below the
worst k-th score among the ball's queries.  Leaves are multiplied out.  Each
block gives at most k rows a query, and Spark merges them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHRINK = 1.3
LEAF = 64


class Ball:
    """A node of a cover tree: its points, centre, covering radius and either
    children or, in a leaf, none."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.rows, self.centre = rows, centre
        away = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
        self.radius, self.norm = float(away.max()), float(np.sqrt((centre**2).sum()))
        self.children = self._cover(vectors, away) if len(rows) > LEAF and self.radius > 0 else []

    def _cover(self, vectors: np.ndarray, away: np.ndarray) -> list[Ball]:
        """Cover the points by balls of a smaller radius whose centres lie
        further apart than it; points left alone share a ball."""
        reach, left, parts, alone = self.radius / SHRINK, self.rows[np.argsort(away, kind="stable")], [], []
        while len(left):
            near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= reach**2
            (parts if near.sum() > LEAF // 4 else alone).append(left[near])
            left = left[~near]
        balls = [Ball(vectors, p, vectors[p[0]]) for p in parts]
        few = np.concatenate(alone) if alone else self.rows[:0]
        shared = [few[k : k + LEAF] for k in range(0, len(few), LEAF)]
        return balls + [Ball(vectors, p, vectors[p].mean(axis=0)) for p in shared]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and scores of its best ``k`` vectors with another
    id, best first, ties to smaller ids; unused places have the lowest score."""
    none = np.iinfo(np.int64).min
    best, names = np.full((len(queries), k), none, np.int64), np.full((len(queries), k), np.iinfo(np.int64).max)
    q, v = queries.astype(np.float64), vectors.astype(np.float64)
    limit = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * q.shape[1]
    if limit >= 2**63:
        raise OverflowError("scores of these vectors exceed 64-bit integers")
    a, b = (q, v) if limit < 2**53 else (queries, vectors)  # floats are exact up to there, and faster
    todo = [(Ball(q, np.arange(len(q)), q.mean(axis=0)), Ball(v, np.arange(len(v)), v.mean(axis=0)))]
    while todo:
        x, y = todo.pop()
        bound = x.centre @ y.centre + x.radius * y.norm + y.radius * x.norm + x.radius * y.radius
        if bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 < best[x.rows, -1].min():
            continue
        if x.children and (not y.children or x.radius > y.radius):
            todo += [(child, y) for child in x.children]
        elif y.children:
            todo += sorted(((x, child) for child in y.children), key=lambda pair: x.centre @ pair[1].centre)
        else:
            scores = (a[x.rows] @ b[y.rows].T).astype(np.int64)
            own = query_ids[x.rows, None] == ids[None, y.rows]
            found = np.where(own, none, scores)
            named = np.where(own, np.iinfo(np.int64).max, ids[None, y.rows])
            found, named = np.hstack([best[x.rows], found]), np.hstack([names[x.rows], named])
            order = np.lexsort((named, -np.maximum(found, none + 1)), axis=1)[:, :k]
            best[x.rows], names[x.rows] = np.take_along_axis(found, order, 1), np.take_along_axis(named, order, 1)
    return names, best


def top_k_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, query_block: int = 4096, vector_block: int = 4096
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's
    ``k`` highest inner products, all if there are fewer; ties go to smaller
    ids.

    Both sides have ``vec_id`` (long) and ``vector`` (array<long>).  Rows
    without an id or vector, or with a null in it, take no part; vectors of
    different lengths are not compared.  A vector with the query's own id is
    no candidate.  Repeated candidates each count; repeated queries are
    answered once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull))

    def deal(rows: DataFrame, blocks: int, *key: str) -> DataFrame:
        # By values alone: a task that runs again must deal its rows out as before.
        # An int like the other side's numbers: equal longs hash to other partitions.
        block = F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int")
        return rows.select("vec_id", "vector", F.size("vector").alias("width"), block.alias("block"))

    asked, held = usable(queries).distinct(), usable(vectors)
    query_blocks, vector_blocks = (max(1, -(-n // size)) for n, size in ((asked.count(), query_block), (held.count(), vector_block)))
    # Equal candidates are numbered, to spread over the blocks; no query needs more than k of them.
    held = held.groupBy("vec_id", "vector").agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("copies"))
    held = held.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    asked, held = deal(asked, query_blocks, "vec_id", "vector"), deal(held, vector_blocks, "vec_id", "vector", "copy")
    # Each block of queries meets each block of vectors once.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumnRenamed("block", "q").withColumn("v", every(vector_blocks))
    held = held.withColumnRenamed("block", "v").withColumn("q", every(query_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "query", "vec_id", "score"]
        if not len(left) or not len(right):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        ids = left["vec_id"].to_numpy()
        names, scores = search_block(np.stack(left["vector"]), ids, np.stack(right["vector"]), right["vec_id"].to_numpy(), k)
        row, place = np.nonzero(scores > np.iinfo(np.int64).min)
        found = (ids[row], left["query"].to_numpy()[row], names[row, place], scores[row, place])
        return pd.DataFrame(dict(zip(columns, found)))

    keys = ("q", "v", "width")
    found = (
        asked.withColumn("query", F.xxhash64("vector"))
        .groupBy(*keys)
        .cogroup(held.groupBy(*keys))
        .applyInPandas(search, "query_id long, query long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
