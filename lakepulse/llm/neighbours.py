"""Nearest neighbours with a vantage-point tree per shard of the vectors.

A node of the tree holds a vantage point and splits the other vectors by their distance to it.  By
the triangle inequality a side can be skipped if it lies further from the query than the worst
neighbour found so far.  ``factor`` relaxes that rule: the distance to a side counts ``factor``
times, so a larger factor skips more and may miss some, and a factor of one is exact.

Queries and vectors meet in blocks, one task for each shard and block of queries; only each
query's best few per shard are shuffled again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
BLOCK_ROWS = 20_000
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Node:
    """A leaf with its rows, or a vantage point with the reach of its near and far side."""

    rows: np.ndarray
    vantage: int = -1
    near_most: float = 0.0
    far_least: float = 0.0
    near: Node | None = None
    far: Node | None = None


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Halves the rows by their rank in distance to a vantage point, so equal vectors split too."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    centre = vectors[rows[:64]].mean(axis=0)
    vantage = rows[np.argmax(distances(vectors[rows[:64]], centre))]
    away = distances(vectors[rows], vectors[vantage])
    order = np.argsort(away, kind="stable")
    half = len(rows) // 2
    near, far = rows[order[:half]], rows[order[half:]]
    return Node(rows[:0], int(vantage), float(away[order[half - 1]]), float(away[order[half]]), build_tree(vectors, near), build_tree(vectors, far))


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(axis=1))


class Search:
    """Finds the nearest vectors of one query; ties go to the smaller id."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, count: int, factor: float):
        self.vectors, self.ids, self.count, self.factor = vectors, ids, count, factor
        self.tree = build_tree(vectors, np.arange(len(ids)))

    def __call__(self, query: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        waiting = [(0.0, self.tree)]
        while waiting:
            least, node = waiting.pop()
            # A hair of slack keeps rounding from skipping a tie.
            if len(best) == self.count and least * self.factor > best[-1] * (1 + 1e-9):
                continue
            if node.vantage < 0:
                rows = node.rows[self.ids[node.rows] != own]
                best = np.concatenate([best, distances(self.vectors[rows], query)])
                best_ids = np.concatenate([best_ids, self.ids[rows]])
                order = np.lexsort((best_ids, best))[: self.count]
                best, best_ids = best[order], best_ids[order]
                continue
            away = float(distances(self.vectors[node.vantage][None], query)[0])
            sides = [(max(least, away - node.near_most), node.near), (max(least, node.far_least - away), node.far)]
            waiting += sorted(sides, key=lambda s: -s[0])  # the nearer side is searched first
        return best_ids, best


def usable(vector) -> F.Column:
    """True for vectors of finite, non-null numbers that are not all zero."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 10, factor: float = 1.0,
            shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's nearest vectors by Euclidean distance.

    Both sides hold ``vec_id, embedding``; a query is no neighbour of its own id.  Vectors that
    are null, zero or hold a null or non-finite number take no part.  All must have one length.
    Fewer vectors than ``count`` are all returned; empty tables give no rows.  Repeated rows count
    once.
    """
    side = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))
    queries, vectors = side(queries), side(vectors)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    dealt = lambda df, n: F.pmod(F.xxhash64(F.lit("deal"), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("block", dealt(queries, blocks)).withColumn("shard", every(shards))
    right = vectors.distinct().withColumn("shard", dealt(vectors, shards)).withColumn("block", every(blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = held["vec_id"].to_numpy()
        matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        out: list = [[], [], []]
        if len(ids) and asked.num_rows:
            order = np.argsort(ids, kind="stable")
            find = Search(matrix(held)[order], ids[order], count, factor)
            for query, vector in zip(asked["vec_id"].to_pylist(), matrix(asked)):
                found, away = find(vector, query)
                for column, values in zip(out, (np.full(len(found), query), found, away)):
                    column.append(values)
        flat = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({"query_id": pa.array(flat[0].astype(np.int64)), "vec_id": pa.array(flat[1].astype(np.int64)), "score": pa.array(flat[2].astype(np.float64))})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, FOUND).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
