"""Approximate nearest neighbours by collision counting.

Vectors are spread over blocks. In each block, every random projection keeps
one array of its vectors in sorted order. A query's window in each array is
centred on the query's own projection; virtual rehashing widens all windows
step by step instead of building new tables for coarser buckets. A vector that
lies in the windows of enough projections is a candidate and its inner product
is computed exactly. A query is finished in a block when its k-th best
candidate is closer than the radius for which the windows were drawn: any
vector within that radius passes the collision threshold with high
probability, whatever the data look like.

Largest inner products become smallest distances by adding one component that
gives all vectors of a block the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Random projections per block.
PROJECTIONS = 32
#: Half a window's width, in radii: a vector at the radius collides with probability 0.87.
HALF_WINDOW = 1.5
#: Share of projections in which a candidate must collide.
THRESHOLD = 0.72
#: First radius, for vectors of length one, and its growth from one step to the next.
FIRST_RADIUS, GROWTH = 0.4, 1.3
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 30_000, 5_000


class BlockIndex:
    """Sorted projections of one block's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors ** 2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        level = np.sqrt(np.maximum(squares.max() - squares, 0.0))
        lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        projected = (np.column_stack([self.vectors, level]) @ lines) / self.length
        self.lines = lines[:-1]
        self.order = np.argsort(projected.T, axis=1)
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors found, best first."""
        norm = math.sqrt((query ** 2).sum())
        centre = (query / norm) @ self.lines
        middle = [int(np.searchsorted(line, c)) for line, c in zip(self.sorted, centre)]
        low, high = list(middle), list(middle)
        collisions = np.zeros(len(self.ids), dtype=np.int64)
        checked = np.zeros(len(self.ids), dtype=bool)
        checked[np.searchsorted(self.ids, query_id, "left"):np.searchsorted(self.ids, query_id, "right")] = True
        available, needed = int((~checked).sum()), math.ceil(THRESHOLD * PROJECTIONS)
        k, radius = min(k, available), FIRST_RADIUS
        found, scores = np.empty(0, dtype=np.int64), np.empty(0)
        while k:
            reach, fresh = HALF_WINDOW * radius, []
            for i, (line, c) in enumerate(zip(self.sorted, centre)):
                left, right = line.searchsorted((c - reach, c + reach))
                left, right = min(left, low[i]), max(right, high[i])
                fresh += (self.order[i, left:low[i]], self.order[i, high[i]:right])
                low[i], high[i] = left, right
            collisions += np.bincount(np.concatenate(fresh), minlength=len(collisions))
            rows = np.flatnonzero((collisions >= needed) & ~checked)
            checked[rows] = True
            found = np.concatenate([found, rows])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            if len(found) < k:
                radius *= GROWTH
                continue
            kth = np.partition(scores, -k)[-k]
            distance = math.sqrt(max(0.0, 2 - 2 * kth / (norm * self.length)))
            if distance <= radius or len(found) == available:
                break
            radius = min(distance, radius * GROWTH)
        if not k:
            return found, scores
        # Row sums do not depend on a row's place in the block, so equal vectors tie exactly.
        found = found[scores >= kth - 1e-9 * norm * self.length]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector can take part: no NULL, no NaN or infinity, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For every row marked by ``is_query``, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (computed in
    double precision on the original vectors), nearest first, ties to the
    smaller id. Queries with fewer candidates return them all. Vectors that are
    not ``usable`` and rows without an id take no part; vectors meet only
    those of their own dimension. Rows that repeat an id are found each.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull()).where(usable(F.col("vector")))
    total, queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, math.ceil(total / BLOCK_VECTORS)), max(1, math.ceil(queries / BLOCK_QUERIES))
    place = F.xxhash64("id", F.lit("block"))
    dimension = F.size("vector").alias("dimension")

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each block of vectors meets each block of queries in one group.
    stored = rows.select("id", "vector", dimension, F.lit(False).alias("asks"),
                         F.pmod(place, F.lit(blocks)).cast("int").alias("block"), spread(query_blocks).alias("query_block"))
    asking = rows.where("asks").select("id", "vector", dimension, "asks", spread(blocks).alias("block"),
                                       F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table.column("asks").to_numpy().astype(bool)
        query_ids, vec_ids, scores = [], [], []
        if not asks.all():
            index = BlockIndex(ids[~asks], values[~asks])
            for query_id, query in zip(ids[asks], values[asks]):
                found, score = index.search(query_id, query, k)
                query_ids.append(np.full(len(found), query_id))
                vec_ids.append(found)
                scores.append(score)
        empty = np.empty(0, dtype=np.int64)
        return pa.table({"query_id": np.concatenate([empty, *query_ids]), "vec_id": np.concatenate([empty, *vec_ids]),
                         "score": np.concatenate([np.empty(0), *scores])})

    found = stored.unionByName(asking).groupBy("dimension", "block", "query_block").applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
