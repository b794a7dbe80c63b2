"""Approximate nearest neighbours with few random projections, a kd-tree and a chi-square stopping test.

Vectors are projected to a few dimensions with normally distributed weights. The squared distance of two projected
vectors, divided by that of the vectors themselves, then follows a chi-square distribution. A search visits
the leaves of a kd-tree over projected vectors in order of their distance to the query, and measures the
vectors there. It stops once a vector nearer than the k-th best so far would, with the wanted
probability, have been projected into a leaf already seen.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8  # even, so that the chi-square distribution has a closed form
LEAF = 64
RESULT_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_cdf(x: np.ndarray | float, freedom: int = PROJECTED) -> np.ndarray:
    """Cumulative chi-square distribution for an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x, np.float64) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null in or instead of it, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class ProjectedTree:
    """The leaves of a kd-tree over projected vectors, each with its bounding box."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        self.weights = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTED))
        points = vectors @ self.weights
        self.leaves, rest = [], [np.arange(len(vectors))]
        while rest:
            rows = rest.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            inside = points[rows]
            values = inside[:, np.argmax(np.ptp(inside, axis=0))]
            order, half = np.argpartition(values, len(rows) // 2), len(rows) // 2
            rest += [rows[order[:half]], rows[order[half:]]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def nearest(self, query: np.ndarray, ids: np.ndarray, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and squared distances of the k vectors nearest to query; ties go to smaller ids."""
        at = query @ self.weights
        gaps = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(axis=1)
        order, done, step = np.argsort(gaps, kind="stable"), 0, 4
        rows, squared = np.zeros(0, np.int64), np.zeros(0)
        while done < len(order):
            new = np.concatenate([self.leaves[leaf] for leaf in order[done:done + step]])
            rows = np.concatenate([rows, new])
            squared = np.concatenate([squared, ((self.vectors[new] - query) ** 2).sum(axis=1)])
            best = np.lexsort((ids[rows], squared))[:k]
            rows, squared = rows[best], squared[best]
            done += step
            if done < len(order) and len(rows) == k:
                gap = gaps[order[done]]
                if gap > 0 and (squared[-1] == 0 or chi_square_cdf(gap / squared[-1]) >= confidence):
                    break
        return rows, squared


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table["vec_id"].to_numpy()
    values = table["embedding"].combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    return ids, values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)


def _search_block(queries: pa.Table, vectors: pa.Table, k: int, confidence: float) -> pa.Table:
    """The k nearest vectors of a block for each query, the query's own rows aside; repeated rows count once.

    A block holds all rows of its ids, so rows repeat within one block only.
    """
    found: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and vectors.num_rows:
        ids, matrix = _matrix(vectors)
        _, same = np.unique(matrix, axis=0, return_inverse=True)
        same = same.ravel()
        order = np.lexsort((ids, same))
        order = order[np.append(True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0))]
        # Of equal vectors, only the k + 1 with the smallest ids can be among the results.
        firsts = np.flatnonzero(np.append(True, np.diff(same[order]) != 0))
        place = np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order))))
        kept = order[place <= k]
        ids, tree = ids[kept], ProjectedTree(matrix[kept])
        query_ids, wanted = _matrix(queries)
        distinct, which = np.unique(wanted, axis=0, return_inverse=True)
        rows_of, own = Counter(ids.tolist()), np.ones(len(distinct), np.int64)
        np.maximum.at(own, which.ravel(), [rows_of[query_id] for query_id in query_ids.tolist()])
        answers = [tree.nearest(query, ids, k + extra, confidence) for query, extra in zip(distinct, own.tolist(), strict=True)]
        for query_id, row in zip(query_ids, which.ravel(), strict=True):
            rows, squared = answers[row]
            others = np.flatnonzero(ids[rows] != query_id)[:k]
            found.append((np.full(len(others), query_id), ids[rows[others]], np.sqrt(squared[others])))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = 0.95, block_rows: int = 20_000
) -> DataFrame:
    """Return query_id, rank, vec_id and score (Euclidean distance) of the k nearest vectors of each query.

    Both tables hold vec_id and embedding. Vectors are dealt to blocks of about block_rows, queries too; every
    block of queries meets every block of vectors in a task with a tree of its own, and the best of all blocks
    are kept. A vector isn't compared with queries of the same vec_id or of another length. Unusable
    vectors and null ids take no part and repeated rows count once; equal distances are in order of vec_id; other columns are ignored.
    """

    def valid(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("width"))

    vectors, queries = valid(vectors), valid(queries)
    vector_blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ("width", "v", "q")
    found = (
        dealt(queries, "q", query_blocks, "v", vector_blocks).groupBy(*keys)
        .cogroup(dealt(vectors, "v", vector_blocks, "q", query_blocks).groupBy(*keys))
        .applyInArrow(lambda left, right: _search_block(left, right, k, confidence), RESULT_SCHEMA)
    ).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
