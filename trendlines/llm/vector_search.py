"""Exact search for the highest inner products with two cover trees.

Vectors are dealt into bounded chunks and queries into bounded blocks; every pair
of a chunk and a block is one group of rows. In it both sides are indexed: a
node's centres lie apart and cover its vectors within a radius, level by level.
A pair of nodes is skipped if even its closest vectors could not beat the
worst k-th score that a query of the group has so far. The chunks' results are
then merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.session import write_table

CHUNK_ROWS = 10_000
BLOCK_QUERIES = 2_000
# Vectors that a node without children holds at most, and children of a node.
LEAF_ROWS = 1024
LEAF_QUERIES = 8
CHILDREN = 16


class Node:
    """A ball that covers some rows of a matrix: their centre and the farthest distance from it."""

    __slots__ = ("rows", "centre", "length", "radius", "children")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray, leaf: int) -> None:
        distances = np.linalg.norm(points[rows] - centre, axis=1)
        self.rows, self.centre, self.length = rows, centre, float(np.linalg.norm(centre))
        self.radius = float(distances.max())
        self.children = []
        if len(rows) <= leaf or self.radius == 0:
            return
        # Rows taken evenly become centres if they lie apart from those before; the others go to the
        # nearest one. Farthest rows instead would be outliers, and the tree as deep as it has rows.
        nearest, owner, centres = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), []
        for at in np.linspace(0, len(rows) - 1, min(CHILDREN, 4 * len(rows) // leaf + 1)).astype(np.int64):
            if nearest[at] <= self.radius / 2:
                continue
            centres.append(points[rows[at]])
            new = np.linalg.norm(points[rows] - centres[-1], axis=1)
            closer = new < nearest
            nearest[closer] = new[closer]
            owner[closer] = len(centres) - 1
        if len(centres) == 1:  # half the radius covers all of them: halve the rows instead
            owner = (np.argsort(np.argsort(distances)) * 2 // len(rows)).astype(np.int64)
            centres = [centre, centre]
        self.children = [Node(points, rows[owner == i], c, leaf) for i, c in enumerate(centres) if (owner == i).any()]

    def bound(self, other: Node) -> float:
        """The highest inner product that rows of both nodes could have."""
        return (float(self.centre @ other.centre) + self.radius * other.length
                + other.radius * self.length + self.radius * other.radius)


class Search:
    """The k best rows of one chunk for each query of one block."""

    def __init__(self, queries: np.ndarray, query_rows: np.ndarray, points: np.ndarray,
                 point_rows: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.query_rows, self.points, self.point_rows, self.ids, self.k = queries, query_rows, points, point_rows, ids, k
        self.score = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), -1, np.int64)
        # Doubles hold these products exactly, or else whole numbers of any size are used.
        size = points.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0))
        self.exact = size < 2 ** 53
        if not self.exact:
            self._compare(np.arange(len(queries)), np.arange(len(points)))
            return
        self.lengths = np.linalg.norm(queries, axis=1)
        root = lambda x, leaf: Node(x, np.arange(len(x)), x.mean(axis=0), leaf)
        self._visit(root(queries, LEAF_QUERIES), root(points, LEAF_ROWS))

    def _visit(self, q: Node, p: Node) -> None:
        # A small margin covers the rounding of the bound; scores are whole numbers.
        if q.bound(p) < self.score[q.rows, -1].min() - 0.5:
            return
        if p.children and (not q.children or p.radius >= q.radius):
            for child in sorted(p.children, key=q.bound, reverse=True):
                self._visit(q, child)
        elif q.children:
            for child in q.children:
                self._visit(child, p)
        else:
            reach = self.queries[q.rows] @ p.centre + p.radius * self.lengths[q.rows]
            self._compare(q.rows[reach >= self.score[q.rows, -1] - 0.5], p.rows)

    def _compare(self, q: np.ndarray, p: np.ndarray) -> None:
        if self.exact:
            scores = self.queries[q] @ self.points[p].T
        else:
            whole = [[int(x) for x in row] for row in self.queries[q]]
            others = [[int(x) for x in row] for row in self.points[p]]
            top = 2 ** 63 - 1024
            scores = np.array([[max(-top, min(top, sum(a * b for a, b in zip(x, y)))) for y in others] for x in whole], float)
        scores[self.query_rows[q][:, None] == self.point_rows[p]] = -np.inf  # a query is no answer to itself
        # Only scores that reach a query's worst one so far can change its answers.
        at, column = np.nonzero((scores >= self.score[q, -1:]) & (scores > -np.inf))
        if not len(at):
            return
        changed, at = np.unique(at, return_inverse=True)
        held = q[changed]
        query = np.concatenate([np.repeat(np.arange(len(held)), self.k), at])
        score = np.concatenate([self.score[held].ravel(), scores[changed[at], column]])
        row = np.concatenate([self.row[held].ravel(), p[column]])
        ids = np.where(row < 0, np.iinfo(np.int64).max, self.ids[row])
        order = np.lexsort((ids, -score, query))
        # A query's entries stand together now, the k held before among them, so each has k at least.
        best = order[np.searchsorted(query[order], np.arange(len(held)))[:, None] + np.arange(self.k)]
        self.score[held], self.row[held] = score[best], row[best]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Vectors in whole numbers, ``floor(scale * x)``: row, id, size, v.

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col(vector_col).isNotNull() & F.coalesce(F.forall(vector_col, finite), F.lit(False)))
    # Floor of a double as a double: a long could overflow.
    floor = lambda x: F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)
    return usable.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("size"),
                         F.transform(vector_col, lambda x: floor(x.cast("double") * scale)).alias("v"))


def top_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, id_col, score.

    ``is_query`` is an SQL condition on id_col that picks the queries. Products are of
    vectors in whole numbers; ties go to the smaller id. Vectors are compared with those of
    their own length only. Repeated rows are rows of their own, and rows without an
    id can be answers but, as ids are asked for, no queries.
    """
    points = write_table(whole_vectors(vectors, id_col, vector_col, scale), "vectors")
    queries = points.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    chunks = points.count() // CHUNK_ROWS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    left = queries.select("*", dealt(blocks).alias("block"), every(chunks).alias("chunk"))
    right = points.select("*", dealt(chunks).alias("chunk"), every(blocks).alias("block"))

    def search(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if q.empty or p.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "id": [], "score": []})
        matrix = lambda x: np.array(x["v"].tolist(), float).reshape(len(x), -1)
        ids = p["id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
        found = Search(matrix(q), q["row"].to_numpy(), matrix(p), p["row"].to_numpy(), ids, k)
        at, rank = np.nonzero(found.score > -np.inf)
        row = found.row[at, rank]
        return pd.DataFrame({"query_row": q["row"].to_numpy()[at], "query_id": q["id"].to_numpy()[at],
                             "id": p["id"].astype("Int64").to_numpy()[row], "score": found.score[at, rank].astype(np.int64)})

    keys = ["size", "chunk", "block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "query_row long, query_id long, id long, score long"))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
