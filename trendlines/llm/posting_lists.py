"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is halved again and again, which gives clusters of equal size.
Every vector goes to the list of its nearest cluster centre, and to further lists if
it lies near a boundary between them. The centres are kept in memory as a graph of near ones, along
which a search walks towards a vector. A query reads the lists whose centres are not much
farther than its nearest one; how much farther is measured on the sample, so
that the lists hold nearly all true neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.llm.vectors import first_of_each, is_finite, matrix, meet
from trendlines.session import write_table

# The index is fitted on at most so many numbers, and every vector is indexed.
SAMPLE_NUMBERS = 4_000_000
# Vectors for each list, but no more lists than the sample has SAMPLED vectors for.
LIST_ROWS = 400
SAMPLED = 16
# Lists that one vector stands in at most, and how much farther their centres may be than the nearest.
COPIES, BOUNDARY = 4, 1.03
# Share of true neighbours in the sample that the lists read must hold, and queries that measure it.
RECALL, TRIALS = 0.97, 500
# Links of a centre to near ones, and centres looked at from the start.
LINKS, ENTRIES = 24, 64
# Queries and vectors of a list that meet in one group.
QUERY_ROWS, PART_ROWS = 2_000, 10_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of a to all rows of b, to within rounding."""
    squared = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of at least ``lists`` clusters of equal size, give or take one row."""
    clusters = [sample]
    while len(clusters) < lists and min(map(len, clusters)) > 1:
        halves = []
        for rows in clusters:
            # Two means give the direction in which the rows differ; the middle row parts them.
            ends = rows[[0, distances(rows[:1], rows)[0].argmax()]]
            for _ in range(4):
                nearer = distances(rows, ends).argmin(axis=1)
                ends = np.array([rows[nearer == i].mean(axis=0) if (nearer == i).any() else ends[i] for i in (0, 1)])
            order = np.argsort(rows @ (ends[1] - ends[0]), kind="stable")
            halves += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        clusters = halves
    return np.array([rows.mean(axis=0) for rows in clusters])


class Graph:
    """Cluster centres, each linked to its nearest ones, and some spread over all to start from."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        nearest = [np.argsort(distances(centres[at:at + 1_000], centres), axis=1, kind="stable")[:, 1:LINKS + 1] for at in range(0, len(centres), 1_000)]
        self.links = np.concatenate(nearest)
        self.entries = np.unique(np.linspace(0, len(centres) - 1, ENTRIES).astype(np.int64))

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found for each point and their distances, nearest first.

        Each step looks at the links of the nearest centre that wasn't looked at
        yet, and ends where ``width`` nearer ones all were.
        """
        width = min(max(width, len(self.entries)), len(self.centres))
        away = distances(points, self.centres[self.entries])
        order = np.argsort(away, axis=1, kind="stable")
        missing = ((0, 0), (0, width - len(self.entries)))
        found = np.pad(self.entries[order], missing, constant_values=-1)
        away = np.pad(np.take_along_axis(away, order, axis=1), missing, constant_values=np.inf)
        seen = found < 0
        while len(going := np.flatnonzero(~seen.all(axis=1))):
            at = np.argmin(seen[going], axis=1)
            seen[going, at] = True
            new = self.links[found[going, at]]
            far = np.linalg.norm(self.centres[new] - points[going, None], axis=2)
            far[(new[:, :, None] == found[going, None]).any(axis=2)] = np.inf
            both = np.hstack([away[going], far])
            keep = np.argsort(both, axis=1, kind="stable")[:, :width]
            pick = lambda old, more: np.take_along_axis(np.hstack([old, more]), keep, axis=1)
            away[going], found[going], seen[going] = np.take_along_axis(both, keep, axis=1), pick(found[going], new), pick(seen[going], ~np.isfinite(far))
        return found, away

    def near(self, points: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a centre at most ``ratio`` times as far as the nearest centre."""
        found, away = self.search(points, width)
        at, rank = np.nonzero((away[:, :width] <= ratio * np.maximum(away[:, :1], 1e-300)) & (found[:, :width] >= 0))
        return at, found[at, rank]


def measured_ratio(graph: Graph, sample: np.ndarray, k: int) -> tuple[int, float]:
    """How many lists to read at most and how far their centres may be, to find RECALL of the sample's true neighbours."""
    trials = np.unique(np.linspace(0, len(sample) - 1, TRIALS).astype(np.int64))
    near = np.concatenate([np.argsort(distances(sample[part], sample), axis=1)[:, 1:k + 1] for part in np.array_split(trials, len(trials) // 50 + 1)])
    if not near.size:
        return len(graph.centres), np.inf
    away = distances(sample[trials], graph.centres)
    ratios = away / np.maximum(away.min(axis=1, keepdims=True), 1e-300)
    at, lists = graph.near(sample[near.ravel()], COPIES, BOUNDARY)
    needed = np.full(near.size, np.inf)
    np.minimum.at(needed, at, ratios[at // near.shape[1], lists])
    ratio = float(np.quantile(needed, RECALL))
    return int((ratios <= ratio).sum(axis=1).max()), ratio * (1 + 1e-9)


def _listed(points: DataFrame, find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The rows of points (key, v and others), once for each list that ``find`` gives them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                at, lists = find(matrix(part.column("v")))
                rows = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lists, pa.int32())], names=[*rows.schema.names, "list"])

    return points.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in points.dtypes) + ", list int")


def _nearest(k: int):
    """A function that finds the k nearest vectors of a part of a list for each query of a group."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, points = matrix(left["v"]), matrix(right["v"])
        held = np.empty((2, 0), np.int64)
        for at in range(0, len(points), 1_000):
            away = distances(queries, points[at:at + 1_000])
            # One more than asked for: rounding may turn two that are nearly as far.
            near = np.argpartition(away, min(k, away.shape[1] - 1), axis=1)[:, :k + 1]
            held = np.hstack([held, [np.repeat(np.arange(len(queries)), near.shape[1]), at + near.ravel()]])
        query, place = held
        exact = np.concatenate([np.sqrt(((queries[q] - points[p]) ** 2).sum(axis=1)) for q, p in
                                zip(np.array_split(query, len(query) // 10_000 + 1), np.array_split(place, len(query) // 10_000 + 1))])
        best = first_of_each(query, -exact, place, k)
        rows = right.take(pa.array(place[best]))
        return pa.table({"query": left["key"].take(pa.array(query[best])), "key": rows["key"], "ids": rows["ids"], "score": exact[best]})

    return search


def _search_length(points: DataFrame, queries: DataFrame, total: int, size: int, k: int) -> DataFrame:
    """The nearest distinct vectors of each query's vector, all of one length: query, key, ids, score."""
    rows = max(1, min(total, SAMPLE_NUMBERS // size))
    drawn = points.select("v").where(F.pmod("key", F.lit(1_000_000)) < 1_000_000 * min(1.0, 1.2 * rows / total)).limit(rows).toArrow()
    sample = matrix((drawn if drawn.num_rows else points.select("v").limit(rows).toArrow())["v"])
    graph = Graph(balanced_centres(sample, min(total // LIST_ROWS + 1, len(sample) // SAMPLED + 1)))
    lists, ratio = measured_ratio(graph, sample, k)
    postings = _listed(points.select("key", "ids", "v"), lambda x: graph.near(x, COPIES, BOUNDARY))
    reading = _listed(queries.select("key", "v"), lambda x: graph.near(x, lists, ratio))
    found = (meet(write_table(reading, "lists-to-read"), write_table(postings, "posting-lists"), ["list"], QUERY_ROWS, PART_ROWS)
             .applyInArrow(_nearest(k), "query long, key long, ids array<bigint>, score double"))
    # A vector that stands in several lists may be found in each.
    return found.groupBy("query", "key").agg(F.first("ids").alias("ids"), F.min("score").alias("score"))


def nearest(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Nearly always the k nearest other rows of each query: query_id, rank, id_col, score.

    ``is_query`` is an SQL condition on id_col. The score is the Euclidean distance in double precision,
    ties go to the smaller id. Equal vectors are indexed as one with its
    smallest ids, so copies in any number cost one entry. Rows without an id, and vectors that are
    null, empty, zero or hold null or non-finite components take no part.
    Vectors meet those of their own length only, with an index for each length.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0))
    # Adding 0 turns -0.0 into 0.0, so that equal vectors have equal keys.
    doubles = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), doubles.alias("v")).withColumn("key", F.xxhash64("v"))
    # Of equal vectors a query needs k at most, and one more if it is among them.
    order = Window.partitionBy("key").orderBy("id")
    few = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    points = write_table(few.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("v").alias("v"))
                         .withColumn("size", F.size("v")), "distinct-vectors")
    asked = write_table(rows.withColumnRenamed("id", id_col).where(is_query).select(F.col(id_col).alias("query_id"), "key"), "queries")
    queries = write_table(points.join(asked.select("key").distinct(), "key", "left_semi"), "distinct-queries")
    result = None
    for size, total in points.groupBy("size").count().collect():
        same = F.col("size") == size
        found = _search_length(points.where(same), queries.where(same), total, size, k + 1)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("key").alias(id_col), F.lit(0.0).alias("score")).limit(0)
    hits = result.select("query", "score", F.explode("ids").alias("id"))
    first = Window.partitionBy("query").orderBy("score", "id")
    near = (hits.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k + 1)
            .groupBy(F.col("query").alias("key")).agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near")))
    # The query itself is at distance 0 among them, unless k + 1 equal vectors have smaller ids.
    own = F.array_position("near", F.struct(F.lit(0.0).alias("score"), F.col("query_id").alias("id")))
    others = F.slice(F.filter("near", lambda _, i: i + 1 != F.col("own")), 1, k)
    return (asked.join(near, "key").withColumn("own", own).select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score")))
