"""The who-mentions-whom graph as edge and vertex tables.

Edges are undirected and unweighted: ``(src, dst)`` with ``src < dst`` in
binary string order, one row per pair. Self-mentions (author equal to the
mention, case-sensitive) give no edge. Vertices are the distinct endpoints.

Every step is a shuffle keyed by a vertex or an edge, with partial aggregation
before it, so a hub vertex that holds a third of all edges never gathers its
rows in one task. Pruning needs no join of the edge table with per-vertex
tables; the component rounds join edges with one row per vertex, where a hub
is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.session import write_table


def mention_edges(links: DataFrame, author: str = "username", mention: str = "mention") -> DataFrame:
    """Canonical undirected edges from (author, mention) links: src, dst."""
    a, m = F.col(author), F.col(mention)
    return (links.where(a != m)
            .select(F.least(a, m).alias("src"), F.greatest(a, m).alias("dst"))
            .distinct())


def incidences(edges: DataFrame) -> DataFrame:
    """Both ends of every edge: id (an endpoint) and nb (the other endpoint)."""
    return edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("nb")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("nb")))))


def mention_vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints, each labelled with its name: id, label."""
    return (incidences(edges).select("id").distinct()
            .select("id", F.col("id").alias("label")))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Number of distinct neighbours of each vertex: id, degree."""
    return incidences(edges).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def isolated_pairs(edges: DataFrame) -> DataFrame:
    """Edges whose two endpoints both have exactly one neighbour: src, dst.

    A vertex of degree 1 names its only neighbour; an edge is an isolated pair
    exactly when both of its ends are such vertices, so it is named twice.
    """
    single = (incidences(edges).groupBy("id")
              .agg(F.count(F.lit(1)).alias("degree"), F.min("nb").alias("nb"))
              .where(F.col("degree") == 1))
    return (single.select(F.least("id", "nb").alias("src"), F.greatest("id", "nb").alias("dst"))
            .groupBy("src", "dst").count()
            .where(F.col("count") == 2)
            .select("src", "dst"))


def prune_isolated_pairs(edges: DataFrame) -> DataFrame:
    """The edges of components with more than two vertices: src, dst.

    Leaves of larger components stay. Pruning the result again changes nothing.
    """
    return edges.join(isolated_pairs(edges), ["src", "dst"], "left_anti")


def _large_star(e: DataFrame) -> DataFrame:
    # Each vertex links its larger neighbours to the smallest vertex it sees.
    both = incidences(e.select(F.col("u").alias("src"), F.col("v").alias("dst")))
    low = both.groupBy("id").agg(F.least(F.min("nb"), F.col("id")).alias("m"))
    return (both.where(F.col("nb") > F.col("id"))
            .join(low, "id")
            .select(F.col("nb").alias("u"), F.col("m").alias("v"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # Each vertex links itself and its smaller neighbours to the smallest of them.
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = (e.join(low, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # Done when every vertex points to one root and no root points anywhere:
    # no vertex has two outgoing edges and no edge ends at a vertex that has one.
    many = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("u")
    chained = e.join(e.select(F.col("u").alias("v")), "v", "left_semi").select("u")
    return many.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected component of every vertex: id, component, size.

    The component is named by its smallest vertex in binary string order. It is
    found with the alternating large-star / small-star rounds of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014), which need
    O(log^2 n) rounds. Each round's edges are written as a parquet table in
    the session's checkpoint folder so that lineage stays short and a lost
    executor costs at most one round.
    """
    e = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    done = False
    while not done:
        e = write_table(_small_star(_large_star(e)), "components-round")
        done = _is_star_forest(e)
    # Each vertex now points to its component's smallest one, which has no row of its own.
    sizes = e.groupBy(F.col("v").alias("component")).agg((F.count(F.lit(1)) + 1).alias("size"))
    members = e.select(F.col("u").alias("id"), F.col("v").alias("component")).join(sizes, "component")
    roots = sizes.select(F.col("component").alias("id"), "component", "size")
    return members.select("id", "component", "size").unionByName(roots)


def influence(links: DataFrame, damping: float = 0.85, error: float = 1e-4,
              author: str = "username", mention: str = "mention") -> DataFrame:
    """PageRank of everyone in the mention graph: id, score. Scores sum to 1.

    Each author passes ``damping`` of their score on to the people they mention,
    in equal parts; repeated links count once and self-mentions not at all. People
    who mention nobody pass theirs on to all alike, which scales all scores by
    the same factor. So that share is left out here, each vertex starts with 1, and the
    sums are divided by their total in the end.

    A round carries what the last one added two links further. If it shrinks everywhere, at least
    by a factor, it goes on shrinking so, which bounds all that is still to come; the
    rounds end when this is within ``error`` of each score.
    """
    pairs = links.select(F.col(author).alias("src"), F.col(mention).alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    pairs = write_table(pairs, "mention-links")
    shares = pairs.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    edges = write_table(pairs.join(shares, "src"), "weighted-links")

    def carried(state: DataFrame, column: str) -> DataFrame:
        return (edges.join(state.select(F.col("id").alias("src"), F.col(column).alias("passed")), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("passed") * F.col("share")).alias(column)))

    one = F.lit(1.0)
    state = incidences(pairs).select("id").distinct().select("id", one.alias("step"), F.lit(None).cast("double").alias("added"), one.alias("score"))
    left = float("inf")
    while left > error / 2:
        first = carried(state, "step")
        second = carried(first, "step").withColumnRenamed("step", "later")
        none = F.lit(0.0)
        new = (state.select("id", F.col("added").alias("before"), "score")
               .join(first, "id", "left").join(second, "id", "left")
               .select("id", "before", F.coalesce("later", none).alias("step"), (F.coalesce("step", none) + F.coalesce("later", none)).alias("added"), "score"))
        state = write_table(new.withColumn("score", F.col("score") + F.col("added")), "influence-round")
        seen = state.agg(F.sum("added").alias("all"), F.max(F.col("added") / F.col("score")).alias("most"),
                         F.max(F.when(F.col("added") > 0, F.col("added") / F.col("before"))).alias("factor"),
                         F.count_if(F.col("before").isNull()).alias("new")).first()
        # In total, a round adds at most damping squared of the one before; no score is below 1.
        left = (seen["all"] or 0.0) * damping ** 2 / (1 - damping ** 2)
        if not seen["new"] and seen["factor"] is not None and seen["factor"] < 1:
            left = min(left, seen["most"] * seen["factor"] / (1 - seen["factor"]))
    total = state.agg(F.sum("score")).first()[0]
    return state.select("id", (F.col("score") / F.lit(total)).alias("score"))


def cores(edges: DataFrame) -> DataFrame:
    """How deep inside the graph every vertex stands: id, core, neighbours.

    ``core`` is the greatest k for which some set of vertices holds the vertex and gives
    each of its members k neighbours within the set. It is found by lowering
    estimates, the number of neighbours at first: a vertex can only be as deep as the greatest
    k for which k of its neighbours are (Montresor et al., "Distributed k-Core
    Decomposition", 2013).

    Beside its estimate, each vertex keeps its support: how many neighbours are
    estimated at least as deep. Only vertices with less support than their estimate
    are estimated anew, and only vertices that a lowered neighbour has fallen behind
    lose support. So most edges are looked at in the first rounds alone, and a long
    chain that is lowered by one link a round costs little. The rounds end when every
    estimate has its support.

    Neighbours are counted by their estimate, of which a vertex sees at most about twice the square root of
    the number of edges, so a hub never gathers its neighbours in one task.
    """
    ends = write_table(incidences(edges), "edge-ends")
    count, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    state = write_table(ends.groupBy("id").agg(count.cast("int").alias("core"), count.alias("neighbours"), none.alias("support")), "core-round")
    while True:
        # Small tables of their own, so that Spark knows their sizes and need not shuffle the edges to join them.
        weak = write_table(state.where(F.col("support") < F.col("core")).select("id", F.col("core").alias("was")), "core-weak")
        if weak.isEmpty():
            return state.select("id", "core", "neighbours")
        levels = state.select(F.col("id").alias("nb"), F.col("core").alias("level"))
        counted = (ends.join(weak, "id").join(levels, "nb")
                   .groupBy("id", "was", F.least("level", "was").alias("level")).agg(count.alias("n")))
        as_deep = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("level")))
        best = F.max(F.struct(F.least("level", "as_deep").cast("int").alias("core"), F.col("as_deep").alias("support")))
        fresh = write_table(counted.withColumn("as_deep", as_deep).groupBy("id", "was").agg(best.alias("best"))
                            .select("id", "was", F.col("best.core").alias("now"), F.col("best.support").alias("held")), "core-fresh")
        moved = (state.join(fresh.drop("was"), "id", "left")
                 .select("id", F.coalesce("now", "core").alias("core"), "neighbours", F.coalesce("held", "support").alias("support")))
        # Neighbours that were at least as deep as a vertex and no longer are.
        fallen = fresh.where(F.col("now") < F.col("was")).select(F.col("id").alias("nb"), "was", "now")
        passed = write_table(ends.join(fallen, "nb").groupBy("id", "was", "now").agg(count.alias("n")), "core-passed")
        lost = (passed.join(moved.select("id", "core"), "id").where((F.col("now") < F.col("core")) & (F.col("core") <= F.col("was")))
                .groupBy("id").agg(F.sum("n").alias("lost")))
        state = write_table(moved.join(lost, "id", "left")
                            .select("id", "core", "neighbours", (F.col("support") - F.coalesce("lost", none)).alias("support")), "core-round")
