"""Graph and ranking operators equal brute force on random inputs (inputs are generated)."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlines.operators import graph, rankings

NAMES = ["", "a", "B", "b", "c", "d", "é", "e", "f", "g"]
links = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES)), min_size=1, max_size=40)
SETTINGS = dict(max_examples=5, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_graph(pairs):
    edges = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    nbrs = defaultdict(set)
    for a, b in edges:
        nbrs[a].add(b)
        nbrs[b].add(a)
    pruned = {(a, b) for a, b in edges if len(nbrs[a]) > 1 or len(nbrs[b]) > 1}
    parent = {v: v for v in nbrs}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nbrs:
        members[find(v)].append(v)
    comps = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    return edges, pruned, comps


@settings(**SETTINGS)
@given(links)
def test_graph_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "username string, mention string")
    edges = graph.mention_edges(df)
    want_edges, want_pruned, want_comps = brute_graph(pairs)
    assert {tuple(r) for r in edges.collect()} == want_edges
    assert {tuple(r) for r in graph.prune_isolated_pairs(edges).collect()} == want_pruned
    if want_edges:
        got = {r["id"]: (r["component"], r["size"])
               for r in graph.connected_components(edges).collect()}
        assert got == want_comps


updates = st.lists(st.tuples(st.sampled_from(["w1", "w2"]), st.sampled_from(NAMES),
                             st.integers(min_value=0, max_value=4), st.integers(min_value=0, max_value=2)),
                   min_size=1, max_size=60)


@settings(**SETTINGS)
@given(updates, st.integers(min_value=1, max_value=4))
def test_rankings_match_brute_force(spark, rows, n):
    # seq is the row position, so it is unique; shard is the last field.
    data = [(i + 1, w, k, c, s) for i, (w, k, c, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, window string, obj string, count long, shard int")
    got = {(r["window"], r["rank"]): (r["obj"], r["count"])
           for r in rankings.merge_rankings(df, "seq", n, ("window",)).collect()}
    split = [df.where(F.col("shard") == s) for s in range(3)]
    got_split = {(r["window"], r["rank"]): (r["obj"], r["count"])
                 for r in rankings.merge_rankings(split, "seq", n, ("window",)).collect()}
    newest = {}
    for seq, w, k, c, _ in data:
        newest[(w, k)] = c
    want = {}
    for w in {w for w, _ in newest}:
        live = sorted(((-c, k) for (w2, k), c in newest.items() if w2 == w and c > 0))
        for rank, (neg, k) in enumerate(live[:n], start=1):
            want[(w, rank)] = (k, -neg)
    assert got == want == got_split
