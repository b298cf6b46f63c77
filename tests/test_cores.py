"""Cores equal those found by removing vertices one at a time."""

from __future__ import annotations

import random

import pytest

from trendlines.operators import graph


def peeled(edges: set[tuple[str, str]]) -> dict[str, tuple[int, int]]:
    near: dict[str, set[str]] = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    degrees, found, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        found[v] = (k, degrees[v])
        for other in near.pop(v):
            near[other].discard(v)
    return found


def _random(people: int, links: int, seed: int) -> set[tuple[str, str]]:
    rng = random.Random(seed)
    pairs = [sorted((f"p{int(people * rng.random() ** 2)}", f"p{rng.randrange(people)}")) for _ in range(links)]
    return {(a, b) for a, b in pairs if a != b}


GRAPHS = {
    "dense": _random(40, 300, 1),
    "sparse": _random(80, 110, 2),
    "chain and pair": {(f"c{i}", f"c{i + 1}") for i in range(8)} | {("", "x")},
    "hub around a clique": {("a", "b"), ("a", "c"), ("b", "c"), ("a", "d"), ("b", "d"), ("c", "d")} | {("a", f"leaf{i}") for i in range(50)},
    "none": set(),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_cores_equal_peeling(spark, name):
    rows = graph.cores(spark.createDataFrame(sorted(GRAPHS[name]), "src string, dst string")).collect()
    assert {r["id"]: (r["core"], r["neighbours"]) for r in rows} == peeled(GRAPHS[name]) and len(rows) == len({r["id"] for r in rows})


def test_a_chain_is_lowered_without_looking_at_all_vertices_again(spark, monkeypatch):
    looked_at, write = [], graph.write_table

    def counting(df, name):
        table = write(df, name)
        if name == "core-weak":
            looked_at.append(table.count())
        return table

    monkeypatch.setattr(graph, "write_table", counting)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(9)]
    rows = graph.cores(spark.createDataFrame(chain, "src string, dst string")).collect()
    assert {r["core"] for r in rows} == {1} and len(rows) == 10
    # All ten at first, then each of the six innermost ones once, when a neighbour has been lowered.
    assert looked_at == [10, 2, 2, 2, 0]
