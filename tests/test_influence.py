"""Influence scores lie within their error of the exact solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trendlines.operators import graph


def exact_scores(links: list[tuple[str, str]]) -> dict[str, float]:
    links = sorted({(a, b) for a, b in links if a != b})
    names = sorted({x for link in links for x in link})
    at = {name: i for i, name in enumerate(names)}
    n = len(names)
    passes = np.zeros((n, n))
    for a, b in links:
        passes[at[b], at[a]] = 1
    out = passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n)))) if n else {}


def _random(people: int, links: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(f"p{rng.randrange(people)}", f"p{int(people * rng.random() ** 3)}") for _ in range(links)]


GRAPHS = {
    "random": _random(60, 300, 1),
    "sparse": _random(80, 60, 2),
    "chain": [(f"c{i:02}", f"c{i + 1:02}") for i in range(12)],
    "circle": [(f"c{i}", f"c{(i + 1) % 5}") for i in range(5)] + [("x", "c0")],
    "hub answered by all": [x for i in range(20) for x in (("hub", f"f{i}"), (f"f{i}", "hub"))],
    "odd names": [("", "a"), ("a", ""), ("a", "a"), ("A", "a"), ("a", "b"), ("a", "b"), ("b,", "b")],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_scores_are_within_the_error(spark, name):
    found = {r["id"]: r["score"] for r in graph.influence(spark.createDataFrame(GRAPHS[name], "username string, mention string")).collect()}
    want = exact_scores(GRAPHS[name])
    assert found.keys() == want.keys()
    assert sum(found.values()) == pytest.approx(1, abs=1e-9)
    assert all(found[k] == pytest.approx(want[k], rel=1e-4) for k in want)


def test_without_links(spark):
    none = spark.createDataFrame([("a", "a"), (None, "b")], "username string, mention string")
    assert graph.influence(none).count() == 0
