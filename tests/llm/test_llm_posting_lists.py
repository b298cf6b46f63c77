"""Found neighbours are nearly all true ones, and exact where few vectors or copies leave no choice."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trendlines.llm import posting_lists


def brute_force(rows, k=10):
    usable = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    found = []
    for a, (i, v) in enumerate(usable):
        if i % 100 == 0:
            others = sorted((math.dist(v, w), j) for b, (j, w) in enumerate(usable) if a != b and len(w) == len(v))
            found += [(i, rank, j, score) for rank, (score, j) in enumerate(others[:k], 1)]
    return sorted(found)


def search(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return sorted(tuple(r) for r in posting_lists.nearest(vectors, "vec_id % 100 = 0").collect())


def _vectors(n, size, spread, seed=2):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(20, size))[rng.integers(0, 20, n)] + rng.normal(size=(n, size)) * spread
    return [[float(np.float32(x)) for x in row] for row in v]


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_recall(spark, data_root, monkeypatch, spread):
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 50)
    rows = list(enumerate(_vectors(4_000, 16, spread)))
    got, want = search(spark, rows), brute_force(rows)
    pairs = lambda found: {(q, i): score for q, _, i, score in found}
    both = pairs(got).keys() & pairs(want).keys()
    assert len(both) >= 0.9 * len(want) and len(got) == len(want)
    assert all(pairs(got)[p] == pytest.approx(pairs(want)[p], rel=1e-12) for p in both)


def test_copies_and_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (5, [1.0, 2.0]), (4, [1.0, 2.5]), (None, [1.0, 2.0]), (100, None), (200, [1.0, None]), (300, [float("nan"), 1.0]),
            (400, [float("inf"), 1.0]), (500, [1.0]), (7, [-1.5, 0.25]), (600, []), (700, [0.0, 0.0]), (9, [1.0]), (800, [-0.0, 3.0]), (10, [0.0, 3.0])]
    rows += [(i, [4.0, 4.0]) for i in range(1_000, 1_300)]
    assert [r[:3] for r in search(spark, rows)] == [r[:3] for r in brute_force(rows)]
    assert search(spark, []) == []


def test_lists_are_balanced_and_the_graph_finds_near_centres():
    vectors = np.array(_vectors(6_000, 16, 1.0))
    centres = posting_lists.balanced_centres(vectors, 200)
    assert len(centres) == 256
    found, away = posting_lists.Graph(centres).search(vectors[:500], 64)
    nearest = posting_lists.distances(vectors[:500], centres).argmin(axis=1)
    assert (found[:, 0] == nearest).mean() > 0.98 and (np.diff(away, axis=1) >= 0).all()
