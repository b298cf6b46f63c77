"""Nearest vectors equal a full comparison, with ties, odd vectors and clustered ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trendlines.llm import vector_search


def brute_force(rows, k):
    usable = [(i, v, [math.floor(1024 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, (i, v, whole) in enumerate(usable):
        if i is None or i % 100:
            continue
        others = [(-sum(x * y for x, y in zip(whole, w)), j is None, j or 0, j) for b, (j, _, w) in enumerate(usable) if a != b and len(w) == len(whole)]
        found += [(i, rank, j, -score) for rank, (score, _, _, j) in enumerate(sorted(others)[:k], 1)]
    return sorted(found, key=str)


def search(spark, rows, k=10):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return sorted((tuple(r) for r in vector_search.top_products(vectors, "vec_id % 100 = 0", k).collect()), key=str)


def _vectors(n, size, seed, spread=(0.01, 1.0)):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, size))
    v = centres[rng.integers(0, 8, n)] + rng.normal(size=(n, size)) * rng.choice(spread, (n, 1))
    return [[float(np.float32(x)) for x in row / np.linalg.norm(row)] for row in v]


@pytest.mark.parametrize("chunk, block", [(10_000, 2_000), (170, 3)])
def test_equals_full_comparison(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(vector_search, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    rows = list(enumerate(_vectors(900, 12, 1)))
    assert search(spark, rows) == brute_force(rows, 10)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (5, [1.0, 2.0]), (4, [1.0, 2.0]), (None, [1.0, 2.0]), (100, None), (200, [1.0, None]),
            (300, [float("nan"), 1.0]), (400, [float("inf"), 1.0]), (500, [1.0]), (7, [-1.5, 0.25]), (600, []), (8, [])]
    assert search(spark, rows) == brute_force(rows, 10)
    assert search(spark, []) == []


def test_huge_components_keep_their_order(spark):
    rows = [(0, [2.0 ** 20, 1.0]), (1, [2.0 ** 20, 3.0]), (2, [2.0 ** 20, 2.0]), (3, [-1.0, 2.0])]
    assert [r[2] for r in search(spark, rows)] == [1, 2, 3]


def test_pruning_skips_far_nodes():
    points = np.floor(np.array(_vectors(4_000, 12, 2, spread=(0.01, 0.1))) * 1024)
    compared = []

    class Watched(vector_search.Search):
        def _compare(self, q, p):
            compared.append(len(q) * len(p))
            super()._compare(q, p)

    found = Watched(points[:40], np.arange(40), points, np.arange(len(points)), np.arange(len(points)), 5)
    want = points[:40] @ points.T
    np.fill_diagonal(want, -np.inf)
    assert (np.sort(want, axis=1)[:, :-6:-1] == found.score).all()
    assert sum(compared) < 0.3 * want.size
