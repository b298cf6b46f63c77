"""Mined negatives equal a full comparison, and the bounds of products hold."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trendlines.llm import hard_negatives


def plain_mining(rows, k=5):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, (i, label, v) in enumerate(usable):
        if i % 100:
            continue
        others = sorted((-sum(x * y for x, y in zip(v, w)), j, other != label) for b, (j, other, w) in enumerate(usable) if a != b and len(w) == len(v))
        for p, positive, _ in [x for x in others if not x[2]][:k]:
            near = [(n, j) for n, j, differs in others if differs and 80 * -p <= 100 * -n <= 100 * -p][:k]
            found += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(found)


def mined(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return sorted(tuple(r) for r in hard_negatives.mine(vectors, "vec_id % 100 = 0").collect())


def _rows(n, size, seed):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(12, size))[rng.integers(0, 12, n)] + rng.normal(size=(n, size)) * rng.choice([0.05, 1.0], (n, 1))
    return [(i, [float(np.float32(x)) for x in row], int(rng.integers(0, 4))) for i, row in enumerate(v)]


@pytest.mark.parametrize("anchors, rows, slab", [(1_000, 10_000, 1_024), (3, 170, 50)])
def test_equals_full_comparison(spark, monkeypatch, anchors, rows, slab):
    for name, value in (("ANCHORS", anchors), ("ROWS", rows), ("SLAB", slab)):
        monkeypatch.setattr(hard_negatives, name, value)
    vectors = _rows(900, 20, 3)
    assert mined(spark, vectors) == plain_mining(vectors)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (4, [1.0, 1.9], 2), (None, [1.0, 2.0], 1), (100, None, 1), (200, [1.0, None], 1),
            (300, [float("nan"), 1.0], 1), (400, [1.0, 2.0], None), (500, [1.0], 1), (7, [-1.5, 0.25], 2), (600, [], 1), (700, [0.0, 0.0], 1), (8, [1.0], 3)]
    assert mined(spark, rows) == plain_mining(rows)
    assert mined(spark, []) == []


def test_scores_too_large_for_doubles_are_exact(spark):
    rows = [(0, [2.0 ** 20, 1.0], 1), (1, [2.0 ** 20, 3.0], 1), (2, [2.0 ** 20, 2.0], 2), (3, [2.0 ** 20, 4.0], 2)]
    assert mined(spark, rows) == plain_mining(rows)


@pytest.mark.parametrize("size", [1, 7, 64, 100])
def test_products_lie_within_their_bounds(size):
    rng = np.random.default_rng(size)
    rows, anchors = rng.normal(size=(300, size)) * 50, rng.normal(size=(40, size)) * 50
    rows[:40] = anchors + rng.normal(size=(40, size))
    rows[50] = 0
    low, high = hard_negatives.Anchors(anchors).interval(hard_negatives.encode(rows))
    exact = anchors @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    if size == 64:  # near copies are told from the rest
        assert (high[0, 60:] < exact[0, 0]).mean() > 0.95
