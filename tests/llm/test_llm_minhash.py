"""Fingerprints are alike as their texts' shingles are, and every text meets the next one."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from trendlines.llm import minhash


def _jaccard(a, b):
    a, b = set(minhash.shingles(a).tolist()), set(minhash.shingles(b).tolist())
    return len(a & b) / len(a | b) if a | b else 1.0


def _texts(n):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(n)]
    return texts[:n // 2] + [t.replace("w7 ", "other ") for t in texts[:n - n // 2]]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        yield i, len(text), hashlib.sha256(edited.encode()).hexdigest(), _jaccard(text, edited), _jaccard(text, after)


@pytest.mark.parametrize("rows_per_range", [5_000, 7])
def test_compares_with_the_next_document(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(minhash, "RANGE_ROWS", rows_per_range)
    rows = [(i * 3, t) for i, t in enumerate(_texts(80))] + [(None, "no id \U0001F600 here"), (1, None), (4, ""), (-5, "é" * 5_000)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in minhash.compare_with_next(docs).collect()}
    assert len(got) == len(rows)
    for i, n, edited, near_edited, near_next in expected(rows):
        r = got[i]
        assert (r["n_chars"], r["edited"]) == (n, edited), i
        assert abs(r["near_edited"] - near_edited) < 0.2 and abs(r["near_next"] - near_next) < 0.2


def test_repeated_ids_and_small_tables(spark):
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert minhash.compare_with_next(docs([])).count() == 0
    assert [r["near_next"] for r in minhash.compare_with_next(docs([(1, "alone here")])).collect()] == [1.0]
    assert minhash.compare_with_next(docs([(1, "a b"), (1, "a b"), (1, "c"), (2, "d")] * 3)).count() == 12


def test_estimate_is_close(spark):
    texts = _texts(60)
    off = [minhash.likeness(minhash.signature(minhash.shingles(a)), minhash.signature(minhash.shingles(b))) - _jaccard(a, b)
           for a in texts for b in texts]
    assert abs(np.mean(off)) < 0.02 and np.abs(off).max() < 0.25


def _groups(rows):
    """The smallest id that links of 0.8 or more reach, by comparing all pairs."""
    sets = [frozenset(minhash.shingles(t or "").tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if group[a] != group[b] and (sets[a] == sets[b] or both / len(sets[a] | sets[b]) >= 0.8):
                group = [group[b] if g == group[a] else g for g in group]
    return sorted((i, min(rows[k][0] for k, g in enumerate(group) if g == own)) for (i, _), own in zip(rows, group))


@pytest.mark.parametrize("block_rows", [2_000, 8])
def test_groups_near_copies_like_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    rows = []
    for family in range(12):  # texts made up for the test, each family with copies changed in a few places
        first = [f"f{family}x{rng.randrange(500)}" for _ in range(rng.randrange(60, 400))]
        for edits in (0, 0, 1, 1, 2, 3, 8, 20):
            text = list(first)
            for at in rng.sample(range(len(text)), edits):
                text[at] = f"new{rng.random()}"
            rows.append(" ".join(text))
    rows += [None, "", " ", "one two", "one two", "three", "long " * 20_000, "long " * 30_000]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 5))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, same string")
    got = sorted(tuple(r) for r in minhash.near_copy_groups(docs).collect())
    assert got == _groups(rows)


def test_groups_of_an_empty_table_and_null_ids(spark):
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert minhash.near_copy_groups(docs([])).count() == 0
    got = minhash.near_copy_groups(docs([(None, "a b"), (None, "a b"), (3, "c"), (None, "c")])).collect()
    assert sorted(map(str, (r["component_id"] for r in got))) == ["3", "3", "None", "None"]


def test_no_link_near_the_threshold_is_lost(spark):
    # Made-up texts around 0.8: pages of one template that differ in some places, so that many pairs just fail.
    rng = random.Random(11)
    rows = []
    for family in range(6):
        template = [f"t{family}x{i}" for i in range(200)]
        for _ in range(40):
            text = list(template)
            for at in rng.sample(range(len(text)), rng.randrange(1, 6)):
                text[at] = f"new{rng.random()}"
            rows.append(" ".join(text))
    rows = list(enumerate(rows))
    sets = [set(minhash.shingles(t).tolist()) for _, t in rows[:40]]
    likeness = [len(a & b) / len(a | b) for i, a in enumerate(sets) for b in sets[:i]]
    assert 0.2 < np.mean(np.array(likeness) >= 0.8) < 0.8
    got = sorted(tuple(r) for r in minhash.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == _groups(rows)
