"""Fingerprints equal a plain count of bits, and groups equal a full comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from trendlines.llm import simhash


def plain_fingerprint(text: str | None, words: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not tokens:
        return 0
    size = min(words, len(tokens))
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + size]).encode(), 42) for i in range(len(tokens) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], distance: int) -> list[int]:
    """For each fingerprint the number of the first one that links reach."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprints():
    rng = random.Random(1)
    parts = ["A", "bb", "É", " ", " ", "\t", "\x0b", "\x1c", "Word", "word", "\n"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert simhash.fingerprint(text, 3) % 2 ** 64 == plain_fingerprint(text, 3), repr(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_groups_equal_all_pairs(spark, distance):
    rng = random.Random(distance)
    values = [0, 2 ** 64 - 1]
    for _ in range(12):  # chains of fingerprints that differ by a few bits
        value = rng.getrandbits(64)
        for _ in range(8):
            values.append(value)
            for _ in range(rng.randrange(1, distance + 3)):
                value ^= 1 << rng.randrange(64)
    rows = [(i, v - 2 ** 64 if v >> 63 else v) for i, v in enumerate(values + values[:5])]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    label = {r["fingerprint"]: r["component_id"] for r in simhash.label_components(prints, distance).collect()}
    assert [label[v] for _, v in rows] == plain_groups([v % 2 ** 64 for _, v in rows], distance)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text, 1), (1, text + " ", 2), (1, text + " ", 2), (2, "other words here now", 3), (None, "other words here now", 4),
            (9, None, 5), (8, "", 6), (None, "alone with no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["fingerprint"] for r in kept.collect()) == [2, 3, 6, 7]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0
    assert simhash.near_copy_groups(docs).count() == len(rows)
