"""Plans hold every piece once, close to the fewest sequences; places have no gaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlines.llm import packing
from trendlines.llm.texts import tokenizer_file

FILE = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(8))
def test_plans_hold_every_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 2048])
    counts = Counter(min(capacity, max(1, int(rng.lognormvariate(rng.uniform(1, 6), 1)))) for _ in range(rng.choice([1, 50, 5000])))
    held = Counter()
    plan = packing.plan_sequences(dict(counts), capacity)
    for repeats, lengths in plan:
        assert repeats > 0 and sum(x * n for x, n in lengths) <= capacity
        for x, n in lengths:
            held[x] += n * repeats
    assert held == counts


def test_combinations_fill_sequences_exactly():
    # One, two and three others fill the gap of the longest piece.
    assert sum(p.repeats for p in packing.plan_sequences({60: 3, 40: 1, 30: 1, 10: 3, 20: 1}, 100)) == 3
    rng = random.Random(1)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(50_000))
    used = sum(p.repeats for p in packing.plan_sequences(dict(counts), 2048))
    assert used <= 1.002 * sum(x * n for x, n in counts.items()) / 2048 + 1
    assert packing.plan_sequences({}, 2048) == []


def test_packed_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)  # many groups of pieces, as in a large table
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "ähre", "<|endoftext|>", "x1", "\n", "mot", "\U0001F600"], k=rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts + [None, "", "word " * 900])] + [(3, texts[3], "x")] * 5 + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    capacity = 128
    tokenizer = Tokenizer.from_file(FILE)
    want = Counter()
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % capacity or capacity
        for n, end in enumerate(range(first, len(ids) + 1, capacity)):
            piece = ids[max(0, end - capacity):end]
            want[i, n, max(0, end - capacity), len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())] += 1
    packed = packing.pack_documents(docs, FILE, capacity, end_id=0).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= sum(r["length"] for r in packed) / capacity * 1.1 + 1


def test_sequences_hold_the_tokens(spark):
    texts = ["the mot " * n for n in (1, 40, 90, 7)] + [None]
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FILE, 64, end_id=0).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: r["offset"]):
        sequences[r["sequence_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    for r in sorted(packed, key=lambda r: r["start"]):
        documents[r["doc_id"]] += sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
    tokenizer = Tokenizer.from_file(FILE)
    assert documents == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
