"""Drawn documents equal a plain count of word runs. The texts are made up or given."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from trendlines.llm import importance, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent=5, least_words=20):
    runs = [(i, *plain_runs(t)) for i, t in docs]
    s, t = Counter(), Counter()
    for _, _, found in runs:
        s.update(found)
    for text in target:
        t.update(plain_runs(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for i, n, found in runs:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((n, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[0] >= least_words), key=lambda r: (-r[4], r[1] is None, r[1]))
    drawn = {id(r): rank for rank, r in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted(((*r[1:], drawn.get(id(r))) for r in rows), key=str)


def test_whole_tables_equal_a_plain_count(spark, data_root):
    for tables in ("sf0.001", "odd"):
        folder = f"{data_root}/{tables}"
        docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        got = [tuple(r) for r in jobs.resampled_documents(spark, folder).collect()]
        want = plain_draw(docs, target)
        assert sorted((r[:4] for r in got), key=str) == sorted((r[:4] for r in want), key=str)
        # Rows that share id and score may swap their ranks.
        assert sorted((r[4], r[0], r[3]) for r in got if r[4]) == sorted((r[4], r[0], r[3]) for r in want if r[4])


def test_runs_of_odd_texts():
    for text in ("", "  ", "one", "One,two", "a b c d", "É é x", "\ud800 a", "x" * 100_000, "a " * 5_000, "-a-"):
        count, buckets = importance.run_buckets(text)
        if "\ud800" not in text:
            assert (count, sorted(buckets.tolist())) == (plain_runs(text)[0], sorted(plain_runs(text)[1]))


def test_odd_rows(spark):
    long = "some quite ordinary words " * 8
    docs = [(i, long + str(i % 7)) for i in range(300)] + [(None, long), (None, None), (5, long), (5, long), (400, ""), (401, "a b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("x")).withColumn("score", F.lit(1))
    target = spark.createDataFrame([("ordinary words",), (None,)], "text string")
    want = plain_draw(docs, ["ordinary words", None], percent=40)
    got = sorted((tuple(r) for r in importance.resample(frame, target, percent=40).collect()), key=str)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert sorted(r[4] for r in got if r[4]) == list(range(1, 303 * 40 // 100 + 1))
    # No target, no documents, and a draw of all.
    assert importance.resample(frame, target.limit(0)).where("rank is not null").count() == 303 * 5 // 100
    assert importance.resample(frame.limit(0), target).count() == 0
    assert importance.resample(frame, target, percent=100).where("rank is not null").count() == 303


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, ("engine valve piston " if i % 20 == 0 else f"river stone w{i % 50} ") * 10) for i in range(1_000)]
    drawn = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([("the piston moves a valve of the engine",)], "text string")).where("rank is not null")
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 50 and all(i % 20 == 0 for i in ids)
