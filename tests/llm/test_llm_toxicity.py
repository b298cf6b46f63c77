"""Segments equal a brute-force search, and scores tell held-out toxic texts from clean ones."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from trendlines.llm import jobs, toxicity


def plain_segments(scores: list[float], low: int = 0) -> list[tuple[int, int]]:
    """Maximal scoring segments by definition: the best one, then those on either side of it.

    Of equally good segments the shortest leftmost one is taken.
    """
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    start = -best[2]
    end = start - best[1]
    return plain_segments(scores[:start], low) + [(low + start, low + end)] + plain_segments(scores[end:], low + end)


def test_segments_equal_brute_force():
    rng = random.Random(6)
    for _ in range(400):
        # Scores without ties between sums, so that the segments are unique.
        cost = 1 + rng.random() / 100
        scores = [rng.choice([0, 0, 0, 1, 2, 3]) + rng.random() / 1000 for _ in range(rng.randrange(18))]
        hits = [(i, s) for i, s in enumerate(scores) if s >= 1]
        dense = [s if s >= 1 else -cost for s in scores]
        assert [(s.start, s.end) for s in toxicity.maximal_segments(hits, cost)] == plain_segments(dense)


def test_long_texts_take_linear_time():
    hits = [(i * 3, 1.0 + i % 7) for i in range(300_000)]
    assert toxicity.maximal_segments(hits, 2.0)
    assert toxicity.maximal_segments([(i, 1.0) for i in range(300_000)], 5.0) == [toxicity.Segment(0, 300_000, 300_000.0)]


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.toxicity_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    held_out = scored.where("held_out").join(labels, "doc_id")
    right = held_out.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    alarms = held_out.where("toxic = 0").agg(F.avg("predicted")).first()[0]
    assert right > 0.95 and alarms < 0.01
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_rare_words_of_toxic_texts_alone_score():
    counts = pd.DataFrame({"word": ["rare", "mixed", "even", "everywhere"], "toxic": [8, 8, 8, 352], "clean": [0, 2, 67, 2948]})
    assert list(toxicity.word_scores(counts, 352, 2948).index) == ["rare", "mixed"]


def test_odd_rows(spark):
    # Made-up texts: the toxic ones repeat one insult.
    rows = [(i, f"some calm words {i} of no harm at all", 0) for i in range(30)] + [(i, f"you blockhead number {i} you blockhead", 1) for i in range(30, 60)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(70, None), (71, ""), (None, "İ" * 9 + " blockhead blockhead")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (70, None), (3, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = docs.select("doc_id", "text", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert len(found) == docs.count() and all(0 <= r["t"]["score"] <= 1 for r in found)
    for r in found:
        assert all("blockhead" in r["text"][p["start"]:p["end"]] for p in r["t"]["passages"])
    kept = {r["doc_id"] for r in toxicity.keep_clean(docs, model).collect()}
    assert kept == {*range(30), 70, 71}
    for some in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        assert toxicity.keep_clean(docs, toxicity.fit(docs, some)).count() == docs.count()
    assert toxicity.keep_clean(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0
