"""The pipeline drops toxic documents and copies, cleans texts and packs the rest. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def _folder(spark, scratch):
    rng = random.Random(4)
    words = [a + b + c for a in ("ta", "re", "mi", "lo") for b in ("n", "s", "k") for c in ("a", "o", "el", "ur")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    insult = lambda t: " ".join(w if i % 12 else "blockhead" for i, w in enumerate(t.split()))
    clean = [text(80) for _ in range(200)]
    toxic = [insult(text(80)) for _ in range(40)]
    copies = [clean[0]] * 5 + [clean[1] + "  "] * 3
    private = [f"{text(30)} ask ann{i}@example.org {text(30)}" for i in range(5)]
    texts = clean + toxic + copies + private + [text(6_000), "", None]
    docs = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 240)) for i in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return texts


def test_stages(spark, scratch):
    texts = _folder(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept["toxicity"].keys() == set(range(len(texts))) - set(range(200, 240))
    # Copies, and the null text beside the empty one, give way to the smallest id.
    assert kept["near_copies"].keys() == kept["toxicity"].keys() - set(range(240, 248)) - {len(texts) - 1}
    assert kept["personal_data"].keys() == kept["near_copies"].keys()
    changed = {i for i, t in kept["personal_data"].items() if t != texts[i]}
    assert changed == set(range(248, 253)) and all("<email>" in kept["personal_data"][i] for i in changed)
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept["personal_data"])
    assert packed.where(F.length("ids") != 4 * F.col("length")).isEmpty()
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n <> end or n > 2048").isEmpty()
