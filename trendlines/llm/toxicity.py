"""Toxic passages: maximum-scoring segments of word log-odds.

Words score by how much likelier they are in toxic texts, as log-odds under a
Dirichlet prior; all other words cost a little. One scan of a text finds every
maximal segment of positive score. How often chance gives such a score in clean
text of the same length follows an extreme-value law, which makes segments of
short and long texts comparable; a logistic curve turns the significance of a
text's passages into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlines.session import write_table

# Labelled texts that a model is fitted on at most, picked by a hash of their id.
SAMPLE_ROWS = 30_000
# Prior weight, in texts, of a word's share in both classes together.
PRIOR_TEXTS = 50.0
# A word scores if its likelihood ratio against an equal share in both classes is as rare as this many standard deviations.
SIGNIFICANCE = 4.0

_word = re.compile(r"[^\W\d_]+")

RESULT = "score double, passages array<struct<start:int,end:int,bits:double>>"


class Segment(NamedTuple):
    start: int  # number of its first word
    end: int  # one past its last word
    score: float


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[Segment]:
    """All maximal scoring segments of a sequence of words, in order, in linear time.

    ``hits`` holds the number and positive score of the words that have one, in
    order; every other word scores ``-cost``. Each hit starts a segment, which
    is joined with earlier ones as long as that raises the score of both.
    """
    # Each candidate: start, end, the running total before it and after it,
    # and the nearest earlier candidate with a smaller total before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, done = 0.0, 0
    for at, score in hits:
        total -= cost * (at - done)
        start, end, before, after = at, at + 1, total, total + score
        total, done = after, at + 1
        while True:
            near = len(found) - 1
            while near >= 0 and found[near][2] >= before:
                near = found[near][4]
            if near < 0 or found[near][3] >= after:
                found.append((start, end, before, after, near))
                break
            start, before = found[near][0], found[near][2]
            del found[near:]
    return [Segment(s, e, a - b) for s, e, b, a, _ in found]


class Model(NamedTuple):
    scores: dict[str, float]
    cost: float  # of a word without a score
    decay: float  # of chance scores: their log-probability falls by it for each unit
    scale: float  # of the number of chance segments in a text, for each word
    curve: tuple[float, ...]  # logistic weights: constant, strongest passage, all passages

    def passages(self, text: str) -> tuple[float, float, list[tuple[int, int, float]]]:
        """Evidence of the strongest passage and of all, and the significant ones by place."""
        words = _word.findall(text.lower())
        get = self.scores.get
        hits = [(i, s) for i, s in enumerate(map(get, words)) if s]
        if not hits:
            return 0.0, 0.0, []
        chance = np.log(self.scale * len(words) + 1)
        found = [(s.start, s.end, self.decay * s.score - chance) for s in maximal_segments(hits, self.cost)]
        strong = [s for s in found if s[2] > 0]
        return max(0.0, max(s[2] for s in found)), sum(s[2] for s in strong), strong

    def score(self, best: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Probability of a toxic label for given evidence."""
        return 1 / (1 + np.exp(-(features(best, total) @ np.array(self.curve))))


def features(best: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(best)), np.minimum(best, 20), np.log1p(total)])


def word_scores(counts: pd.DataFrame, toxic: int, clean: int) -> pd.Series:
    """Significant log-odds by word from its number of toxic and clean texts."""
    prior = PRIOR_TEXTS * (counts["toxic"] + counts["clean"]) / (toxic + clean)
    a, b = counts["toxic"] + prior, counts["clean"] + prior
    odds = np.log(a / (toxic + PRIOR_TEXTS - a).clip(lower=0.5)) - np.log(b / (clean + PRIOR_TEXTS - b).clip(lower=0.5))
    # Unlike a variance of the log-odds, the likelihood ratio holds for words that no clean text has.
    pooled = (counts["toxic"] + counts["clean"]) / (toxic + clean)
    ratio = sum(n * np.log((n / (size * share)).where(n > 0, 1.0))
                for size, held in ((toxic, counts["toxic"]), (clean, counts["clean"]))
                for n, share in ((held, pooled), (size - held, 1 - pooled)))
    kept = (odds > 0) & (2 * ratio > SIGNIFICANCE ** 2)
    return odds[kept].set_axis(counts["word"][kept])


def chance_decay(scores: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """The positive root of the mean of exp(root * score) = 1 in clean text."""
    rest = 1 - shares.sum()
    low, high = 0.0, 1.0
    mean = lambda x: float((shares * np.exp(x * scores)).sum() + rest * np.exp(-x * cost))
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(low, 1e-3)


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small penalty on all weights."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on at most ``sample_rows`` labelled texts.

    Rows without an id or a label are ignored; an id labelled both ways counts
    as toxic, and a text found under several ids counts once. Without
    toxic or without clean texts every score is the share of toxic ones.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = write_table(texts.join(F.broadcast(known), "id").select("id", "label", "text"), "labelled-texts")
    once = sample.groupBy(F.xxhash64("text").alias("text_hash")).agg(F.max("label").alias("label"), F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_word.findall(text.lower()))
                seen[label > 0].update(words)
                seen[label > 0][""] += 1  # the texts themselves
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array([seen[1][w] for w in words]), pa.array([seen[0][w] for w in words])],
                                             names=["word", "toxic", "clean"])

    counts = (once.select("label", "text").mapInArrow(count, "word string, toxic bigint, clean bigint")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = write_table(counts, "word-counts")
    size = counts.where("word = ''").first()
    toxic, clean = (size["toxic"], size["clean"]) if size else (0, 0)
    if not toxic or not clean:
        odds = np.log((toxic + 0.5) / (clean + 0.5))
        return Model({}, 0.0, 1.0, 1.0, (float(odds), 0.0, 0.0))

    def significant(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[part["word"].isin(word_scores(part, toxic, clean).index)]

    # All words are tested where they are; what a bounded sample makes significant is bounded too.
    top = counts.where("word <> ''").mapInPandas(significant, counts.schema).orderBy("word").toPandas()
    scores = word_scores(top, toxic, clean)
    # Clean texts have about 300 words; a word's share of the words follows from its share of the texts.
    shares = ((top.set_index("word")["clean"].reindex(scores.index) + 0.5) / clean / 300).to_numpy()
    cost = 0.05 * float(scores.median()) if len(scores) else 0.1
    model = Model(scores.to_dict(), cost, chance_decay(scores.to_numpy(), shares, cost), 0.01, (0.0, 0.0, 0.0))

    @F.pandas_udf("best double, total double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.passages(t)[:2] for t in texts], columns=["best", "total"])

    seen = sample.select("label", evidence("text").alias("e")).select("label", "e.best", "e.total").toPandas()
    x = features(seen["best"].to_numpy(), seen["total"].to_numpy())
    return model._replace(curve=fit_curve(x, (seen["label"] > 0).to_numpy(float)))


def toxicity(model: Model, text: Column) -> Column:
    """Struct of a text's score (0 to 1) and its significant toxic passages.

    A passage has its place in the text (code points, end exclusive) and the
    log of how unlikely chance makes it. Null counts as an empty text.
    """
    @F.pandas_udf(RESULT)
    def scored(texts: pd.Series) -> pd.DataFrame:
        best, total, places = [], [], []
        for text in texts:
            text = text or ""
            b, t, found = model.passages(text)
            best.append(b)
            total.append(t)
            places.append(_in_text(text, found) if found else [])
        return pd.DataFrame({"score": model.score(np.array(best, float), np.array(total, float)), "passages": places})

    return scored(text)


def _in_text(text: str, found: list[tuple[int, int, float]]) -> list[dict]:
    # Lower-casing can change a text's length, so places are taken from the text itself.
    lower = text.lower()
    at = [m.span() for m in _word.finditer(text if len(lower) != len(text) else lower)]
    last = len(at) - 1
    return [{"start": at[min(s, last)][0], "end": at[min(e - 1, last)][1], "bits": float(b)} for s, e, b in found]


def keep_clean(docs: DataFrame, model: Model, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit`` or have no toxic passage, with all columns as they were.

    So a model without evidence, such as one fitted on no labels, keeps every document.
    """
    found = toxicity(model, F.col(text_col))
    return docs.where((found["score"] < limit) | (F.size(found["passages"]) == 0))
