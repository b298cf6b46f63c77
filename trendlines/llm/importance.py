"""Drawing documents by how much they resemble a target collection.

Runs of one to three words are counted in buckets, over all documents and over the
target texts. A bucket that the target uses more often than the documents do has a
positive gain, and a document weighs as much as its runs gain together. Adding
Gumbel noise to the weights and keeping the highest sums draws documents without
replacement, each with a chance that grows with its weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.llm.texts import map_texts
from trendlines.session import write_table

BUCKETS = 10_000
# Rows that are ranked beyond those to be drawn, as a share of all: the approximate limit is as exact as half of this.
SPARE = 0.01

# Bytes between words: ASCII signs, capitals once texts are in lower case, and white space.
_between = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# At each place where a word starts: it, it and the next one, and the next two, as far as there are any.
_runs = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?+)?+(?![^ ])")


def run_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words of a text and the buckets of all its runs of one to three words."""
    # Surrogates that stand alone have no UTF-8 form; any bytes above ASCII keep them part of a word.
    words = _between.sub(b" ", text.encode("utf-8", "surrogatepass").lower())
    sums: list[int] = []
    count = 0
    for count, run in enumerate(_runs.finditer(words, overlapped=True), 1):
        start = run.start()
        sums += [crc32(words[start:end]) for end in (run.end(1), run.end(2), run.end(3)) if end > 0]
    return count, (np.array(sums, np.uint32) % BUCKETS).astype(np.uint16)


def bucketed(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A stored table of every text's number of words and the buckets of its runs, packed as 16-bit numbers."""
    def apply(part: list[str]) -> list:
        found = [run_buckets(text) for text in part]
        return [pa.array([n for n, _ in found], pa.int64()), pa.array([np.sort(b).tobytes() for _, b in found], pa.binary())]

    return write_table(map_texts(texts, lambda: apply, "n_words bigint, buckets binary", id_col, text_col), "word-runs")


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How often each bucket occurs; every task sends one row for each bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in runs.select("buckets").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in both collections, rounded down."""
    all_target, all_source = int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh(runs: DataFrame, gain: np.ndarray, id_col: str) -> DataFrame:
    """id_col, n_words, n_features and weight of every text."""
    kind = runs.schema[id_col].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b.as_py(), np.uint16) for b in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(b) for b in held], pa.int64()), pa.array([int(gain[b].sum()) for b in held], pa.int64())],
                names=["id", "n_words", "n_features", "weight"])

    weighed = runs.select(F.col(id_col).alias("id"), "n_words", "buckets").mapInArrow(apply, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    return weighed.withColumnRenamed("id", id_col)


def ranked(rows: DataFrame, score_col: str, id_col: str, count: int) -> DataFrame:
    """The rows with a column rank: 1, 2, 3 and so on for the ``count`` highest scores, null for all others.

    Ties go to the smaller id. Only rows above an approximate limit are sorted, in
    ranges of scores; the numbers of rows in the ranges before give a row's rank.
    """
    total = rows.count()
    unranked = F.lit(None).cast("long").alias("rank")
    if not count or not total:
        return rows.select("*", unranked)
    share = max(0.0, 1 - count / total - SPARE)
    limit = rows.approxQuantile(score_col, [share], SPARE / 2)[0] if share else float("-inf")
    order = [F.desc(score_col), F.asc_nulls_last(id_col)]
    high = F.col(score_col) >= limit
    # The number that Spark gives each row holds its partition in the upper bits and its place there in the lower 33.
    placed = write_table(rows.where(high).repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("*", F.monotonically_increasing_id().alias("_at")), "ranked")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(2 ** 33 - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
             .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    rank = F.col("_before") + place + 1
    top = (placed.withColumn("_part", part).join(F.broadcast(parts), "_part")
           .select(*rows.columns, F.when(rank <= count, rank).alias("rank")))
    return top.unionByName(rows.where(~high).select("*", unranked))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw a share of the documents by their likeness to the texts of ``target``.

    Returns every document's id, n_features (its runs of words), weight, score
    (weight plus noise that follows from the seed and the id) and rank among the drawn ones, null for all
    others. Documents with fewer than ``least_words`` words are never drawn, and ``percent``
    of the others are, rounded down. Null and empty texts have no runs and weigh 0; without
    any target text only what is rare among the documents gains. Repeated rows are
    rows of their own, and a null id counts as an empty one in the noise.
    """
    runs = bucketed(docs, id_col, text_col)
    wanted = bucketed(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id", "text")
    weighed = weigh(runs, gains(bucket_counts(wanted), bucket_counts(runs)), id_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = write_table(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weighed-documents")
    long_enough = F.col("n_words") >= least_words
    able = scored.where(long_enough)
    drawn = ranked(able, "score", id_col, able.count() * percent // 100)
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(id_col, "n_features", "weight", "score", "rank")
