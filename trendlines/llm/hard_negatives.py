"""Hard negatives: rows of another label that score nearly as high as a positive example.

Every vector is rotated and cut to one bit for each component. The code is stored
with the vector's alignment, its product with the code as a unit vector. What a
vector has besides its code is at right angles to it, so by the Cauchy-Schwarz
inequality the product with an anchor lies within a sure interval around
an estimate, which bit counts give. Only rows whose interval reaches the wanted
scores are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.llm.vectors import first_of_each, is_finite, matrix, meet
from trendlines.session import write_table

ANCHORS = 1_000  # that meet a part of the rows at once
ROWS = 10_000
SLAB = 1_024  # rows whose intervals are held at once
BITS = 4  # of a rotated anchor's components, which are counted bit by bit
# Scores beyond this have no place in a long and count as this.
MOST = 2 ** 63 - 1024


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every call."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes(NamedTuple):
    words: np.ndarray  # one bit for each component, as 64-bit words
    along: np.ndarray  # product of each vector with its code as a unit vector
    beside: np.ndarray  # length of what is at right angles to the code


def encode(vectors: np.ndarray) -> Codes:
    """One-bit codes of vectors and how they are aligned with them."""
    turned = vectors @ rotation(vectors.shape[1])
    along = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return Codes(_packed(turned > 0), along, np.sqrt(np.maximum((turned ** 2).sum(axis=1) - along ** 2, 0)))


class Anchors:
    """Anchors whose products with coded vectors can be bounded."""

    def __init__(self, vectors: np.ndarray) -> None:
        turned = vectors @ rotation(vectors.shape[1])
        self.size = vectors.shape[1]
        self.length = np.linalg.norm(vectors, axis=1)
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2 ** BITS - 1), 1e-300)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint64)
        rounded = self.low[:, None] + levels * self.step[:, None]
        self.total = rounded.sum(axis=1)
        self.error = np.linalg.norm(turned - rounded, axis=1)
        self.planes = [_packed((levels >> np.uint64(b)) & np.uint64(1) > 0) for b in range(BITS)]

    def interval(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the products with every coded vector."""
        ones = np.bitwise_count(codes.words).sum(axis=1, dtype=np.int64)
        counted = sum((np.bitwise_count(plane[:, None] & codes.words).sum(axis=2, dtype=np.int32) << b) for b, plane in enumerate(self.planes))
        # The anchor's product with a code: components where the bit is set, less the others.
        on = self.low[:, None] * ones + self.step[:, None] * counted
        with_code = (2 * on - self.total[:, None]) / np.sqrt(self.size)
        surely = np.maximum(np.abs(with_code) - self.error[:, None], 0)
        beside = np.sqrt(np.maximum(self.length[:, None] ** 2 - surely ** 2, 0))
        estimate = with_code * codes.along
        spread = self.error[:, None] * codes.along + beside * codes.beside
        slack = 1e-9 * self.length[:, None] * np.hypot(codes.along, codes.beside)  # for rounding
        return estimate - spread - slack, estimate + spread + slack


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers as longs, exact unless they exceed a long."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    exact = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    return np.clip(exact(a) @ exact(b).T, -MOST, MOST).astype(np.int64)


def _search(k: int, same_label: bool):
    """A function that finds, for each band of scores of each anchor, the k highest-scoring rows in it."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].to_numpy()
        anchors, rows = matrix(left["v"]), matrix(right["v"])
        row, ids, label = column(right, "row"), column(right, "id"), column(right, "label")
        codes = Codes(np.frombuffer(b"".join(right["words"].to_pylist()), np.uint64).reshape(len(rows), -1), column(right, "along"), column(right, "beside"))
        bounds = Anchors(anchors)
        bands = left["bands"].combine_chunks()
        owner = np.repeat(np.arange(len(anchors)), np.diff(bands.offsets.to_numpy()))
        low, high, positive = (bands.flatten().field(name).to_numpy() for name in ("low", "high", "positive"))
        held = np.empty((3, 0), np.int64)  # band, score and place of the best rows so far
        worst = low.copy()
        for at in range(0, len(rows), SLAB):
            part = slice(at, at + SLAB)
            least, most = np.full(len(anchors), MOST), np.full(len(anchors), -MOST)
            np.minimum.at(least, owner, worst)
            np.maximum.at(most, owner, high)
            from_, to = bounds.interval(Codes(*(x[part] for x in codes)))
            open_ = (to >= least[:, None]) & (from_ <= most[:, None]) & ((column(left, "label")[:, None] == label[part]) == same_label)
            open_ &= column(left, "row")[:, None] != row[part]
            near = np.flatnonzero(open_.any(axis=0))
            if not len(near):
                continue
            scores = whole_products(anchors, rows[part][near])[owner]
            band, place = np.nonzero(open_[:, near][owner] & (scores >= worst[:, None]) & (scores <= high[:, None]))
            held = np.hstack([held, [band, scores[band, place], at + near[place]]])
            held = held[:, first_of_each(held[0], held[1], ids[held[2]], k)]
            full, last = np.unique(held[0][::-1], return_index=True)
            enough = np.bincount(held[0], minlength=len(low))[full] == k
            worst[full[enough]] = held[1][::-1][last[enough]]
        band, score, place = held
        return pa.table({"anchor": column(left, "row")[owner[band]], "positive": positive[band], "row": row[place], "id": ids[place], "score": score})

    return search


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor, positive, row, id, score and rank of the best k rows for each band of each anchor."""
    found = (meet(anchors, rows, ["size"], ANCHORS, ROWS)
             .applyInArrow(_search(k, same_label), "anchor long, positive long, row long, id long, score long"))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def coded(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """A stored table of usable vectors in whole numbers, ``floor(scale * x)``, with their codes."""
    # Numbers from 2 ** 52 on are whole already, and may be too large for a long.
    floor = lambda x: F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(F.col(vector_col)) & (F.size(vector_col) > 0))
    whole = usable.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.size(vector_col).alias("size"), F.transform(vector_col, lambda x: floor(x.cast("double") * scale)).alias("v"))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                codes = encode(matrix(same.column(4)))
                made = [pa.array([w.tobytes() for w in codes.words], pa.binary()), pa.array(codes.along), pa.array(codes.beside)]
                yield pa.RecordBatch.from_arrays([*same.columns, *made], names=[*same.schema.names, "words", "along", "beside"])

    schema = "row long, id long, label long, size int, v array<double>, words binary, along double, beside double"
    return write_table(whole.mapInArrow(add_codes, schema), "coded-vectors")


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    ``is_anchor`` is an SQL condition on id_col. Positives are the highest-scoring
    other rows of the anchor's label; negatives score at most as high as the positive and at least
    ``share`` percent of it, the highest first, ties by smaller id. Columns:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score. A
    positive that scores below 0 has no negatives. Rows without an id, a label or a finite vector take
    no part, vectors meet those of their own length only, and repeated rows are rows of their own.
    """
    rows = coded(vectors, scale, id_col, vector_col, label_col)
    anchors = rows.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id").select("row", "id", "label", "size", "v")
    whole = lambda x: F.lit(x).cast("long")
    any_score = F.array(F.struct(whole(-MOST).alias("low"), whole(MOST).alias("high"), whole(-1).alias("positive")))
    best = write_table(_best(anchors.withColumn("bands", any_score), rows, positives, same_label=True)
                       .select("anchor", F.col("row").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The least whole number that is at least the share, without a product that a long can't hold.
    score, rest = F.col("positive_score"), 100 - share
    least = score - F.expr(f"positive_score div 100 * {rest} + positive_score % 100 * {rest} div 100")
    bands = (best.where(score >= 0).groupBy(F.col("anchor").alias("row"))
             .agg(F.collect_list(F.struct(least.alias("low"), score.alias("high"), F.col("positive"))).alias("bands")))
    found = _best(anchors.join(bands, "row"), rows, negatives, same_label=False)
    return (found.select("anchor", "positive", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(best, ["anchor", "positive"]).join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
