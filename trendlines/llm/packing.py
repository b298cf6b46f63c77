"""Packing documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces with a shorter one in
front. How pieces share sequences depends on their lengths alone, so the plan
is made from one count for each length: combinations of up to four lengths
that fill a sequence exactly are looked up by their sum and used as often as the
counts allow, and what is left is packed best-fit. Each piece then finds its
place by its number among the pieces of its length, so no step gathers more than
the counts of one length for each sequence position.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.llm.byte_bpe import SPLIT, byte_characters
from trendlines.session import write_table

# Pieces numbered together; more pieces of one length are spread over more groups.
GROUP_PIECES = 100_000


class Pattern(NamedTuple):
    """Lengths that share one sequence, and how many sequences are filled so."""

    repeats: int
    lengths: tuple[tuple[int, int], ...]  # (length, how many of it), in their order


class _Stock:
    """How many pieces of each length are left, with lookups by sum."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def single(self, total: int) -> tuple[int, ...] | None:
        return (total,) if total > 0 and self.left[total] else None

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two lengths in stock with this sum, the larger one as large as possible."""
        if total < 2:
            return None
        small = self.left[1:total // 2 + 1]
        large = self.left[total - 1:total - total // 2 - 1:-1]
        fits = np.flatnonzero((small > 0) & (large > 0))
        for i in fits[:2]:  # the middle pair needs two of its length
            a = int(i) + 1
            if a != total - a or self.left[a] > 1:
                return (total - a, a)
        return None

    def triple(self, total: int) -> tuple[int, ...] | None:
        for a in np.flatnonzero(self.left[:max(total - 1, 0)])[::-1]:
            a = int(a)
            if 3 * a < total:  # the largest of three is at least a third
                return None
            self.left[a] -= 1
            rest = self.pair(total - a)
            self.left[a] += 1
            if rest:
                return (a, *rest)
        return None

    def take(self, lengths: tuple[int, ...]) -> Pattern:
        """Use a combination as often as the stock allows."""
        times: dict[int, int] = {}
        for x in lengths:
            times[x] = times.get(x, 0) + 1
        repeats = min(int(self.left[x]) // n for x, n in times.items())
        for x, n in times.items():
            self.left[x] -= repeats * n
        return Pattern(repeats, tuple(times.items()))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold ``counts[length]`` pieces of every length.

    Longest pieces come first. A gap is filled exactly by one, two or three
    lengths where the stock has them; the pieces for which it has none are placed
    into the open sequence with the smallest gap that takes them.
    """
    stock, patterns, rest = _Stock(counts, capacity), [], {}
    for length in range(capacity, 0, -1):
        while stock.left[length]:
            stock.left[length] -= 1
            gap = capacity - length
            found = () if gap == 0 else stock.single(gap) or stock.pair(gap) or stock.triple(gap)
            stock.left[length] += 1
            if found is None:
                rest[length] = int(stock.left[length])
                stock.left[length] = 0
            else:
                patterns.append(stock.take((length, *found)))
    return patterns + _best_fit(rest, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    # Sequences with equal contents are handled together: contents by gap, each with its number.
    gaps: dict[int, dict[tuple[tuple[int, int], ...], int]] = {}

    def put(gap: int, held: tuple[tuple[int, int], ...], n: int) -> None:
        level = gaps.setdefault(gap, {})
        level[held] = level.get(held, 0) + n

    for length, n in sorted(counts.items(), reverse=True):
        while n:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, n)
                put(capacity - each * length, ((length, each),), n // each)
                n %= each
                continue
            held, open_ = gaps[gap].popitem()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // length, n)
            used = min(open_, n // each)
            put(gap - each * length, (*held, (length, each)), used)
            if open_ > used:
                put(gap, held, open_ - used)
            n -= used * each
    return [Pattern(n, held) for level in gaps.values() for held, n in level.items()]


class Places(NamedTuple):
    """Where the pieces of each length go, as sorted runs of piece numbers.

    Run i holds the pieces of one length from number ``first`` on: ``each`` of
    them, one behind the other, in every sequence from ``sequence`` on.
    """

    key: np.ndarray  # length and first number as one sortable integer
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    SHIFT = 44

    @classmethod
    def of(cls, patterns: list[Pattern]) -> Places:
        used: dict[int, int] = {}
        rows, sequence = [], 0
        for repeats, lengths in patterns:
            offset = 0
            for length, each in lengths:
                first = used.get(length, 0)
                used[length] = first + repeats * each
                rows.append(((length << cls.SHIFT) + first, first, each, sequence, offset))
                offset += length * each
            sequence += repeats
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        run = np.searchsorted(self.key, (length << self.SHIFT) + number, side="right") - 1
        at = number - self.first[run]
        return (self.sequence[run] + at // self.each[run],
                self.offset[run] + at % self.each[run] * length)


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str):
    """A fast encoder with the ids of a byte-level BPE tokenizer given as JSON."""
    import tiktoken

    config = json.loads(tokenizer_json)
    step = config["pre_tokenizer"] or {}
    if config["normalizer"] or step.get("type") != "ByteLevel" or step["add_prefix_space"] or not step["use_regex"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): n for piece, n in config["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenised pieces of at most ``capacity`` tokens: id_col, piece, start, length, ids (binary).

    Each document's ids are followed by ``end_id``, so an empty or null text
    gives one piece of one token. ``ids`` holds little-endian 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, piece, start, length, data = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for n, end in enumerate(ends):
                        begin = max(0, end - capacity)
                        row.append(i)
                        piece.append(n)
                        start.append(begin)
                        length.append(end - begin)
                        data.append(ids[begin:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary")
            .withColumnRenamed("id", id_col))


def place_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add sequence_id and offset to stored pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read several times, so it should be a table, not a computation;
    ``order`` names columns that tell pieces of one length apart (rows equal in
    all of them are interchangeable). Every piece gets its own place, and a
    sequence has no gaps before its end.
    """
    total = pieces.count()
    groups = total // GROUP_PIECES + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places.of(plan_sequences(counts, capacity))

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    numbered = (dealt.withColumn("_row", F.row_number().over(within) - 1)
                .join(starts, ["length", "_group"])
                .withColumn("_number", F.col("_start") + F.col("_row"))
                .select(*pieces.columns, "_number"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents' tokens in sequences: id_col, piece, start, length, ids, ids_crc32, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian 32-bit integers; a sequence is
    the ids of its pieces, one behind the other in the order of their offsets.
    ``ids_crc32`` is their checksum. Null ids and repeated rows are packed like any other.
    """
    pieces = cut_documents(docs, tokenizer_path, capacity, end_id, id_col, text_col)
    stored = write_table(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces")
    return place_pieces(stored, capacity, [id_col, "piece", "start", "length", "ids_crc32"])
