"""MinHash fingerprints of texts.

A fingerprint keeps, for each of several universal hash functions, the smallest
value among a text's shingles of five words. The share of functions on which two
fingerprints agree estimates the Jaccard similarity of the shingles. Similar
texts are found by joining on bands of the signature and verified on the
shingles themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlines.llm.texts import map_texts
from trendlines.operators.graph import connected_components
from trendlines.session import write_table

WORDS = 5
FUNCTIONS = 128
# Texts with 0.8 of their shingles in common agree on a whole band of the signature with a chance above 0.9999.
BANDS, BAND_FUNCTIONS = 25, 5
# Texts that share a band are compared in blocks of about so many.
BLOCK_ROWS = 2_000
# Their shingles are held in blocks of about so many, 8 bytes each.
BLOCK_SHINGLES = 4_000_000
# Signatures of texts with 0.8 of their shingles in common are at least so alike with a chance above 0.9999.
ALIKE = 0.65
# Texts of neighbouring documents are exchanged in ranges of about so many rows, or more beyond so many ranges.
RANGE_ROWS = 5_000
RANGES = 5_000
REMEMBERED_WORDS = 300_000

_rng = np.random.default_rng(20_240_601)
# Multiply-shift hashing: an odd factor and a summand for each function.
_FACTORS = _rng.integers(0, 2 ** 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SUMMANDS = _rng.integers(0, 2 ** 63, FUNCTIONS, dtype=np.uint64)
_ORDER = _rng.integers(0, 2 ** 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: str) -> np.ndarray:
    """One 64-bit hash for each run of five words; a shorter text is one shingle, an empty one none."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ hashed[i:i + len(total)]) * _ORDER[i]
        total ^= total >> np.uint64(29)
    return total


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, cut to 16 bits; zeros without shingles."""
    if not len(hashes):
        return np.zeros(FUNCTIONS, np.uint16)
    smallest = np.full(FUNCTIONS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(hashes), 2_048):  # small enough for the processor's cache
        part = hashes[at:at + 2_048]
        values = ((part * _FACTORS[:, None] + _SUMMANDS[:, None]) >> np.uint64(32)).astype(np.uint32)
        np.minimum(smallest, values.min(axis=1), out=smallest)
    return (smallest & np.uint32(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity: the share of hash functions that agree."""
    return float((a == b).mean())


def as_text(signature_: np.ndarray) -> str:
    return signature_.astype(">u2").tobytes().hex()


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its second half taken from the next document.

    The next document is the one with the next id, after the last the first;
    rows of equal id follow by text, and null ids come first. Columns: id_col,
    n_chars, edited (the edited text's SHA-256), fingerprint, edited_fingerprint,
    near_edited and near_next (0 to 1).

    Documents travel once, in ranges of neighbouring ids; the first document of
    each range is also sent to the range before it.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = rows.select("id")
    total = ids.count()
    if not total:
        cuts = []
    else:
        parts = min(total // RANGE_ROWS + 1, RANGES)
        cuts = sorted(set(ids.where("id is not null").approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    # The range of an id: how many cuts are not above it.
    limits = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>")
    span = F.when(F.col("id").isNull(), 0).otherwise(F.size(F.filter(limits, lambda c: c <= F.col("id"))))
    firsts = sorted((r["span"], r["none"], r["first"]) for r in
                    ids.groupBy(span.alias("span")).agg(F.min("id").alias("first"), F.max(F.col("id").isNull()).alias("none")).collect())
    # A range's first id is looked up among all first ids; a null id comes before all others.
    before = [firsts[i - 1][0] for i in range(len(firsts))]
    starts = [None if none else first for _, none, first in firsts]
    place = F.array_position(F.array(*[F.lit(x) for x in starts]).cast("array<bigint>"), F.col("id"))
    known = F.element_at(F.array(*[F.lit(x) for x in before]).cast("array<int>"), F.when(place > 0, place.cast("int")))
    guest: Column = F.when(F.col("id").isNotNull(), known).otherwise(F.lit(before[0] if before else None).cast("int"))
    homes = F.array_compact(F.array(F.struct(span.alias("span"), F.lit(False).alias("guest")),
                                    F.when(guest.isNotNull(), F.struct(guest.alias("span"), F.lit(True).alias("guest")))))
    dealt = (rows.select("id", "text", F.explode(homes).alias("home")).select("home.span", "home.guest", "id", "text")
             .repartition(max(1, len(firsts)), "span").sortWithinPartitions("span", "guest", "id", F.xxhash64("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[tuple] = []
        last = None  # the row before, which waits for its next document

        def add(one: tuple, text: str, mark: np.ndarray) -> None:
            _, id_, own, print_ = one
            half = len(own) // 2
            edited = own[:len(own) - half] + text[:half]
            changed = signature(shingles(edited))
            made.append((id_, len(own), hashlib.sha256(edited.encode()).hexdigest(), as_text(print_), as_text(changed), likeness(print_, changed), likeness(print_, mark)))

        def out() -> pa.RecordBatch:
            columns = list(zip(*made))
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for in_span, is_guest, id_, text in zip(*(c.to_pylist() for c in part.columns)):
                    if is_guest and (last is None or last[0] != in_span):
                        continue  # one of several rows with a range's first id; the first was used
                    mark = signature(shingles(text))
                    if last is not None:
                        add(last, text, mark)
                    last = None if is_guest else (in_span, id_, text, mark)
                if made:
                    yield out()

    names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    compared = dealt.mapInArrow(run, f"id {kind}, n_chars bigint, edited string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
    return compared.withColumnRenamed("id", id_col)


def _sketch(texts: list[str]) -> list:
    """For each text: a digest of its shingles, the signature and the hash of each band."""
    digests, signatures, bands = [], [], []
    for text in texts:
        distinct = np.unique(shingles(text))
        mark = signature(distinct)
        digests.append(xxhash.xxh3_128_hexdigest(distinct.tobytes()))
        signatures.append(mark.tobytes())
        parts = mark[:BANDS * BAND_FUNCTIONS].reshape(BANDS, BAND_FUNCTIONS)
        bands.append(np.array([xxhash.xxh64_intdigest(x.tobytes(), seed) for seed, x in enumerate(parts)], np.uint64).view(np.int64))
    return [digests, pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]


def _distinct_shingles(texts: list[str]) -> list:
    """For each text: the digest of its shingles and the shingles."""
    sets = [np.unique(shingles(text)) for text in texts]
    return [[xxhash.xxh3_128_hexdigest(x.tobytes()) for x in sets], pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))]


def linked(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between members, fewer than members, that join whatever all near pairs join.

    ``near`` gives those of some members that are near one. Each member is held
    against all that nothing has reached yet, so no pair that could join two
    groups is left out.
    """
    rest, links = np.ones(count, bool), []
    while rest.any():
        reached = [int(rest.argmax())]
        rest[reached] = False
        while reached and rest.any():
            at = reached.pop()
            others = near(at, np.flatnonzero(rest))
            rest[others] = False
            links.extend((at, other) for other in others.tolist())
            reached.extend(others.tolist())
    return links


def _pairs_of_blocks(rows: DataFrame, blocks: Column, *by: str) -> DataFrame:
    """Rows dealt to blocks within ``by``; every two blocks meet under low and high."""
    return (rows.withColumn("blocks", blocks.cast("int")).withColumn("own", F.pmod(F.xxhash64("same"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("same", *by, *[c for c in rows.columns if c not in ("same", *by)], F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _as_links(names: list[str], found: list[tuple[int, int]]) -> pa.Table:
    ends = [sorted((names[a], names[b])) for a, b in found]
    return pa.table({"src": pa.array([a for a, _ in ends], pa.string()), "dst": pa.array([b for _, b in ends], pa.string())})


def candidate_links(members: DataFrame) -> DataFrame:
    """Links between texts whose signatures are alike: src, dst.

    ``members`` is a table of same (the digest), signature and bands. Texts that
    share a band are compared by signature; a band that many share is cut into
    blocks, and every two of them meet in a task of their own.
    """
    placed = members.select("same", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = _pairs_of_blocks(placed.join(shared, "band"), F.ceil(F.col("n") / BLOCK_ROWS), "band")

    def link(rows: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, FUNCTIONS)
        return _as_links(rows["same"].to_pylist(), linked(len(marks), lambda at, rest: rest[(marks[rest] == marks[at]).mean(axis=1) >= ALIKE]))

    return (dealt.select("same", "band", "low", "high").join(members.select("same", "signature"), "same").groupBy("band", "low", "high")
            .applyInArrow(link, "src string, dst string").distinct())


def verified_links(candidates: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between texts that share enough shingles: src, dst.

    ``candidates`` only tell which texts may belong together; within such a
    cluster every pair that could join two groups is tested on its shingles. A
    cluster of many or long texts is cut into blocks that meet two by two.
    ``texts`` holds text, some of them repeated.
    """
    sets = (map_texts(texts.withColumn("id", F.lit(0)), lambda: _distinct_shingles, "same string, shingles array<bigint>", "id", "text")
            .groupBy("same").agg(F.first("shingles").alias("shingles")))
    clusters = connected_components(candidates).select(F.col("id").alias("same"), "component")
    sets = write_table(sets.join(clusters, "same"), "linked-shingles")
    sizes = sets.groupBy("component").agg(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("filled"))
    dealt = _pairs_of_blocks(sets.join(sizes, "component"), F.ceil("filled"), "component")

    def link(rows: pa.Table) -> pa.Table:
        own = [np.asarray(x.values).view(np.uint64) for x in rows["shingles"]]
        marks = np.array([signature(x) for x in own])

        def near(at: int, rest: np.ndarray) -> np.ndarray:
            alike = rest[(marks[rest] == marks[at]).mean(axis=1) >= ALIKE]
            both = np.array([len(np.intersect1d(own[at], own[x], assume_unique=True)) for x in alike], float)
            return alike[both >= threshold * (len(own[at]) + np.array([len(own[x]) for x in alike]) - both)]

        return _as_links(rows["same"].to_pylist(), linked(len(own), near))

    return dealt.select("same", "component", "shingles", "low", "high").groupBy("component", "low", "high").applyInArrow(link, "src string, dst string").distinct()


def near_copy_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of texts that share most of their shingles: id_col, component_id.

    Two texts link if the Jaccard similarity of their shingles reaches the
    threshold, at least 0.8; ``component_id`` is the smallest id that links reach.
    Texts with equal shingles, such as null and empty ones, are one member
    whatever their number. A group whose ids are all null has a null id.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), text_key.alias("text_key")).alias("row"), F.col(text_col).alias("text"))
    sketched = write_table(map_texts(rows, lambda: _sketch, "same string, signature binary, bands array<bigint>", "row", "text"), "sketches")
    # Copies are told apart by their digest alone; one of them brings the sketch.
    members = write_table(sketched.groupBy("same").agg(F.min("row.id").alias("smallest"), F.min("row.text_key").alias("text_key"),
                                                       F.first(F.struct("signature", "bands")).alias("s"))
                          .select("same", "smallest", "text_key", "s.*"), "distinct-sketches")
    found = write_table(candidate_links(members), "sketch-links")
    if found.isEmpty():
        return sketched.select(F.col("row.id").alias(id_col), "same").join(members, "same").select(id_col, F.col("smallest").alias("component_id"))
    # Only texts with a link are read again, one for each digest and its copies.
    linked = members.join(found.select(F.explode(F.array("src", "dst")).alias("same")).distinct(), "same", "left_semi")
    texts = docs.select(F.col(text_col).alias("text"), text_key.alias("text_key")).join(linked.select("text_key"), "text_key", "left_semi")
    links = write_table(verified_links(found, texts, threshold), "verified-links")
    labelled = members.select("same", "smallest", F.col("same").alias("component"))
    if not links.isEmpty():
        joined = connected_components(links).select(F.col("id").alias("same"), F.col("component").alias("found"))
        labelled = labelled.join(joined, "same", "left").select("same", "smallest", F.coalesce("found", "component").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = labelled.select("same", "component").join(smallest, "component").select("same", "component_id")
    return sketched.select(F.col("row.id").alias(id_col), "same").join(groups, "same").select(id_col, "component_id")
