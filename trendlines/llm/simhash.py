"""Near copies by SimHash fingerprints, found through deletion-variant signatures.

A fingerprint has 64 bits, each the majority of that bit in the hashes of the
text's word shingles. Two fingerprints link if few bits differ. To find all
links without comparing all pairs, a fingerprint is cut into so few segments
that one of them differs by at most one bit; every segment is indexed once for
each of its bits with that bit left out, and fingerprints that share such a
signature are verified. Within a signature's group only links that join what
is not yet joined are kept, so a group of any size gives fewer links than
members, and groups of links are then merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlines.llm.texts import map_texts
from trendlines.operators.graph import connected_components
from trendlines.session import write_table

BITS = 64
SEED = 42


def fingerprint(text: str, words: int) -> int:
    """SimHash of the text's shingles of ``words`` words, as a signed 64-bit integer.

    Letters A to Z are lower-cased and words stand between ASCII white space.
    A text with fewer words is one shingle; one without words gives zero.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    size = min(words, len(tokens))
    begins = np.concatenate(([0], ends[:-1] + 1))[:len(tokens) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins.tolist(), ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One fingerprint for every row: id_col, fingerprint (bigint). Null texts count as empty."""
    return map_texts(docs, lambda: lambda texts: [pa.array([fingerprint(t, words) for t in texts], pa.int64())],
                     "fingerprint bigint", id_col, text_col)


def signatures(prints: DataFrame, distance: int) -> DataFrame:
    """One-wildcard segment variants: signature, bit, fingerprint.

    ``distance`` differing bits over ``distance // 2 + 1`` segments leave one
    segment with at most one. ``bit`` is the bit left out of it.
    """
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        mask = (1 << high) - (1 << low)
        for bit in range(low, high):
            kept = mask & ~(1 << bit)
            signed = kept - (1 << BITS) if kept >> (BITS - 1) else kept
            variants.append(F.struct(F.lit(bit).alias("bit"), F.lit(low).alias("segment"), F.lit(signed).alias("kept")))
    spread = prints.select("fingerprint", F.explode(F.array(*variants)).alias("v"))
    return spread.select(F.xxhash64(F.col("v.bit"), F.col("v.segment"), F.col("fingerprint").bitwiseAND(F.col("v.kept"))).alias("signature"),
                         F.col("v.bit").alias("bit"), F.when(F.col("v.bit") == F.col("v.segment"), True).otherwise(False).alias("first"),
                         "fingerprint")


def spanning_links(members: np.ndarray, distance: int, bit: int, first: bool) -> list[tuple[int, int]]:
    """Links that join all members of one signature that verified pairs join.

    Members equal in the whole segment meet in each of its signatures; only the
    segment's first signature links them, the others link across their own bit.
    Every member leaves the search once it is reached.
    """
    rest, links = members, []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            differs = rest ^ at
            near = np.bitwise_count(differs) <= distance
            if not first:
                near &= (differs >> np.uint64(bit)) & np.uint64(1) == 1
            found = rest[near]
            links += [(int(at), int(x)) for x in found]
            reached.extend(found)
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links among distinct fingerprints that join all within ``distance`` bits: src, dst."""
    grouped = signatures(prints, distance)
    dealt = grouped.repartition(F.col("signature")).sortWithinPartitions("signature", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the columns of the signature that a batch may have cut

        def link(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            signature, bit, first, value = columns
            starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            ends = np.append(starts[1:], len(signature))
            several = ends - starts > 1
            links: list[tuple[int, int]] = []
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                links += spanning_links(value[a:b].view(np.uint64), distance, int(bit[a]), bool(first[a]))
            made = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(made[:, 0]), pa.array(made[:, 1])], names=["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut == 0 and held and held[0][0][-1] == columns[0][-1]:
                held.append(columns)
                continue
            yield link(tuple(np.concatenate(x) for x in zip(*held, tuple(c[:cut] for c in columns))))
            held = [tuple(c[cut:] for c in columns)]
        if held:
            yield link(tuple(np.concatenate(x) for x in zip(*held)))

    found = dealt.select("signature", "bit", "first", "fingerprint").mapInArrow(run, "src bigint, dst bigint")
    return found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def label_components(prints: DataFrame, distance: int = 3, id_col: str = "doc_id") -> DataFrame:
    """The smallest id that links reach from each fingerprint: fingerprint, component_id.

    ``prints`` holds id_col and fingerprint and is read several times, so it
    should be a table. Rows with equal fingerprints are one member, whatever
    their number. A component whose ids are all null has a null id.
    """
    members = write_table(prints.groupBy("fingerprint").agg(F.min(id_col).alias("smallest")), "fingerprints")
    links = write_table(near_links(members.select("fingerprint"), distance), "fingerprint-links")
    if links.isEmpty():
        return members.select("fingerprint", F.col("smallest").alias("component_id"))
    joined = connected_components(links).select(F.col("id").alias("fingerprint"), "component")
    labelled = members.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return labelled.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")


def near_copy_groups(docs: DataFrame, words: int = 3, distance: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's fingerprint and group: id_col, fingerprint, component_id (its smallest id)."""
    prints = write_table(fingerprints(docs, words, id_col, text_col), "document-fingerprints")
    return prints.join(label_components(prints, distance, id_col), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, distance: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row kept of each group of near copies, all columns as they were.

    The row with the smallest id stays; among rows with that id, one of those
    with the smallest text. Texts without words are copies of each other.
    """
    # The row's id and text stand for it, as two hashes, so that texts are not carried along.
    key = [F.xxhash64(id_col, text_col), F.xxhash64(F.lit(1), text_col, id_col)]
    keyed = docs.select(F.struct(F.col(id_col).isNull().alias("absent"), F.col(id_col).alias("id"), key[0].alias("a"), key[1].alias("b")).alias("row"),
                        F.col(text_col).alias("text"))
    prints = write_table(fingerprints(keyed, words, "row", "text"), "document-fingerprints")
    groups = label_components(prints, distance, "row").groupBy("component_id").count()
    kept = groups.select(F.col("component_id.a").alias("_a"), F.col("component_id.b").alias("_b"))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), key[0].alias("_a"), key[1].alias("_b"))
    # Repeated rows are equal in id and text, so either may stay.
    return whole.join(kept, ["_a", "_b"]).groupBy("_a", "_b").agg(F.first("doc").alias("doc")).select("doc.*")
