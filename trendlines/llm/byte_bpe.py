"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written directly from a vocabulary of byte strings and ranks:
each byte is mapped to one printable character, a piece's score is its
negative rank, and the text is not normalised, so that merging by best score
is merging by lowest rank. Texts are split by the vocabulary's pattern and each
match is encoded on its own; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlines.llm.texts import map_texts

# How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 300_000

# Characters of texts that are split together; bounds the memory for their words.
PORTION_CHARS = 1_000_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file with one base64 string and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece number n is the n-th lowest rank."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
    chars = byte_characters()
    model = pb.ModelProto()
    for text, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(chars[b] for b in text), score=-rank,
                         type=pb.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unknown>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to ids, packed as 32-bit integers, and decodes them."""

    def __init__(self, model: bytes, ids: np.ndarray, pattern: str) -> None:
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = ids
        self.find = regex.compile(pattern).findall
        self.to_char = dict(enumerate(byte_characters()))
        byte_of = {c: b for b, c in self.to_char.items()}
        names = [self.pieces.id_to_piece(i) for i in range(len(ids))]
        bytes_of = [bytes(byte_of[c] for c in name) for name in names]
        self.vocabulary = pa.array(ids), pa.array(bytes_of, pa.binary())
        # A match that is itself in the vocabulary is one token, also where merging would not reach it.
        alone = self.pieces.encode(names, num_threads=1)
        self.whole = {bytes_of[i]: ids[i].tobytes() for i, got in enumerate(alone) if got != [i]}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        return [ids for portion in _portions(texts) for ids in self._encode_portion(portion)]

    def _encode_portion(self, texts: list[str]) -> list[bytes]:
        words = [self.find(t) for t in texts]
        new = set().union(*words).difference(self.known)
        if new and len(self.known) > REMEMBERED_WORDS:
            self.known = {}
            new = set().union(*words)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: list[str]) -> None:
        # One call for many words: starting the model's encoder costs more than encoding a text's new words.
        raw = [w.encode() for w in words]
        found = self.pieces.encode([b.decode("latin-1").translate(self.to_char) for b in raw], num_threads=1)
        packed = self.ids[np.fromiter(itertools.chain.from_iterable(found), np.int32)].tobytes()
        start = 0
        for word, b, at in zip(words, raw, found):
            end = start + 4 * len(at)
            self.known[word] = self.whole.get(b) or packed[start:end]
            start = end

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        numbers, bytes_of = self.vocabulary
        at = pc.index_in(ids.flatten(), numbers)
        if at.null_count:
            raise ValueError("ids outside the vocabulary")
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), bytes_of.take(at), mask=ids.is_null())
        return pc.binary_join(tokens, b"")


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts of at most PORTION_CHARS together; a longer text is a portion of its own."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > PORTION_CHARS:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


@functools.lru_cache(maxsize=2)
def _codec(model: bytes, ids: bytes, pattern: str) -> Codec:
    return Codec(model, np.frombuffer(ids, np.int32), pattern)


def _model(ranks: dict[bytes, int], pattern: str) -> tuple[bytes, bytes, str]:
    return build_model(ranks), np.array(sorted(ranks.values()), np.int32).tobytes(), pattern


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: id_col, ids (array of int).

    Null and empty texts give an empty array. Repeated rows give repeated rows.
    """
    model = _model(ranks, pattern)

    def start():
        codec = _codec(*model)

        def apply(texts: list[str]) -> list:
            packed = codec.encode_all(texts)
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int64)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)]
        return apply

    return map_texts(docs, start, "ids array<int>", id_col, text_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT,
           id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: id_col, ids_col, decoded (binary).

    A null array gives null; an id outside the vocabulary is an error.
    """
    model = _model(ranks, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, codec.decode(part.column(1))],
                                                 names=[id_col, ids_col, "decoded"])

    source = encoded.select(id_col, ids_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"{id_col} {kind}, {ids_col} array<int>, decoded binary")


def ids_digest(ids: str) -> F.Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256)
