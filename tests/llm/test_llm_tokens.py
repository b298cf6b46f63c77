"""Encodings and counts equal those of the public tokenizer libraries, and ids decode to the text."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from trendlines.llm import byte_bpe, token_counts
from trendlines.llm.texts import tokenizer_file

RANKS = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["the", " The", "don't", "'S", " ", "  ", "\n\n", "\t", "ß", "Σας ΣΑΣ", "é", "中文", "١٢", "123456", "\U0001F600", "\x00", "\x1c",
             " ", " ", "İ", "...", "<|endoftext|>", "<|startoftext|>", "{x}", "_", "Ünïcode", "K", "​"]
    return [None, "", " ", "a" * 3_000, *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300))]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns may have the names that results use.
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())] + [(None, "no id", "x", 1), (5, texts()[5], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=RANKS, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts()[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text), text
        assert bytes(r["decoded"]) == text.encode()


def test_words_that_merging_does_not_reach_are_still_one_token():
    # "abc" is in the vocabulary, but neither "ab" nor "bc" is.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}
    codec = byte_bpe._codec(*byte_bpe._model(ranks, byte_bpe.SPLIT))
    assert codec.encode("abc") == (256).to_bytes(4, "little")
    assert len(codec.encode("abcd")) == 16
    with pytest.raises(ValueError):
        byte_bpe.build_model({b"a": 0})


def test_new_words_of_many_texts_are_encoded_by_one_call(monkeypatch):
    codec = byte_bpe.Codec(byte_bpe.build_model(RANKS), np.array(sorted(RANKS.values()), np.int32), byte_bpe.SPLIT)
    made = [f"text {i} has word{i}s of its own" for i in range(200)]
    want = [codec.encode(t) for t in made]
    calls = []

    class Counted:
        def encode(self, words, **options):
            calls.append(len(words))
            return pieces.encode(words, **options)

    pieces, codec.pieces, codec.known = codec.pieces, Counted(), {}
    assert codec.encode_all(made) == want
    assert len(calls) == 1
    # Neither the size of a portion nor forgetting words changes the ids.
    monkeypatch.setattr(byte_bpe, "PORTION_CHARS", 100)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 10)
    codec.known = {}
    assert codec.encode_all(made) == want
    assert len(calls) > 50


def test_decoding_keeps_nulls_and_refuses_unknown_ids():
    codec = byte_bpe._codec(*byte_bpe._model(RANKS, byte_bpe.SPLIT))
    ids = [None, [], [RANKS[b"a"], RANKS[b"\xff"]], None, [RANKS[b"b"]]]
    decoded = codec.decode(pa.array(ids, pa.list_(pa.int32())).slice(1))
    assert decoded.to_pylist() == [b"", b"a\xff", None, b"b"]
    for unknown in (len(RANKS), -1, None):
        with pytest.raises(ValueError):
            codec.decode(pa.array([[unknown]], pa.list_(pa.int32())))


def test_counts_equal_the_library(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path, limit=20).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts()[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len(text.encode()), n > 20), text


def test_counts_of_rare_characters_equal_the_library():
    # Made-up words around code points from everywhere, and around a letter that combines anew when lower-cased.
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        config = f.read()
    counter = token_counts.Counter(config, token_counts.single_token_words(config))
    points = [*range(0x80, 0xD800, 7), *range(0x0580, 0x0590), *range(0xE000, 0x110000, 211), 0x32808, 0x3285C, 0x32988]
    made = [f"1{chr(x)}." for x in points] + [f"x\u0130{chr(x)}y z" for x in range(0x300, 0x370)]
    want = [len(e.ids) for e in library.encode_batch(made, add_special_tokens=False)]
    assert counter.count(made) == want


def test_words_are_counted_without_the_tokenizer_as_it_would():
    # Made-up words from pieces of the vocabulary; the last one is in it, but no merge leads there.
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        config = json.load(f)
    vocabulary = config["model"]["vocab"]
    vocabulary |= {"xqj</w>": 60_000, "zxqj</w>": 60_001}
    config["model"]["merges"].append(["z", "xqj</w>"])
    rng = random.Random(4)
    pieces = [p for p in (p.removesuffix("</w>") for p in vocabulary) if p.isascii() and p.isalpha()]
    words = ["".join(rng.choices(pieces, k=rng.randrange(1, 5))).lower() for _ in range(5_000)] + ["zxqj"]
    changed = json.dumps(config)
    want = [len(e.ids) for e in Tokenizer.from_str(changed).encode_batch(words, add_special_tokens=False)]
    assert want[-1] > 1
    counter = token_counts.Counter(changed, token_counts.single_token_words(changed))
    asked = []

    class Noted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    library, counter.tokenizer = counter.tokenizer, Noted()
    assert counter.count(words) == want
    assert set(asked) == {"zxqj"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(docs, RANKS).count() == 0
    assert token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
