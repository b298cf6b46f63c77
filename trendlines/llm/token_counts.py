"""Counting tokens without encoding most of the text.

For a word vocabulary (lower-cased words that end in a mark, white space
dropped) the library's tokenizer is asked once, on the driver, which vocabulary
strings encode alone as one token. In the texts those words count as one; only
the other words are merged, by a library that does this faster for single words,
and a worker remembers their counts. Texts that hold a special token's string are
left to the tokenizer as a whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlines.llm.byte_bpe import byte_characters
from trendlines.llm.texts import map_texts

# Counted words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 500_000
# str.split() also splits at these separators, which the vocabulary's pattern takes as signs.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Lower-cased, this letter becomes two, which may combine with a mark behind them in another way.
DOTTED_I = "\u0130"
# Libraries know different versions of Unicode, so they may disagree on the kind of a code point that
# was long without one. Nearly all of these, and few other letters, lie beyond the first 65,536.
UNSETTLED = re.compile("[{}\U00010000-\U0010ffff]".format(
    "".join(re.escape(c) for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Cn")))


def split_pattern(config: dict) -> str:
    """The pattern that finds words, if the tokenizer works as this module expects."""
    steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
    splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"] \
            or not splits[0]["invert"] or splits[0]["behavior"] != "Removed":
        raise ValueError("the tokenizer does not drop white space between lower-cased words")
    return splits[0]["pattern"]["Regex"]


def single_token_words(tokenizer_json: str) -> frozenset[str]:
    """The words that the tokenizer, asked for each alone, gives as exactly one token."""
    from tokenizers import Tokenizer

    config = json.loads(tokenizer_json)
    end = config["model"]["end_of_word_suffix"]
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"] for t in config["added_tokens"]}
    words = []
    for piece in config["model"]["vocab"]:
        if piece.endswith(end) and piece not in special:
            try:
                words.append(bytes(byte_of[c] for c in piece.removesuffix(end)).decode())
            except UnicodeDecodeError:  # a part of a character is never a word
                continue
    found = Tokenizer.from_str(tokenizer_json).encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, found) if len(e.ids) == 1)


def word_merger(config: dict) -> Callable[[str], list[int]]:
    """Merges a word with a space behind it as the tokenizer merges the word.

    The space stands for the mark at the end of a word. It joins the last byte before
    any other merge, and the merges follow in their order.
    """
    import tiktoken

    end, characters = config["model"]["end_of_word_suffix"], byte_characters()
    byte_of = {c: bytes([b]) for b, c in enumerate(characters)}
    merged = ["".join(pair).replace(" ", "") for pair in config["model"]["merges"]]
    ranks: dict[bytes, int] = {}
    for piece in [*(c + end for c in characters), *characters, *merged]:
        text = b"".join(map(byte_of.__getitem__, piece.removesuffix(end)))
        ranks.setdefault(text + b" " if piece.endswith(end) else text, len(ranks))
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Counter:
    def __init__(self, tokenizer_json: str, single: frozenset[str]) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        config = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"] for t in config["added_tokens"]]
        self.find = regex.compile(split_pattern(config)).findall
        self.merge = word_merger(config)
        self.single = single
        self.known: dict[str, int] = {}

    def _library_counts(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _count_word(self, word: str) -> int:
        if word in self.single:
            return 1
        # A word of the vocabulary that the tokenizer's merges don't reach looks like one token here.
        n = len(self.merge(word + " "))
        return n if n > 1 else self._library_counts([word])[0]

    def _learn(self, chunks: set[str]) -> None:
        """Count the tokens of chunks without white space."""
        # A chunk with unsettled characters is split by the library itself.
        unsettled = [c for c in chunks if not c.isascii() and UNSETTLED.search(c)]
        self.known.update(zip(unsettled, self._library_counts(unsettled)))
        for chunk in chunks.difference(unsettled):
            self.known[chunk] = sum(map(self._count_word, self.find(chunk)))

    def count(self, texts: list[str]) -> list[int]:
        split = [self._chunks(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        if new := set().union(*filter(None, split)).difference(self.known):
            self._learn(new)
        get = self.known.__getitem__
        return [self._library_counts([t])[0] if chunks is None
                else sum(map(get, chunks)) for t, chunks in zip(texts, split)]

    def _chunks(self, text: str) -> list[str] | None:
        """Lower-cased chunks between white space; None where only the library can tell."""
        if any(s in text for s in self.special) or any(s in text for s in SEPARATORS) or DOTTED_I in text:
            return None
        if not text.isascii():
            # Letters are lower-cased one by one, so a final sigma is no case of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().split()


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str, single: frozenset[str]) -> Counter:
    return Counter(tokenizer_json, single)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every whole text: id_col, n_bytes, n_tokens, over_limit.

    The counts are those of the library without added special tokens. Null and
    empty texts have no tokens. Repeated rows give repeated rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    single = single_token_words(tokenizer_json)

    def start():
        counter = _counter(tokenizer_json, single)
        return lambda texts: [[len(t) if t.isascii() else len(t.encode()) for t in texts], counter.count(texts)]

    return (map_texts(docs, start, "n_bytes bigint, n_tokens bigint", id_col, text_col)
            .withColumn("over_limit", F.col("n_tokens") > limit))
