"""Credentials in source code and configuration, found by lexing assignments.

A text is read as names, assignment signs and values: quoted literals, bare
values of configuration lines, names defined earlier and sums of these. Constants
are carried forward, so a key put together from parts is traced to the literals
that it came from. A literal is a credential if the name it ends up in is a
sensitive one and the value looks like no placeholder. Well-known forms (words
such as ``token`` with a value, access keys, long hexadecimal runs) are
listed too, wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from trendlines.llm.texts import map_texts

# Forms that count without an assignment: kind, pattern, and the group whose length counts with its minimum.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)

# A declared type, such as str, Optional[str] or string | null, before an equals sign and a value.
# Without a blank before the sign a quoted value must follow, as encoded values may end in that sign.
_one_type = r"""[A-Za-z_][\w.]*+(?:[<\[][\w.,|?<>\[\] \t]*+)?+\??+"""
_type = rf"""[ \t]*+{_one_type}(?:[ \t]*+[|&][ \t]*+{_one_type})*+(?=[ \t]++=[ \t]*+["'\w$]|=[ \t]*+["']\w)[ \t]*+"""
# One assignment: a name, perhaps quoted, perhaps a type, and a sign. Names start where no longer name does.
_target = re.compile(rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'\]]{{0,2}}+[ \t]*+(?::{_type}=|:=|=>|[:=])(?!=)[ \t]*+""")
# One part of a value: a quoted literal, a reference to a variable, or a bare word.
_part = re.compile(r"""(?:[rbuf]?"([^"\n\\]*+(?:\\.[^"\n\\]*+)*+)"|[rbuf]?'([^'\n\\]*+(?:\\.[^'\n\\]*+)*+)'|\$\{?([A-Za-z_]\w*+)\}?|([^\s"'`,;(){}\[\]<>+]++))""")
_plus = re.compile(r"[ \t]*+\+[ \t]*+")
_words = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How strongly a word in a name speaks for a credential.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8, "signature": 0.5, "private": 0.5, "key": 0.5, "access": 0.3,
             "api": 0.4, "encryption": 0.4, "signing": 0.4, "client": 0.2, "session": 0.3}
# Words that make a name speak of something about a credential.
HARMLESS = {"count", "length", "len", "size", "type", "name", "file", "path", "url", "uri", "field", "label", "public", "limit", "max", "min", "expiry", "ttl", "id", "index"}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|-+|changeme|change[_-]me|example|placeholder|your[_-].*|my[_-].*|null|none|true|false|test|todo|secret|password|token)$")
THRESHOLD = 0.5
# Characters of a value that are compared with placeholders; none of these is longer up to where anything may follow.
HEAD = 40


class Value:
    """A literal of a text, or a sum of such and of earlier values, which it refers to and never copies."""

    __slots__ = ("parts", "start", "end", "length", "head", "spaced", "score", "_text", "_shares")

    def __init__(self, parts: list[Value], text: str = "", start: int = 0, end: int = 0) -> None:
        self.parts, self._text, self.start, self.end = parts, text, start, end
        self.score = 0.0  # of the most sensitive name that it ends up in
        self.length = min(sum(p.length for p in parts), 1e300) if parts else len(text)
        self.head = "".join(p.head for p in parts)[:HEAD] if parts else text[:HEAD]
        self.spaced = any(p.spaced for p in parts) if parts else " " in text.strip()
        # A sum's shares are made at once from those of its parts, so that no chain of sums is long.
        self._shares = self._mixed() if parts else None

    def _mixed(self) -> dict[str, float]:
        mixed: dict[str, float] = {}
        for part in self.parts if self.length else []:
            for character, share in part.shares.items():
                mixed[character] = mixed.get(character, 0.0) + share * (part.length / self.length)
        total = sum(mixed.values())  # above 1 where lengths are cut to what a number holds
        return {c: share / total for c, share in mixed.items()}

    @property
    def shares(self) -> dict[str, float]:
        """How much of the value each character makes up."""
        if self._shares is None:
            self._shares = {c: n / self.length for c, n in Counter(self._text).items()}
        return self._shares


class Found(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def name_weight(name: str) -> float:
    """How sensitive a target's name is, from 0 to 1."""
    words = [w.lower() for w in _words.findall(name)]
    if HARMLESS & set(words):
        return 0.0
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in words))


def value_weight(value: Value) -> float:
    """How much a value looks like a credential: long, varied and no placeholder."""
    if value.length < 6 or value.spaced or PLACEHOLDER.match(value.head):
        return 0.0
    return min(1.0, 0.4 - sum(s * math.log2(s) for s in value.shares.values() if s) / 5)


def assignments(text: str) -> tuple[list[tuple[str, Value]], list[Value]]:
    """Names with the values assigned to them, and all values, each after its parts.

    A value may be a sum over several literals and names; a name that was
    assigned before stands for its value then. A word before a bracket is a call and no value.
    """
    constants: dict[str, Value] = {}
    found, values = [], []
    at = 0
    while target := _target.search(text, at):
        at = target.end()
        parts: list[Value] = []
        while part := _part.match(text, at):
            at = part.end()
            group = part.lastindex or 0
            value = part[group]
            if group == 3 or (group == 4 and value in constants):
                parts += [constants[value]] if value in constants else []
            elif group < 4 or not text.startswith("(", at):
                parts.append(Value([], value, *part.span(group)))
                values.append(parts[-1])
            if not (plus := _plus.match(text, at)):
                break
            at = plus.end()
        if parts := list(dict.fromkeys(parts)):  # a value added to itself has nothing new
            whole = parts[0] if len(parts) == 1 else Value(parts)
            values += [whole] if whole.parts else []
            constants[target[1]] = whole
            found.append((target[1], whole))
    return found, values


def find_credentials(text: str) -> list[Found]:
    """Credentials in one text, by place: the well-known forms and ``literal`` ones."""
    found = [Found(kind, *m.span(), 1.0) for kind, pattern, group, least in FORMS
             for m in pattern.finditer(text) if len(m[group]) >= least]
    order = {kind: i for i, (kind, *_) in enumerate(FORMS)}
    named, values = assignments(text)
    for name, value in named:
        if weight := name_weight(name):
            value.score = max(value.score, weight * value_weight(value))
    # From the last value to the first, each hands its score on to its parts.
    for value in reversed(values):
        if value.score >= THRESHOLD:
            for part in value.parts:
                part.score = max(part.score, value.score)
            if value.end > value.start:
                found.append(Found("literal", value.start, value.end, value.score))
    return sorted(found, key=lambda f: (f.start, order.get(f.kind, len(order)), f.end))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials of every whole text: id_col, found (array of kind, start, end, score).

    Places count code points, the end exclusive. Null and empty texts have an
    empty array, and repeated rows give repeated rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def apply(texts: list[str]) -> list:
        return [pa.array([[f._asdict() for f in find_credentials(t)] for t in texts], kind)]

    return map_texts(docs, lambda: apply, "found array<struct<kind:string,start:int,end:int,score:double>>", id_col, text_col)
