"""Tokenizing random texts equals a plain-Python reading of the rules (texts are generated)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlines.operators import entities

ALPHABET = list("ab#@,:()ßéﬁ") + [" ", "  ", "\t", "\n", "\x0b", "\f", "\r", "\x01", "\xa0", "＃", "　"]
STRIP = "".join(chr(i) for i in range(0x21))
SPLIT = re.compile(r"[ \t\n\x0b\f\r]+")


def tokens(text):
    if text is None:
        return []
    return SPLIT.split(text.strip(STRIP))


def hashtags(text):
    return [t[1:].upper() for t in tokens(text) if t.startswith("#")]


def mentions(text):
    return [t[1:] for t in tokens(text) if t.startswith("@")]


texts = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join)),
                 min_size=100, max_size=300)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokens_hashtags_and_mentions_match_the_rules(spark, batch):
    rows = [(i, "u", t) for i, t in enumerate(batch)]
    posts = (spark.createDataFrame(rows, "post_id long, username string, text string")
             .selectExpr("*", "timestamp'2024-01-01 00:00:00' AS created_at",
                         "timestamp'2024-01-01 00:00:00' AS received_at"))
    got_tokens, got_tags, got_mentions = {}, {}, {}
    for r in entities.tokenize(posts).collect():
        got_tokens.setdefault(r["post_id"], []).append((r["pos"], r["token"]))
    for r in entities.extract_hashtags(posts).collect():
        got_tags.setdefault(r["post_id"], []).append(r["hashtag"])
    for r in entities.extract_mentions(posts).collect():
        got_mentions.setdefault(r["post_id"], []).append(r["mention"])
    for i, text in enumerate(batch):
        assert [t for _, t in sorted(got_tokens.get(i, []))] == tokens(text), repr(text)
        assert sorted(got_tags.get(i, [])) == sorted(hashtags(text)), repr(text)
        assert sorted(got_mentions.get(i, [])) == sorted(mentions(text)), repr(text)
