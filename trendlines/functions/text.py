"""Column expressions that split post texts into tokens and classify them.

Rules:
- A text is stripped of leading and trailing characters whose code is at most
  U+0020 (control characters included), then split on runs of space, tab,
  newline, vertical tab, form feed and carriage return. No other character
  splits: a no-break space stays inside its token.
- A hashtag is a token whose first character is '#' (U+0023 only). The key is
  the rest of the token, upper-cased by full Unicode rules ('ß' gives 'SS');
  punctuation and further '#' stay.
- A mention is a token whose first character is '@'. The key is the rest of
  the token with its case and punctuation kept.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a text: every code point up to U+0020.
STRIPPED = "".join(map(chr, range(0x21)))
# Characters that separate tokens: space, tab, newline, vertical tab, form feed, CR.
SPLIT_PATTERN = r"[ \t\n\x0B\f\r]+"

HASHTAG_MARK = "#"
MENTION_MARK = "@"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text: str | Column) -> Column:
    """The text without leading and trailing characters up to U+0020."""
    return F.btrim(_col(text), F.lit(STRIPPED))


def split_tokens(text: str | Column) -> Column:
    """Array of the tokens of a text; null for a null text, [''] for a blank one."""
    return F.split(strip_text(text), SPLIT_PATTERN, -1)


def is_hashtag(token: str | Column) -> Column:
    return _col(token).startswith(HASHTAG_MARK)


def is_mention(token: str | Column) -> Column:
    return _col(token).startswith(MENTION_MARK)


def _rest(token: Column) -> Column:
    # Everything after the first character; substr counts code points.
    return F.substring(token, 2, 2147483647)


def hashtag_key(token: str | Column) -> Column:
    """The counting key of a hashtag token: the rest of it, upper-cased."""
    return F.upper(_rest(_col(token)))


def mention_key(token: str | Column) -> Column:
    """The counting key of a mention token: the rest of it, case kept."""
    return _rest(_col(token))


def hashtags_of(text: str | Column) -> Column:
    """Array of the hashtag keys of a text, in text order, repeats kept."""
    tokens = F.filter(split_tokens(text), lambda t: t.startswith(HASHTAG_MARK))
    return F.transform(tokens, lambda t: F.upper(_rest(t)))


def mentions_of(text: str | Column) -> Column:
    """Array of the mention keys of a text, in text order, repeats kept."""
    tokens = F.filter(split_tokens(text), lambda t: t.startswith(MENTION_MARK))
    return F.transform(tokens, _rest)
