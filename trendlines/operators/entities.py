"""Splitting posts into the entities the counters work on.

Each post row gives one author row, one row per hashtag token, one row per
mention token and one (author, mention) link row per mention token. Repeated
deliveries and repeats within a text all give rows: nothing is deduplicated
here. Every function takes and returns DataFrames, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlines.functions import text as tx


def tokenize(posts: DataFrame, text: str = "text") -> DataFrame:
    """One row per token: post_id, received_at, pos (0-based), token."""
    return posts.select(
        "post_id", "received_at",
        F.posexplode(tx.split_tokens(text)).alias("pos", "token"),
    ).select("post_id", "received_at", F.col("pos").cast("int").alias("pos"), "token")


def extract_hashtags(posts: DataFrame, ts: str = "created_at") -> DataFrame:
    """One row per hashtag occurrence: post_id, ts, hashtag (upper-cased)."""
    return posts.select(
        "post_id", F.col(ts).alias("ts"),
        F.explode(tx.hashtags_of("text")).alias("hashtag"),
    )


def extract_mentions(posts: DataFrame, ts: str = "created_at") -> DataFrame:
    """One row per mention: post_id, ts, mention (case kept)."""
    return posts.select(
        "post_id", F.col(ts).alias("ts"),
        F.explode(tx.mentions_of("text")).alias("mention"),
    )


def extract_links(posts: DataFrame, author: str = "username") -> DataFrame:
    """One (author, mention) row per mention: post_id, username, mention."""
    return posts.select(
        "post_id", F.col(author).alias("username"),
        F.explode(tx.mentions_of("text")).alias("mention"),
    )


def extract_authors(posts: DataFrame, ts: str = "created_at") -> DataFrame:
    """Exactly one row per post row: post_id, username, ts."""
    return posts.select("post_id", "username", F.col(ts).alias("ts"))


def post_entities(posts: DataFrame, ts: str = "created_at") -> DataFrame:
    """All four entity kinds from a single pass over the posts.

    Columns: kind ('author', 'hashtag', 'mention' or 'link'), post_id, ts,
    value, target (the mentioned handle for links, else null). The text is
    tokenized once per row and one generator emits every entity of the row.
    """
    # The token array is projected before the generator, which reads it three
    # times: inside one generator expression each use would split the text again.
    # A null text has no tokens; an empty array keeps the author row.
    split = posts.select(
        "post_id", F.col(ts).alias("ts"), "username",
        F.coalesce(tx.split_tokens("text"), F.array().cast("array<string>")).alias("_tokens"))
    tokens = F.col("_tokens")
    hashtags = F.transform(
        F.filter(tokens, lambda t: t.startswith(tx.HASHTAG_MARK)),
        lambda t: F.struct(F.lit("hashtag").alias("kind"), tx.hashtag_key(t).alias("value"),
                           F.lit(None).cast("string").alias("target")))
    mention_tokens = F.filter(tokens, lambda t: t.startswith(tx.MENTION_MARK))
    mentions = F.transform(
        mention_tokens,
        lambda t: F.struct(F.lit("mention").alias("kind"), tx.mention_key(t).alias("value"),
                           F.lit(None).cast("string").alias("target")))
    links = F.transform(
        mention_tokens,
        lambda t: F.struct(F.lit("link").alias("kind"), F.col("username").alias("value"),
                           tx.mention_key(t).alias("target")))
    author = F.array(F.struct(F.lit("author").alias("kind"), F.col("username").alias("value"),
                              F.lit(None).cast("string").alias("target")))
    everything = F.concat(author, hashtags, mentions, links)
    return (split
            .select("post_id", "ts", F.inline(everything))
            .select("kind", "post_id", "ts", "value", "target"))
