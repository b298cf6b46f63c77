"""Who drives the trending hashtags: their authors within each ranked window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.functions import text as tx
from trendlines.functions.timefmt import MICROS, floor_to
from trendlines.plans.duck_sql import HASHTAG_KEY
from trendlines.plans.hashtags import TREND_SLIDE_S, TRENDING_HASHTAGS_SQL, rank_trending_hashtags
from trendlines.plans.posts import TOKENS_SQL
from trendlines.session import materialize, use_utc
from trendlines.sources.tables import read_posts

# Slots of ranked hashtags that are sent to every task at most; more are joined by a shuffle.
BROADCAST_SLOTS = 200_000


def drivers(posts: DataFrame, ranked: DataFrame, slide_s: int = TREND_SLIDE_S) -> DataFrame:
    """The ranked hashtags with their authors: authors, top_author, top_author_count.

    ``ranked`` has window_minutes, window_end, rank, hashtag and count, from the same
    posts. Only authors of ranked hashtags are counted, and only in the slots
    of ranked windows: the posts are filtered by these before anything is
    shuffled, then counted by slot, and only the counts are copied to the windows that overlap.
    """
    slots = F.explode(F.sequence(F.lit(1), (F.col("window_minutes") * 60 / slide_s).cast("int")))
    windows = materialize(ranked.select("*", slots.alias("i"))
                          .select(*ranked.columns, (F.unix_micros("window_end") - F.col("i") * F.lit(slide_s * MICROS)).alias("slot_us")))
    wanted = materialize(windows.select("hashtag", "slot_us").distinct())
    if wanted.count() <= BROADCAST_SLOTS:
        wanted = F.broadcast(wanted)
    used = posts.select("username", floor_to("created_at", slide_s).alias("slot_us"), F.explode(tx.hashtags_of("text")).alias("hashtag"))
    by_author = (used.join(wanted, ["hashtag", "slot_us"], "left_semi")
                 .groupBy("hashtag", "slot_us", "username").agg(F.count(F.lit(1)).alias("uses")))
    in_window = (by_author.join(windows, ["hashtag", "slot_us"])
                 .groupBy(*ranked.columns, "username").agg(F.sum("uses").alias("uses")))
    top = F.min(F.struct((-F.col("uses")).alias("less"), "username"))
    return (in_window.groupBy(*ranked.columns).agg(F.count(F.lit(1)).alias("authors"), top.alias("top"))
            .select(*ranked.columns, "authors", F.col("top.username").alias("top_author"), (-F.col("top.less")).alias("top_author_count")))


def trend_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How many authors used each trending hashtag in its window, and who used it most."""
    use_utc(spark)
    posts = read_posts(spark, folder)
    return drivers(posts, materialize(rank_trending_hashtags(posts)))


TREND_DRIVERS_SQL = TOKENS_SQL + f"""
, used AS (
  SELECT username, epoch_us(created_at) // 60000000 AS minute, {HASHTAG_KEY} AS hashtag
  FROM tokens WHERE starts_with(token, '#')
), by_author AS (
  SELECT t.*, username, count(*) AS uses
  FROM ({TRENDING_HASHTAGS_SQL}) t JOIN used u
    ON u.hashtag = t.hashtag AND u.minute * 60 < epoch(window_end)
   AND u.minute * 60 >= epoch(window_end) - window_minutes * 60
  GROUP BY ALL
)
SELECT window_minutes, window_end, rank, hashtag, count, count(*) AS authors,
       first(username ORDER BY uses DESC, username) AS top_author, max(uses)::BIGINT AS top_author_count
FROM by_author GROUP BY window_minutes, window_end, rank, hashtag, count
"""
