"""Comparing the rankings that running counters sent with a recount from the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.plans import hashtags, updates, users
from trendlines.session import use_utc
from trendlines.sources.tables import read_posts, read_rank_updates

ENTRY = ["chain", "window_s", "window_end", "obj"]


def recount(posts: DataFrame) -> DataFrame:
    """The rankings of all chains from the posts, in the columns of the sent ones."""
    def chain(ranked: DataFrame, name: str, window_s: F.Column, key: str) -> DataFrame:
        return ranked.select(F.lit(name).alias("chain"), window_s.cast("int").alias("window_s"), "window_end", F.col(key).alias("obj"), "rank", "count")

    users_s = F.lit(users.USER_WINDOW_S)
    return (chain(hashtags.rank_trending_hashtags(posts), "hashtags", F.col("window_minutes") * 60, "hashtag")
            .unionByName(chain(users.rank_authors(posts), "users", users_s, "username"))
            .unionByName(chain(users.rank_mentions(posts), "mentions", users_s, "mention")))


def compare_rankings(sent: DataFrame, recounted: DataFrame) -> DataFrame:
    """Every entry of either side with its rank and count in both, null where a side doesn't rank it."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*ENTRY, F.col("rank").alias(f"{name}_rank"), F.col("count").alias(f"{name}_count"))

    return (side(sent, "sent").join(side(recounted, "recounted"), ENTRY, "full")
            .select(*ENTRY, "sent_rank", "sent_count", "recounted_rank", "recounted_count"))


def reconcile_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The rankers' total rankings beside those recounted from the posts."""
    use_utc(spark)
    return compare_rankings(updates.rank_totals(read_rank_updates(spark, folder)), recount(read_posts(spark, folder)))


RECONCILE_RANKINGS_SQL = f"""
WITH sent AS ({updates.TOTAL_RANKINGS_SQL}),
recounted AS (
  SELECT 'hashtags' AS chain, window_minutes * 60 AS window_s, window_end, hashtag AS obj, rank, count FROM ({hashtags.TRENDING_HASHTAGS_SQL})
  UNION ALL SELECT 'users', 9, window_end, username, rank, count FROM ({users.MOST_ACTIVE_USERS_SQL})
  UNION ALL SELECT 'mentions', 9, window_end, mention, rank, count FROM ({users.MOST_MENTIONED_USERS_SQL})
)
SELECT chain, window_s, window_end, obj, s.rank AS sent_rank, s.count AS sent_count, r.rank AS recounted_rank, r.count AS recounted_count
FROM sent s FULL JOIN recounted r USING (chain, window_s, window_end, obj)
"""
