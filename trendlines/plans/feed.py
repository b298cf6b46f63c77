"""Jobs from the raw feed lines: triage, ingest, and leaderboards straight from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlines.plans import hashtags, users
from trendlines.session import use_utc, write_table
from trendlines.sources import feed
from trendlines.sources.tables import read_feed_lines


def feed_line_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line classified as a status, a notice kind, incomplete or malformed."""
    return feed.triage(read_feed_lines(spark, folder))


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The statuses of the feed parsed into posts."""
    use_utc(spark)
    return feed.feed_posts(read_feed_lines(spark, folder))


def feed_trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 hashtags over 5, 10 and 20 minute windows, straight from the feed."""
    use_utc(spark)
    posts = feed.as_counting_posts(feed.feed_posts(read_feed_lines(spark, folder)))
    return hashtags.rank_trending_hashtags(posts)


def feed_most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 authors per 9-second window sliding every 3 seconds, from the feed."""
    use_utc(spark)
    posts = feed.as_counting_posts(feed.feed_posts(read_feed_lines(spark, folder)))
    return users.rank_authors(posts)


def ingest_feed_to_tables(spark: SparkSession, lines: DataFrame, posts_path: str,
                          quarantine_path: str) -> None:
    """Parse the lines once, write the posts table and the quarantine of bad lines."""
    parsed = write_table(feed.classify_lines(lines), "feed-lines")
    posts, quarantine = feed.split_classified(parsed)
    posts.write.parquet(posts_path)
    quarantine.write.parquet(quarantine_path)


# A line is one JSON object; its kind is the first notice key it has, else a
# status when text and user.name are strings, else incomplete.
_TRIAGE_SQL = r"""
WITH valid AS (
  SELECT line_id, received_at, CASE WHEN json_valid(line) THEN line END AS doc FROM feed_lines
), lines AS (
  SELECT line_id, received_at,
         CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS line FROM valid
), kinds AS (
  SELECT line_id, received_at, line,
         CASE WHEN line IS NULL THEN 'malformed'
              WHEN json_exists(line, '$.delete') THEN 'delete'
              WHEN json_exists(line, '$.limit') THEN 'limit'
              WHEN json_exists(line, '$.scrub_geo') THEN 'scrub_geo'
              WHEN json_exists(line, '$.warning') THEN 'warning'
              WHEN json_type(line, '$.text') = 'VARCHAR'
                   AND json_type(line, '$.user.name') = 'VARCHAR' THEN 'status'
              ELSE 'incomplete' END AS kind
  FROM lines
)"""

FEED_LINE_TRIAGE_SQL = _TRIAGE_SQL + """
SELECT line_id, received_at, kind FROM kinds
"""

FEED_POSTS_SQL = _TRIAGE_SQL + r"""
, feed_posts AS (
  SELECT line_id, line->>'$.user.name' AS username, line->>'$.user.screen_name' AS screen_name,
         line->>'$.text' AS text,
         CASE WHEN regexp_full_match(line->>'$.created_at',
                '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
               AND strftime(try_strptime(substr(line->>'$.created_at', 5), '%b %d %H:%M:%S +0000 %Y'),
                            '%a') = substr(line->>'$.created_at', 1, 3)
              THEN timezone('UTC', try_strptime(substr(line->>'$.created_at', 5),
                                                '%b %d %H:%M:%S +0000 %Y')) END AS ts,
         TRY_CAST(line->>'$.retweet_count' AS BIGINT) AS retweet_count
  FROM kinds WHERE kind = 'status'
)"""

INGEST_FEED_SQL = FEED_POSTS_SQL + """
SELECT * FROM feed_posts
"""

FEED_TRENDING_HASHTAGS_SQL = (
    FEED_POSTS_SQL + """, posts AS (
  SELECT line_id AS post_id, username, screen_name, text, ts AS created_at, ts AS received_at
  FROM feed_posts WHERE ts IS NOT NULL
)""" + hashtags.TRENDING_HASHTAGS_SQL.replace("WITH tokens AS", ", tokens AS", 1))

FEED_MOST_ACTIVE_USERS_SQL = (
    FEED_POSTS_SQL
    + """, posts AS (
  SELECT line_id AS post_id, username, ts AS created_at FROM feed_posts WHERE ts IS NOT NULL
)""" + users.MOST_ACTIVE_USERS_SQL.replace("WITH authors AS", ", authors AS", 1))

# A board of the live feed, checked with the others there.
FEED_MOST_MENTIONED_USERS_SQL = (
    FEED_POSTS_SQL
    + """, posts AS (
  SELECT line_id AS post_id, username, screen_name, text, ts AS created_at, ts AS received_at FROM feed_posts WHERE ts IS NOT NULL
)""" + users.MOST_MENTIONED_USERS_SQL.lstrip().replace("WITH ", ", ", 1))
