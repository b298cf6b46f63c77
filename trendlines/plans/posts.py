"""Post-level jobs: tokens, entities, the deduplicated post table and lateness audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.operators import deliveries, entities
from trendlines.plans.duck_sql import HASHTAG_KEY
from trendlines.session import use_utc
from trendlines.sources import stored as stored_tables
from trendlines.sources.tables import read_posts


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every post text: post_id, received_at, pos, token."""
    return entities.tokenize(read_posts(spark, folder))


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hashtag occurrence: post_id, ts, hashtag."""
    return entities.extract_hashtags(read_posts(spark, folder))


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per mention: post_id, ts, mention."""
    return entities.extract_mentions(read_posts(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """One (author, mentioned handle) row per mention: post_id, username, mention."""
    return entities.extract_links(read_posts(spark, folder))


def extract_authors(spark: SparkSession, folder: str) -> DataFrame:
    """One (author, time) row per post row: post_id, username, ts."""
    return entities.extract_authors(read_posts(spark, folder))


def land_post_entities(spark: SparkSession, folder: str) -> DataFrame:
    """All entities of all posts in one pass: kind, post_id, ts, value, target."""
    return entities.post_entities(read_posts(spark, folder))


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The post table keyed by post_id, the latest delivery of each post kept."""
    return deliveries.latest_deliveries(read_posts(spark, folder))


def merge_into_post_table(spark: SparkSession, table_path: str, batch: DataFrame,
                          staging_path: str, buckets: int = 64) -> None:
    """Merge a batch of deliveries into a post table keyed by post_id.

    The table is partitioned into ``buckets`` by a hash of post_id. Only the
    buckets the batch touches are rebuilt: stored rows plus the batch, reduced to
    the winning delivery per post. The reduction is idempotent, so re-running a
    batch gives the same table, and with the same ``staging_path`` a merge that
    stopped part-way is finished first. Columns that only the table has are
    null in new rows.
    """
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int").alias("bucket")
    stored_tables.finish_replacing(spark, table_path, staging_path, "bucket")
    new = batch.select(*deliveries.POST_COLUMNS).withColumn("bucket", bucket)
    stored = stored_tables.read_table_if_any(spark, table_path)
    if stored is not None:
        touched = new.select("bucket").distinct()
        new = stored.join(touched, "bucket", "left_semi").unionByName(new, allowMissingColumns=True)
    merged = deliveries.latest_deliveries(new.drop("bucket")).withColumn("bucket", bucket)
    stored_tables.replace_partitions(merged, table_path, staging_path, "bucket")


def late_posts_beyond_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that a 10-minute lateness bound would drop from event-time windows."""
    use_utc(spark)
    return deliveries.late_posts(read_posts(spark, folder), lateness_s=600)


# Tokens of each post: stripped of characters up to U+0020 at both ends, split
# on runs of ASCII white space. A null text has no tokens.
TOKENS_SQL = r"""
WITH split AS (
  SELECT post_id, username, screen_name, created_at, received_at,
         string_split_regex(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                            '[ \t\n\x0B\f\r]+') AS toks
  FROM posts WHERE text IS NOT NULL
), tokens AS (
  SELECT post_id, username, screen_name, created_at, received_at,
         (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
  FROM split
)"""

TOKENIZE_POSTS_SQL = TOKENS_SQL + """
SELECT post_id, received_at, pos, token FROM tokens
"""

EXTRACT_HASHTAGS_SQL = TOKENS_SQL + f"""
SELECT post_id, created_at AS ts, {HASHTAG_KEY} AS hashtag
FROM tokens WHERE starts_with(token, '#')
"""

EXTRACT_MENTIONS_SQL = TOKENS_SQL + """
SELECT post_id, created_at AS ts, substr(token, 2) AS mention
FROM tokens WHERE starts_with(token, '@')
"""

EXTRACT_LINKS_SQL = TOKENS_SQL + """
SELECT post_id, username, substr(token, 2) AS mention
FROM tokens WHERE starts_with(token, '@')
"""

EXTRACT_AUTHORS_SQL = """
SELECT post_id, username, created_at AS ts FROM posts
"""

LAND_POST_ENTITIES_SQL = TOKENS_SQL + f"""
SELECT 'author' AS kind, post_id, created_at AS ts, username AS value, NULL::VARCHAR AS target
FROM posts
UNION ALL
SELECT 'hashtag', post_id, created_at, {HASHTAG_KEY}, NULL
FROM tokens WHERE starts_with(token, '#')
UNION ALL
SELECT 'mention', post_id, created_at, substr(token, 2), NULL
FROM tokens WHERE starts_with(token, '@')
UNION ALL
SELECT 'link', post_id, created_at, username, substr(token, 2)
FROM tokens WHERE starts_with(token, '@')
"""

# Late posts: the mark is the largest creation time among rows that arrived
# strictly earlier, minus the lateness.
LATE_POSTS_BEYOND_LATENESS_SQL = """
WITH arrivals AS (
  SELECT received_at, max(created_at) AS newest FROM posts GROUP BY received_at
), seen AS (
  SELECT received_at,
         max(newest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seen_max
  FROM arrivals
)
SELECT p.post_id, p.created_at, p.received_at,
       s.seen_max - INTERVAL 600 SECOND AS mark,
       ((epoch_us(s.seen_max) - epoch_us(p.created_at)) // 1000000)::BIGINT AS delay_s
FROM posts p JOIN seen s USING (received_at)
WHERE s.seen_max IS NOT NULL AND p.created_at < s.seen_max - INTERVAL 600 SECOND
"""

# The latest delivery per post; ties broken by the other columns, highest first.
UPSERT_POSTS_SQL = """
SELECT DISTINCT ON (post_id)
       post_id, username, screen_name, text, created_at, received_at, retweet_count
FROM posts
ORDER BY post_id, received_at DESC NULLS LAST, retweet_count DESC NULLS LAST,
         username DESC NULLS LAST, screen_name DESC NULLS LAST, text DESC NULLS LAST,
         created_at DESC NULLS LAST
"""
