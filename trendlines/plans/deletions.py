"""A table of the feed's posts that forgets what the feed says was deleted.

Whoever keeps posts must remove them when their authors do. A notice may arrive
before the post or between two deliveries of it, so the ids of all deleted posts
are kept and every batch is held against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.operators import entities
from trendlines.plans.feed import FEED_POSTS_SQL
from trendlines.session import write_table
from trendlines.sources import feed
from trendlines.sources import stored as stored_tables

# Posts are stored in so many parts by id; a batch rewrites those that it touches.
BUCKETS = 64


def store_feed(spark: SparkSession, lines: DataFrame, out: str, buckets: int = BUCKETS) -> DataFrame:
    """Add a batch of feed lines to the stored posts, apply its notices and return all stored posts.

    ``out`` holds three tables: ``posts``, their ``entities`` (authors, hashtags,
    mentions and links) and ``deleted``, the ids that notices named. Repeating a
    batch changes nothing, and completes it after a stop. Posts without a usable
    id can't be named and stay. Replaced parts remain in the ``staging-`` folders and
    the shared folder, deleted posts included, until whoever runs the job clears them.
    """
    tables = {name: (f"{out}/{name}", f"{out}/staging-{name}") for name in ("posts", "entities")}
    for path, staging in tables.values():
        stored_tables.finish_replacing(spark, path, staging, "bucket")
    parsed = write_table(feed.classify_lines(lines, ids={"post_id": "$.id", "deleted_id": "$.delete.status.id"}), "feed-lines")
    named = (parsed.where((F.col("kind") == "delete") & F.col("deleted_id").isNotNull())
             .select(F.col("deleted_id").alias("post_id")).distinct())
    # The ids are kept before posts go, so that a stop in between forgets none.
    known = stored_tables.read_table_if_any(spark, f"{out}/deleted")
    fresh = named if known is None else named.join(known, "post_id", "left_anti")
    fresh.write.mode("append").parquet(f"{out}/deleted")
    deleted = spark.read.parquet(f"{out}/deleted")

    bucket = F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int").alias("bucket")
    posts = feed.project_posts(feed.keep_statuses(parsed), keep=("post_id",)).select("*", bucket)
    touched = posts.select("bucket").union(named.select(bucket)).distinct()
    before = stored_tables.read_table_if_any(spark, tables["posts"][0])
    if before is not None:
        others = before.join(F.broadcast(touched), "bucket", "left_semi").join(posts.select("line_id"), "line_id", "left_anti")
        posts = others.unionByName(posts)
    kept = write_table(posts.join(deleted, "post_id", "left_anti"), "kept-posts")
    # At most all buckets; one that was never stored has nothing to empty.
    emptied = [] if before is None else [r["bucket"] for r in touched.join(kept, "bucket", "left_anti").collect()]

    counted = kept.select("post_id", "username", "screen_name", "text", F.col("ts").alias("created_at"))
    split = entities.post_entities(counted).select("*", bucket)
    for (path, staging), rows in zip(tables.values(), (kept, split)):
        stored_tables.replace_partitions(rows, path, staging, "bucket")
        for empty in emptied:  # a part without rows left has none to take its place
            rows.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{path}/bucket={empty}")
    columns = ["line_id", "post_id", "username", "screen_name", "text", "ts", "retweet_count"]
    return spark.read.schema(kept.schema).parquet(tables["posts"][0]).select(*columns)


# Whole numbers of 64 bits only; a notice may name a post before or after it arrives.
APPLY_DELETION_NOTICES_SQL = FEED_POSTS_SQL + """
, ids AS (
  SELECT line_id, kind,
         CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(line->>'$.id' AS BIGINT) END AS post_id,
         CASE WHEN json_type(line, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(line->>'$.delete.status.id' AS BIGINT) END AS deleted_id
  FROM kinds
)
SELECT line_id, post_id, username, screen_name, text, ts, retweet_count
FROM feed_posts JOIN ids USING (line_id)
WHERE post_id IS NULL OR post_id NOT IN (SELECT deleted_id FROM ids WHERE kind = 'delete' AND deleted_id IS NOT NULL)
"""
