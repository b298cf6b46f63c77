"""Jobs that leave files behind: rankings as CSV, text reports, entity and graph tables, quarantines.

Each job writes its outputs under ``out`` and returns its result, read from what
it stored. Without ``out`` they go to a new folder under the shared one. Outputs
are never written over: a folder that holds them already gives an error, except
for the jobs that bring a stored table up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.operators import deliveries
from trendlines.plans import deletions, feed, graphs, hashtags, history, posts, updates, users
from trendlines.session import run_dir, use_utc
from trendlines.sources import feed as feed_source
from trendlines.sources.reports import write_ranking_report, write_reports
from trendlines.sources.tables import read_feed_lines, read_posts, read_table


def _place(spark: SparkSession, job: str, out: str | None) -> str:
    use_utc(spark)
    return (out or run_dir(spark, job)).rstrip("/")


def _stored(rows: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    rows.write.partitionBy(*by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _with_csv(ranked: DataFrame, out: str) -> DataFrame:
    stored = _stored(ranked, f"{out}/rankings")
    hashtags.write_trending_csv(stored, f"{out}/csv")
    return stored


def _with_report(ranked: DataFrame, key: str, out: str) -> DataFrame:
    stored = _stored(ranked, f"{out}/rankings")
    write_ranking_report(stored, f"{out}/report", key)
    return stored


def _reported(reports: DataFrame, out: str) -> DataFrame:
    stored = _stored(reports, f"{out}/blocks")
    write_reports(stored, f"{out}/report")
    return stored


def _ingested(spark: SparkSession, folder: str, out: str) -> DataFrame:
    feed.ingest_feed_to_tables(spark, read_feed_lines(spark, folder), f"{out}/posts", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/posts")


def trending_hashtags(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 5 hashtags over 5, 10 and 20 minutes, with a CSV folder for each length."""
    out = _place(spark, "trending-hashtags", out)
    return _with_csv(hashtags.trending_hashtags(spark, folder), out)


def hashtag_ranking_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The lines of the trending hashtags' CSV folders, which are written too."""
    return hashtags.ranking_csv_lines(trending_hashtags(spark, folder, out))


def hashtag_history_every_2s(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 20-minute ranking history at its 2-second cadence, also as a CSV folder."""
    out = _place(spark, "hashtag-history", out)
    stored = _stored(hashtags.hashtag_history_every_2s(spark, folder), f"{out}/history")
    hashtags.write_history_csv(stored, f"{out}/hashtags-20.csv")
    return stored


def backfill_trending_hashtags(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The trending hashtags of a range of time, which take the place of the stored ones there."""
    out = _place(spark, "backfill", out)
    fresh = hashtags.backfill_trending_hashtags(spark, folder)
    span = (hashtags.BACKFILL_FROM, hashtags.BACKFILL_TO)
    hashtags.store_backfill(spark, fresh, f"{out}/rankings", *span, f"{out}/staging")
    first, end = (F.to_timestamp(F.lit(t)) for t in span)
    stored = spark.read.schema(fresh.schema).parquet(f"{out}/rankings")
    return stored.where((F.col("window_end") >= first) & (F.col("window_end") < end)).select(*fresh.columns)


def most_active_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 10 authors of each 9-second window, with a text report."""
    out = _place(spark, "most-active-users", out)
    return _with_report(users.most_active_users(spark, folder), "username", out)


def most_mentioned_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 10 mentioned handles of each 9-second window, with a text report."""
    out = _place(spark, "most-mentioned-users", out)
    return _with_report(users.most_mentioned_users(spark, folder), "mention", out)


def user_ranking_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The blocks of the authors' text report, which is written too."""
    out = _place(spark, "user-report", out)
    return _reported(users.user_ranking_report(spark, folder), out)


def mention_ranking_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The blocks of the mentions' text report, which is written too."""
    out = _place(spark, "mention-report", out)
    return _reported(users.mention_ranking_report(spark, folder), out)


def total_rankings_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The text reports of the rankers' totals, one folder for each chain."""
    out = _place(spark, "total-rankings", out)
    stored = _stored(updates.total_rankings_report(spark, folder), f"{out}/blocks")
    for chain in ("hashtags", "users", "mentions"):
        write_reports(stored.where(F.col("chain") == chain), f"{out}/{chain}", ("window_s", "window_end"))
    return stored


def validate_rank_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The updates that rankers must reject, as a quarantine table."""
    out = _place(spark, "rank-updates", out)
    return _stored(updates.validate_rank_updates(spark, folder), f"{out}/quarantine")


def community_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The edges of the mention graph without two-person communities; their vertices are stored too."""
    out = _place(spark, "community-graph", out)
    graphs.write_community_graph(read_posts(spark, folder), f"{out}/edges", f"{out}/vertices")
    return spark.read.parquet(f"{out}/edges")


def land_post_entities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Authors, hashtags, mentions and links of all posts, a folder for each kind."""
    out = _place(spark, "post-entities", out)
    return _stored(posts.land_post_entities(spark, folder), f"{out}/entities", ("kind",))


def upsert_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored post table after these deliveries were merged into it."""
    out = _place(spark, "post-table", out)
    delivered = read_posts(spark, folder)
    posts.merge_into_post_table(spark, f"{out}/posts", delivered, f"{out}/staging")
    return spark.read.schema(delivered.schema).parquet(f"{out}/posts").select(*deliveries.POST_COLUMNS)


def ingest_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The posts of the feed; lines that give none go to a quarantine table."""
    return _ingested(spark, folder, _place(spark, "ingested-feed", out))


def feed_trending_hashtags(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trending hashtags from raw feed lines, with the posts, the quarantine and the CSV folders."""
    out = _place(spark, "feed-hashtags", out)
    counted = feed_source.as_counting_posts(_ingested(spark, folder, out))
    return _with_csv(hashtags.rank_trending_hashtags(counted), out)


def feed_most_active_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Most active users from raw feed lines, with the posts, the quarantine and the text report."""
    out = _place(spark, "feed-users", out)
    counted = feed_source.as_counting_posts(_ingested(spark, folder, out))
    return _with_report(users.rank_authors(counted), "username", out)


def apply_deletion_notices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored posts of the feed after all deletion notices so far were applied."""
    out = _place(spark, "undeleted-posts", out)
    return deletions.store_feed(spark, read_feed_lines(spark, folder), out)


def import_ranking_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unquoted ranking files as one history with full times; broken lines go to a quarantine table."""
    out = _place(spark, "imported-rankings", out)
    lines = read_table(spark, folder, "ranking_csv_lines")
    history.broken_ranking_lines(lines).write.parquet(f"{out}/quarantine")
    return _stored(history.dated_ranking_lines(lines), f"{out}/history")
