"""Streaming jobs over the landed tables.

Each job reads its table as a stream (new files in the folder are picked up as
they land), runs until the input present at start is processed, and returns the
table it maintains. Outputs and checkpoints go to the folder ``out``; a job that is
given the folder of an earlier run continues it. Without one a new folder under
the session's shared checkpoint folder is used. Posts count however late they
come, except where a job bounds the lateness.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.operators import entities
from trendlines.plans import feed as feed_sql
from trendlines.plans import graphs as graphs_sql
from trendlines.plans import hashtags as hashtags_sql
from trendlines.plans import updates as updates_sql
from trendlines.plans import users as users_sql
from trendlines.plans.hashtags import CSV_FILE_NAMES
from trendlines.session import run_dir, use_utc
from trendlines.sources.tables import stream_table
from trendlines.streaming import graph as sgraph
from trendlines.streaming import bounded, feed_boards, ingest, ranker
from trendlines.streaming.leaderboards import (
    Board, Horizon, csv_ledger, current_counts, current_rankings, labelled, report_ledger,
    run_leaderboard,
)

# Allowed lateness of the bounded job: posts more than ten minutes late are dropped.
BOUNDED_LATENESS_S = 600

AUTHORS = Board("username", entities.extract_authors, (Horizon(9, 9, 3),), 10, report=True)
MENTIONS = Board("mention", entities.extract_mentions, (Horizon(9, 9, 3),), 10)
HASHTAGS = Board("hashtag", entities.extract_hashtags,
                 (Horizon(5, 300, 60), Horizon(10, 600, 60), Horizon(20, 1200, 60)), 5,
                 horizon_col="window_minutes", csv_files=dict(CSV_FILE_NAMES))
HASHTAGS_5 = Board("hashtag", entities.extract_hashtags, (Horizon(5, 300, 60),), 5)

FEED_BOARDS = {"users": AUTHORS, "mentions": replace(MENTIONS, report=True), "hashtags": HASHTAGS}


def stream_of(spark: SparkSession, folder: str, name: str,
              max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Table ``name`` of a folder, read as a stream (see ``stream_table``)."""
    return stream_table(spark, folder, name, max_files_per_trigger, pattern)


def _board_run(spark: SparkSession, folder: str, board: Board, name: str, out: str | None) -> str:
    use_utc(spark)
    base = out or run_dir(spark, name)
    run_leaderboard(stream_of(spark, folder, "posts"), board, f"{base}/tables",
                    f"{base}/checkpoint")
    return f"{base}/tables"


def stream_most_active_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 10 authors per 9-second window, maintained over a post stream."""
    out = _board_run(spark, folder, AUTHORS, "stream-most-active-users", out)
    return labelled(current_rankings(spark, out, "username"), AUTHORS)


def stream_most_mentioned_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 10 mentioned handles per 9-second window, maintained over a post stream."""
    out = _board_run(spark, folder, MENTIONS, "stream-most-mentioned-users", out)
    return labelled(current_rankings(spark, out, "mention"), MENTIONS)


def stream_trending_hashtags(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 5 hashtags at 5, 10 and 20 minutes, maintained over a post stream."""
    out = _board_run(spark, folder, HASHTAGS, "stream-trending-hashtags", out)
    return labelled(current_rankings(spark, out, "hashtag"), HASHTAGS)


def stream_trending_hashtags_watermarked(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trending hashtags where posts more than ten minutes late are not counted.

    A post is late if the minute it was created in ended ten minutes or more before the newest
    post of all earlier micro-batches.
    """
    use_utc(spark)
    base = out or run_dir(spark, "stream-trending-hashtags-bounded")
    bounded.run_bounded_board(stream_of(spark, folder, "posts"), HASHTAGS, f"{base}/tables", f"{base}/checkpoint", f"{BOUNDED_LATENESS_S} seconds")
    return labelled(bounded.bounded_rankings(spark, f"{base}/tables", HASHTAGS), HASHTAGS)


def stream_rolling_counts_with_expiry(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rolling 5-minute hashtag counts with one zero row when a tag leaves the window."""
    out = _board_run(spark, folder, HASHTAGS_5, "stream-rolling-counts-with-expiry", out)
    counts = current_counts(spark, out, HASHTAGS_5, with_expiry=True)
    return counts.select("window_end", "hashtag", "count")


def stream_user_ranking_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The most-active-authors text report, each window's block written once."""
    out = _board_run(spark, folder, AUTHORS, "stream-user-ranking-report", out)
    return report_ledger(spark, out)


def stream_hashtag_csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The trending-hashtag CSV part files, each window's lines written once."""
    out = _board_run(spark, folder, HASHTAGS, "stream-hashtag-csv-sink", out)
    parts = [csv_ledger(spark, out, name).select(F.lit(name).alias("file_name"), "window_end",
                                                 "rank", "line")
             for name in CSV_FILE_NAMES.values()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def stream_ingest_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Feed lines parsed continuously into the post table."""
    use_utc(spark)
    base = out or run_dir(spark, "stream-ingest-feed")
    ingest.run_ingest(stream_of(spark, folder, "feed_lines"), f"{base}/tables",
                      f"{base}/checkpoint")
    return ingest.ingested_posts(spark, f"{base}/tables")


def stream_mention_edges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The mention graph grown from a post stream, each edge with its first arrival."""
    base = out or run_dir(spark, "stream-mention-edges")
    sgraph.run_edge_stream(stream_of(spark, folder, "posts"), f"{base}/tables",
                           f"{base}/checkpoint")
    return sgraph.stored_edges(spark, f"{base}/tables")


def stream_community_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The pruned mention graph recomputed from the streamed edge table."""
    base = out or run_dir(spark, "stream-community-graph")
    sgraph.run_edge_stream(stream_of(spark, folder, "posts"), f"{base}/tables",
                           f"{base}/checkpoint")
    return sgraph.community_view(spark, f"{base}/tables")


def stream_total_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The total rankings maintained while counter updates stream in."""
    base = out or run_dir(spark, "stream-total-rankings")
    ranker.run_total_ranker(stream_of(spark, folder, "rank_updates"), f"{base}/tables",
                            f"{base}/checkpoint")
    return ranker.current_total_rankings(spark, f"{base}/tables")


def stream_feed_boards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The boards of authors, mentions and hashtags and the mention graph, from one pass over the feed."""
    use_utc(spark)
    base = out or run_dir(spark, "stream-feed-boards")
    boards = feed_boards.run_feed_boards(stream_of(spark, folder, "feed_lines"), f"{base}/tables", f"{base}/checkpoint", FEED_BOARDS)
    return boards.rankings(spark)


# The streaming jobs end with the same tables as their batch counterparts, so
# the same DuckDB statements state their results.
STREAM_MOST_ACTIVE_USERS_SQL = users_sql.MOST_ACTIVE_USERS_SQL
STREAM_MOST_MENTIONED_USERS_SQL = users_sql.MOST_MENTIONED_USERS_SQL
STREAM_TRENDING_HASHTAGS_SQL = hashtags_sql.TRENDING_HASHTAGS_SQL
STREAM_ROLLING_COUNTS_WITH_EXPIRY_SQL = hashtags_sql.ROLLING_HASHTAG_COUNTS_WITH_EXPIRY_SQL
STREAM_USER_RANKING_REPORT_SQL = users_sql.USER_RANKING_REPORT_SQL
STREAM_HASHTAG_CSV_SINK_SQL = hashtags_sql.HASHTAG_RANKING_CSV_SQL
STREAM_INGEST_FEED_SQL = feed_sql.INGEST_FEED_SQL
STREAM_COMMUNITY_GRAPH_SQL = graphs_sql.COMMUNITY_GRAPH_SQL
STREAM_TOTAL_RANKINGS_SQL = updates_sql.TOTAL_RANKINGS_SQL
STREAM_FEED_BOARDS_SQL = f"""
SELECT 'users' AS chain, 9 AS window_s, window_end, rank, username AS obj, count FROM ({feed_sql.FEED_MOST_ACTIVE_USERS_SQL})
UNION ALL SELECT 'mentions', 9, * FROM ({feed_sql.FEED_MOST_MENTIONED_USERS_SQL})
UNION ALL SELECT 'hashtags', window_minutes * 60, * EXCLUDE (window_minutes) FROM ({feed_sql.FEED_TRENDING_HASHTAGS_SQL})
"""

# Each edge with the earliest arrival time of a post that gives it.
STREAM_MENTION_EDGES_SQL = r"""
WITH split AS (
  SELECT username, received_at,
         string_split_regex(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                            '[ \t\n\x0B\f\r]+') AS toks
  FROM posts WHERE text IS NOT NULL
), tokens AS (SELECT username, received_at, unnest(toks) AS token FROM split),
links AS (
  SELECT username AS author, substr(token, 2) AS mention, received_at
  FROM tokens WHERE starts_with(token, '@')
)
SELECT least(author, mention) AS src, greatest(author, mention) AS dst,
       min(received_at) AS first_seen
FROM links WHERE author <> mention GROUP BY 1, 2
"""
