"""Author and mention jobs: who posts most and who is mentioned most right now.

Both leaderboards use a 9-second window sliding every 3 seconds and keep the
top 10 per window. Authors are display names taken byte for byte; mentions are
handles as written, case and trailing punctuation kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.operators import counts, entities, rankings
from trendlines.session import use_utc
from trendlines.sources.tables import read_posts

USER_WINDOW_S = 9
USER_SLIDE_S = 3
USER_TOP_N = 10
REPORT_EMIT_S = 2


def rank_authors(posts: DataFrame, window_s: int = USER_WINDOW_S, slide_s: int = USER_SLIDE_S,
                 n: int = USER_TOP_N, ts: str = "created_at") -> DataFrame:
    """Top N authors per window: window_end, rank, username, count."""
    authors = entities.extract_authors(posts, ts)
    rolled = counts.rolling_counts(authors, "username", "ts", window_s, slide_s)
    return (rankings.top_n(rolled, n, ("window_end",), key="username")
            .select("window_end", F.col("rank").cast("int").alias("rank"), "username", "count"))


def rank_mentions(posts: DataFrame, window_s: int = USER_WINDOW_S, slide_s: int = USER_SLIDE_S,
                  n: int = USER_TOP_N, ts: str = "created_at") -> DataFrame:
    """Top N mentioned handles per window: window_end, rank, mention, count."""
    mentions = entities.extract_mentions(posts, ts)
    rolled = counts.rolling_counts(mentions, "mention", "ts", window_s, slide_s)
    return (rankings.top_n(rolled, n, ("window_end",), key="mention")
            .select("window_end", F.col("rank").cast("int").alias("rank"), "mention", "count"))


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 authors per 9-second window sliding every 3 seconds."""
    use_utc(spark)
    return rank_authors(read_posts(spark, folder))


def most_active_users_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 authors per window, each post counted when it arrived."""
    use_utc(spark)
    return rank_authors(read_posts(spark, folder), ts="received_at")


def most_mentioned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 mentioned handles per 9-second window sliding every 3 seconds."""
    use_utc(spark)
    return rank_mentions(read_posts(spark, folder))


def rolling_author_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's post count over the last 9 seconds at every 3-second slide."""
    use_utc(spark)
    authors = entities.extract_authors(read_posts(spark, folder))
    return counts.rolling_counts(authors, "username", "ts", USER_WINDOW_S, USER_SLIDE_S)


def rolling_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each mentioned handle's count over the last 9 seconds at every 3-second slide."""
    use_utc(spark)
    mentions = entities.extract_mentions(read_posts(spark, folder))
    return counts.rolling_counts(mentions, "mention", "ts", USER_WINDOW_S, USER_SLIDE_S)


def user_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text block per window with its top 10 authors: window_end, report."""
    use_utc(spark)
    return rankings.ranking_report(rank_authors(read_posts(spark, folder)), key="username")


def mention_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text block per window with its top 10 mentions: window_end, report."""
    use_utc(spark)
    return rankings.ranking_report(rank_mentions(read_posts(spark, folder)), key="mention")


def user_rankings_every_2s(spark: SparkSession, folder: str) -> DataFrame:
    """The author ranking repeated at every 2-second report time within its slide."""
    use_utc(spark)
    ranked = rank_authors(read_posts(spark, folder))
    return (rankings.resample_rankings(ranked, USER_SLIDE_S, REPORT_EMIT_S)
            .select("emitted_at", "window_end", "rank", "username", "count"))


# Rolling counts of a key at 9-second windows sliding by 3 seconds: each event
# at slot s counts in the windows ending at slots s+1, s+2 and s+3.
def _rolling_sql(events: str, key: str) -> str:
    return f"""
, rolled AS (
  SELECT (epoch_us(ts) // 3000000 + r.i) * 3 AS end_s, {key}, count(*) AS count
  FROM {events}, generate_series(1, 3) r(i) GROUP BY ALL
)"""


def _top10_sql(key: str) -> str:
    return f"""
, ranked AS (
  SELECT end_s, {key}, count,
         row_number() OVER (PARTITION BY end_s ORDER BY count DESC, {key} ASC) AS rank
  FROM rolled
)"""


_AUTHOR_EVENTS = """
WITH authors AS (SELECT username, created_at AS ts FROM posts)"""

_MENTION_EVENTS = r"""
WITH split AS (
  SELECT created_at,
         string_split_regex(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                            '[ \t\n\x0B\f\r]+') AS toks
  FROM posts WHERE text IS NOT NULL
), tokens AS (SELECT created_at, unnest(toks) AS token FROM split),
mentions AS (
  SELECT created_at AS ts, substr(token, 2) AS mention FROM tokens WHERE starts_with(token, '@')
)"""

ROLLING_AUTHOR_COUNTS_SQL = _AUTHOR_EVENTS + _rolling_sql("authors", "username") + """
SELECT to_timestamp(end_s) AS window_end, username, count FROM rolled
"""

ROLLING_MENTION_COUNTS_SQL = _MENTION_EVENTS + _rolling_sql("mentions", "mention") + """
SELECT to_timestamp(end_s) AS window_end, mention, count FROM rolled
"""

MOST_ACTIVE_USERS_SQL = (_AUTHOR_EVENTS + _rolling_sql("authors", "username")
                         + _top10_sql("username") + """
SELECT to_timestamp(end_s) AS window_end, rank::INTEGER AS rank, username, count
FROM ranked WHERE rank <= 10
""")

MOST_ACTIVE_USERS_BY_ARRIVAL_SQL = MOST_ACTIVE_USERS_SQL.replace(
    "created_at AS ts", "received_at AS ts")

MOST_MENTIONED_USERS_SQL = (_MENTION_EVENTS + _rolling_sql("mentions", "mention")
                            + _top10_sql("mention") + """
SELECT to_timestamp(end_s) AS window_end, rank::INTEGER AS rank, mention, count
FROM ranked WHERE rank <= 10
""")


def _report_sql(key: str) -> str:
    return f"""
SELECT to_timestamp(end_s) AS window_end,
       '----------- Rankings: ' || strftime(timezone('UTC', to_timestamp(end_s)), '%Y/%m/%d %H:%M:%S')
       || '-----------' || chr(10)
       || string_agg({key} || ' : ' || count::VARCHAR || chr(10), '' ORDER BY rank)
       || chr(10) AS report
FROM ranked WHERE rank <= 10 GROUP BY end_s
"""


USER_RANKING_REPORT_SQL = (_AUTHOR_EVENTS + _rolling_sql("authors", "username")
                           + _top10_sql("username") + _report_sql("username"))

MENTION_RANKING_REPORT_SQL = (_MENTION_EVENTS + _rolling_sql("mentions", "mention")
                              + _top10_sql("mention") + _report_sql("mention"))

# Report times: multiples of 2 s in [window_end, window_end + 3 s).
USER_RANKINGS_EVERY_2S_SQL = (_AUTHOR_EVENTS + _rolling_sql("authors", "username")
                              + _top10_sql("username") + """
SELECT to_timestamp(e.t) AS emitted_at, to_timestamp(end_s) AS window_end,
       rank::INTEGER AS rank, username, count
FROM ranked, generate_series(0, 2) g(k), LATERAL (SELECT end_s + g.k AS t) e
WHERE rank <= 10 AND e.t % 2 = 0
""")
