"""Ranker jobs over the count updates sent by the rolling counters.

Counters send, per window, each key's current count; a later update replaces
an earlier one (by ``seq``), and a count of 0 marks an expired key. Rankers
reject updates with a null key or a negative count. Chains are 'hashtags'
(top 5, 60 s slide), 'users' and 'mentions' (top 10, 3 s slide).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlines.operators import rankings
from trendlines.session import use_utc
from trendlines.sources.tables import read_rank_updates

WINDOW = ("chain", "window_s", "window_end")
MAX_TOP_N = 10
REPORT_EMIT_S = 2


def chain_top_n() -> F.Column:
    """N of a chain's rankings: 5 for hashtags, 10 for users and mentions."""
    return F.when(F.col("chain") == "hashtags", F.lit(5)).otherwise(F.lit(10))


def chain_slide_s() -> F.Column:
    """Slide of a chain's counters: 60 s for hashtags, 3 s otherwise."""
    return F.when(F.col("chain") == "hashtags", F.lit(60)).otherwise(F.lit(3))


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Updates a ranker must reject: seq, chain, obj, count, reason."""
    reason = F.when(F.col("obj").isNull(), F.lit("null_key")).otherwise(F.lit("negative_count"))
    return (updates.where(F.col("obj").isNull() | (F.col("count") < 0))
            .select("seq", "chain", "obj", "count", reason.alias("reason")))


def valid_updates(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("obj").isNotNull() & (F.col("count") >= 0))


def current_counts(updates: DataFrame) -> DataFrame:
    """Newest count per chain, window and key: chain, window_s, window_end, obj, count, seq."""
    return rankings.latest_counts(valid_updates(updates), "seq", WINDOW, "obj")


def rank_totals(updates: DataFrame) -> DataFrame:
    """Exact top N per chain and window from the updates."""
    live = rankings.prune_zero_counts(current_counts(updates))
    ranked = rankings.top_n_varying(live, chain_top_n(), MAX_TOP_N, WINDOW, key="obj")
    return ranked.select(*WINDOW, F.col("rank").cast("int").alias("rank"), "obj", "count")


def rank_partials(updates: DataFrame, n: int = MAX_TOP_N) -> DataFrame:
    """Per-shard top N, the intermediate rankings before the final merge."""
    by = (*WINDOW, "shard")
    live = rankings.prune_zero_counts(
        rankings.latest_counts(valid_updates(updates), "seq", by, "obj"))
    ranked = rankings.top_n(live, n, by, key="obj")
    return ranked.select(*WINDOW, "shard", F.col("rank").cast("int").alias("rank"),
                         "obj", "count", "seq")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Final rankings from per-shard partial rankings."""
    latest = rankings.latest_counts(partials, "seq", WINDOW, "obj")
    live = rankings.prune_zero_counts(latest)
    ranked = rankings.top_n_varying(live, chain_top_n(), MAX_TOP_N, WINDOW, key="obj")
    return ranked.select(*WINDOW, F.col("rank").cast("int").alias("rank"), "obj", "count")


def validate_rank_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates with a null key or a negative count, with the reason."""
    return invalid_updates(read_rank_updates(spark, folder))


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain, window and key, the newest update's count."""
    return current_counts(read_rank_updates(spark, folder))


def prune_zero_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest counts without expired (zero) entries."""
    return rankings.prune_zero_counts(current_counts(read_rank_updates(spark, folder)))


def total_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top N per chain and window: 5 for hashtags, 10 otherwise."""
    return rank_totals(read_rank_updates(spark, folder))


def partial_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 per counter shard and window."""
    return rank_partials(read_rank_updates(spark, folder))


def merge_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The per-shard partial rankings merged into one top N per window."""
    return merge_partials(rank_partials(read_rank_updates(spark, folder)))


def ranking_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each total ranking packed into one row of ordered entries."""
    return rankings.ranking_snapshots(rank_totals(read_rank_updates(spark, folder)), WINDOW)


def resample_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Each total ranking repeated at every 2-second report time of its slide."""
    totals = rank_totals(read_rank_updates(spark, folder))
    return (rankings.resample_rankings(totals, chain_slide_s(), REPORT_EMIT_S)
            .select(*WINDOW, "emitted_at", "rank", "obj", "count"))


def total_rankings_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text block per chain and window of the total rankings."""
    use_utc(spark)
    return rankings.ranking_report(rank_totals(read_rank_updates(spark, folder)), WINDOW)


def short_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose window covered a different number of seconds than configured."""
    u = read_rank_updates(spark, folder)
    return (u.where(F.col("actual_window_s") != F.col("window_s"))
            .select("seq", "chain", "shard", "window_end", "window_s", "actual_window_s",
                    (F.col("window_s") - F.col("actual_window_s")).alias("missing_s")))


_LATEST_SQL = """
WITH valid AS (SELECT * FROM rank_updates WHERE obj IS NOT NULL AND count >= 0),
latest AS (
  SELECT chain, window_s, window_end, obj, arg_max(count, seq) AS count, max(seq) AS seq
  FROM valid GROUP BY chain, window_s, window_end, obj
), totals AS (
  SELECT chain, window_s, window_end, obj, count,
         row_number() OVER (PARTITION BY chain, window_s, window_end
                            ORDER BY count DESC, obj ASC) AS rank
  FROM latest WHERE count > 0
), ranked AS (
  SELECT chain, window_s, window_end, rank::INTEGER AS rank, obj, count FROM totals
  WHERE rank <= CASE WHEN chain = 'hashtags' THEN 5 ELSE 10 END
)"""

VALIDATE_RANK_UPDATES_SQL = """
SELECT seq, chain, obj, count,
       CASE WHEN obj IS NULL THEN 'null_key' ELSE 'negative_count' END AS reason
FROM rank_updates WHERE obj IS NULL OR count < 0
"""
LATEST_COUNTS_SQL = _LATEST_SQL + "\nSELECT * FROM latest\n"
PRUNE_ZERO_COUNTS_SQL = _LATEST_SQL + "\nSELECT * FROM latest WHERE count > 0\n"
TOTAL_RANKINGS_SQL = _LATEST_SQL + "\nSELECT * FROM ranked\n"
PARTIAL_RANKINGS_SQL = """
WITH valid AS (SELECT * FROM rank_updates WHERE obj IS NOT NULL AND count >= 0),
latest AS (
  SELECT chain, window_s, window_end, shard, obj, arg_max(count, seq) AS count, max(seq) AS seq
  FROM valid GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain, window_s, window_end, shard
                               ORDER BY count DESC, obj ASC) AS rank
  FROM latest WHERE count > 0
)
SELECT chain, window_s, window_end, shard, rank::INTEGER AS rank, obj, count, seq
FROM ranked WHERE rank <= 10
"""
MERGE_RANKINGS_SQL = """
WITH partials AS (""" + PARTIAL_RANKINGS_SQL + """),
latest AS (
  SELECT chain, window_s, window_end, obj, arg_max(count, seq) AS count
  FROM partials GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain, window_s, window_end
                               ORDER BY count DESC, obj ASC) AS rank
  FROM latest WHERE count > 0
)
SELECT chain, window_s, window_end, rank::INTEGER AS rank, obj, count FROM ranked
WHERE rank <= CASE WHEN chain = 'hashtags' THEN 5 ELSE 10 END
"""
RANKING_SNAPSHOTS_SQL = _LATEST_SQL + """
SELECT chain, window_s, window_end,
       list({'rank': rank, 'obj': obj, 'count': count} ORDER BY rank) AS entries
FROM ranked GROUP BY ALL
"""
# Report times: multiples of 2 s in [window_end, window_end + slide).
RESAMPLE_RANKINGS_SQL = _LATEST_SQL + """
SELECT chain, window_s, window_end, to_timestamp(t) AS emitted_at, rank, obj, count
FROM ranked, LATERAL (
  SELECT epoch(window_end)::BIGINT + k AS t
  FROM generate_series(0, CASE WHEN chain = 'hashtags' THEN 59 ELSE 2 END) g(k)
) WHERE t % 2 = 0
"""
TOTAL_RANKINGS_REPORT_SQL = _LATEST_SQL + """
SELECT chain, window_s, window_end,
       '----------- Rankings: ' || strftime(timezone('UTC', window_end), '%Y/%m/%d %H:%M:%S') || '-----------'
       || chr(10) || string_agg(obj || ' : ' || count::VARCHAR || chr(10), '' ORDER BY rank)
       || chr(10) AS report
FROM ranked GROUP BY chain, window_s, window_end
"""
SHORT_WINDOW_UPDATES_SQL = """
SELECT seq, chain, shard, window_end, window_s, actual_window_s,
       (window_s - actual_window_s)::INTEGER AS missing_s
FROM rank_updates WHERE actual_window_s <> window_s
"""
