"""Hashtag jobs: slot and rolling counts, trending leaderboards and their histories.

Every job reads the posts table, takes each hashtag occurrence at the post's
creation time (or arrival time, where stated) and counts it in windows aligned
to the epoch. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlines.functions.timefmt import clock_time
from trendlines.operators import bursts, counts, coverage, entities, rankings, related
from trendlines.plans.duck_sql import HASHTAG_KEY
from trendlines.plans.posts import TOKENS_SQL
from trendlines.session import materialize, use_utc, write_table
from trendlines.sources import csvfiles
from trendlines.sources import stored as stored_tables
from trendlines.sources.tables import read_emit_ticks, read_posts

# Trending horizons: 5, 10 and 20 minutes, sliding every minute, top 5 each.
TREND_WINDOWS_S = (300, 600, 1200)
TREND_SLIDE_S = 60
TREND_TOP_N = 5


def rank_trending_hashtags(posts: DataFrame, windows_s: Sequence[int] = TREND_WINDOWS_S,
                           slide_s: int = TREND_SLIDE_S, n: int = TREND_TOP_N,
                           ts: str = "created_at") -> DataFrame:
    """Top N hashtags by raw count for each horizon and window end.

    Columns: window_minutes, window_end, rank, hashtag, count.
    """
    tags = entities.extract_hashtags(posts, ts)
    rolled = counts.rolling_counts_by_horizon(tags, "hashtag", "ts", windows_s, slide_s)
    return (rankings.top_n(rolled, n, ("window_minutes", "window_end"), key="hashtag")
            .select("window_minutes", "window_end", F.col("rank").cast("int").alias("rank"),
                    "hashtag", "count"))


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 hashtags over 5, 10 and 20 minute windows sliding every minute."""
    use_utc(spark)
    return rank_trending_hashtags(read_posts(spark, folder))


def trending_hashtags_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 hashtags by growth from one window to the next, for 5, 10 and 20 minutes.

    Columns: window_minutes, window_end, rank, hashtag, count, previous_count, growth.
    """
    use_utc(spark)
    tags = entities.extract_hashtags(read_posts(spark, folder))
    grown = (counts.counts_with_previous(tags, "hashtag", "ts", TREND_WINDOWS_S, TREND_SLIDE_S)
             .withColumn("growth", F.col("count") - F.col("previous_count")).where(F.col("growth") > 0))
    order = Window.partitionBy("window_minutes", "window_end").orderBy(F.desc("growth"), "hashtag")
    return (grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TREND_TOP_N)
            .select("window_minutes", "window_end", "rank", "hashtag", "count", "previous_count", "growth"))


def trending_hashtags_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """As ``trending_hashtags`` but each occurrence counts when its post arrived."""
    use_utc(spark)
    return rank_trending_hashtags(read_posts(spark, folder), ts="received_at")


def hashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of minutes in which a hashtag was used far more than usual, and how strongly."""
    return bursts.bursts(hashtag_slot_counts(spark, folder), "hashtag")


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The five hashtags that most belong with each one, by the posts that use both."""
    return related.related_keys(entities.extract_hashtags(read_posts(spark, folder)), "post_id", "hashtag")


def hashtag_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each hashtag per one-minute tumbling slot."""
    use_utc(spark)
    tags = entities.extract_hashtags(read_posts(spark, folder))
    return counts.slot_counts(tags, "hashtag", "ts", 60)


def rolling_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's count over the last 5 minutes at every 1-minute slide."""
    use_utc(spark)
    tags = entities.extract_hashtags(read_posts(spark, folder))
    return counts.rolling_counts(tags, "hashtag", "ts", 300, 60)


def rolling_hashtag_counts_with_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 5-minute counts plus one zero row when a hashtag leaves the window."""
    use_utc(spark)
    tags = entities.extract_hashtags(read_posts(spark, folder))
    return counts.rolling_counts_with_expiry(tags, "hashtag", "ts", 300, 60)


def hashtag_counts_all_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling hashtag counts at the 5, 10 and 20 minute horizons in one table."""
    use_utc(spark)
    tags = entities.extract_hashtags(read_posts(spark, folder))
    return counts.rolling_counts_by_horizon(tags, "hashtag", "ts", TREND_WINDOWS_S, 60)


# One ranking CSV output per window length: 5, 10 and 20 minutes.
CSV_FILE_NAMES = {5: "hashtags.csv", 10: "hashtags-10.csv", 20: "hashtags-20.csv"}
REPORT_EMIT_S = 2
HISTORY_MINUTES = 20
PEAK_KEYS = 10
COUNTING_STARTED_AT = "2024-03-09 22:30:00"
BACKFILL_FROM = "2024-03-09 23:30:00"
BACKFILL_TO = "2024-03-10 00:30:00"


def csv_file_name(minutes: str = "window_minutes") -> F.Column:
    name = F.lit(None).cast("string")
    for m, file_name in sorted(CSV_FILE_NAMES.items(), reverse=True):
        name = F.when(F.col(minutes) == m, F.lit(file_name)).otherwise(name)
    return name


def ranking_csv_lines(ranked: DataFrame) -> DataFrame:
    """Trending rankings as CSV lines: file_name, window_end, rank, line."""
    line = csvfiles.csv_line(clock_time("window_end"), F.col("hashtag"), F.col("count"),
                             F.col("window_minutes"))
    return ranked.select(csv_file_name().alias("file_name"), "window_end", "rank",
                         line.alias("line"))


def write_trending_csv(ranked: DataFrame, folder: str) -> None:
    """Write one CSV folder per window length, lines ordered by window_end then rank."""
    for minutes, file_name in CSV_FILE_NAMES.items():
        rows = (ranked.where(F.col("window_minutes") == minutes)
                .orderBy("window_end", "rank")
                .select(clock_time("window_end").alias("Timestamp"),
                        F.col("hashtag").alias("Object"), F.col("count").alias("Count"),
                        F.col("window_minutes").alias("Window Length")))
        csvfiles.write_ranking_csv(rows, f"{folder.rstrip('/')}/{file_name}")


def trending_history_every(ranked: DataFrame, minutes: int = HISTORY_MINUTES,
                           emit_s: int = REPORT_EMIT_S) -> DataFrame:
    """One horizon's rankings repeated at every report time until the next slide.

    Columns: emitted_at, clock_time, rank, hashtag, count, window_minutes.
    """
    rows = ranked.where(F.col("window_minutes") == minutes)
    return (rankings.resample_rankings(rows, TREND_SLIDE_S, emit_s)
            .select("emitted_at", clock_time("emitted_at").alias("clock_time"), "rank",
                    "hashtag", "count", "window_minutes"))


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write a rebuilt ranking history as CSV, in report order."""
    rows = (history.orderBy("emitted_at", "rank")
            .select(F.col("clock_time").alias("Timestamp"), F.col("hashtag").alias("Object"),
                    F.col("count").alias("Count"), F.col("window_minutes").alias("Window Length")))
    csvfiles.write_ranking_csv(rows, path)


def peak_series_of(ranked: DataFrame, minutes: int = HISTORY_MINUTES,
                   n: int = PEAK_KEYS) -> DataFrame:
    """History rows of the N hashtags whose ranked count peaked highest.

    Columns: window_end, hashtag, count, rank. The history is read twice (for
    the peaks and for the series), so it is written once to the shared folder:
    it holds one short ranking per window end, so its size follows the time
    span, not the number of posts. The N keys form a table of at most N rows,
    so broadcasting it is bounded.
    """
    history = materialize(ranked.where(F.col("window_minutes") == minutes))
    peaks = history.groupBy("hashtag").agg(F.max("count").alias("peak"))
    top = peaks.orderBy(F.col("peak").desc(), F.col("hashtag").asc()).limit(n).select("hashtag")
    return (history.join(F.broadcast(top), "hashtag", "left_semi")
            .select("window_end", "hashtag", "count", "rank"))


def backfill_range(posts: DataFrame, from_ts: str, to_ts: str) -> DataFrame:
    """Trending rankings whose window ends in [from_ts, to_ts).

    Only posts that can fall in those windows are read: the filter on the
    creation time reaches the parquet scan.
    """
    longest = max(TREND_WINDOWS_S)
    lo, hi = F.to_timestamp(F.lit(from_ts)), F.to_timestamp(F.lit(to_ts))
    needed = posts.where((F.col("created_at") >= lo - F.make_dt_interval(secs=F.lit(longest)))
                         & (F.col("created_at") < hi))
    ranked = rank_trending_hashtags(needed)
    return ranked.where((F.col("window_end") >= lo) & (F.col("window_end") < hi))


def store_backfill(spark: SparkSession, ranked_range: DataFrame, table_path: str,
                   from_ts: str, to_ts: str, staging_path: str) -> None:
    """Replace the range [from_ts, to_ts) of a stored ranking table.

    The table is partitioned by the day of window_end. The days of the range
    are rebuilt from the rows outside it plus the new rows, also where no new row
    takes an old one's place; other days are never rewritten. Running it again
    gives the same table, and with the same ``staging_path`` a run that stopped
    part-way is finished first.
    """
    lo, hi = F.to_timestamp(F.lit(from_ts)), F.to_timestamp(F.lit(to_ts))
    stored_tables.finish_replacing(spark, table_path, staging_path, "day")
    new = ranked_range.withColumn("day", F.to_date("window_end"))
    stored = stored_tables.read_table_if_any(spark, table_path)
    emptied = []
    if stored is not None:
        inside = (F.col("window_end") >= lo) & (F.col("window_end") < hi)
        old_days = stored.where(inside).select("day").distinct()
        touched = old_days.union(new.select("day")).distinct()
        new = write_table(stored.join(touched, "day", "left_semi").where(~inside).unionByName(new), "backfill")
        emptied = [r["day"] for r in old_days.join(new, "day", "left_anti").collect()]
    stored_tables.replace_partitions(new, table_path, staging_path, "day")
    for day in emptied:  # a day without any row left has no partition among the new ones
        new.drop("day").limit(0).write.mode("overwrite").parquet(f"{table_path}/day={day}")


def hashtag_ranking_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The trending rankings as CSV lines, one output per window length."""
    use_utc(spark)
    return ranking_csv_lines(rank_trending_hashtags(read_posts(spark, folder)))


def hashtag_history_every_2s(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-minute ranking history rebuilt from posts at the 2-second cadence."""
    use_utc(spark)
    ranked = rank_trending_hashtags(read_posts(spark, folder), windows_s=(HISTORY_MINUTES * 60,))
    return trending_history_every(ranked)


def peak_series_from_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20-minute series of the ten hashtags whose ranked count peaked highest."""
    use_utc(spark)
    ranked = rank_trending_hashtags(read_posts(spark, folder), windows_s=(HISTORY_MINUTES * 60,))
    return peak_series_of(ranked)


def window_coverage_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each 5-minute hashtag window covers since counting started."""
    use_utc(spark)
    tags = entities.extract_hashtags(read_posts(spark, folder))
    ends = counts.window_ends(tags, "ts", 300, 60)
    return coverage.grid_coverage(ends, 300, COUNTING_STARTED_AT)


def window_coverage_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each recorded counter emit really covered."""
    return coverage.tick_coverage(read_emit_ticks(spark, folder))


def backfill_trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Trending hashtags recomputed for window ends in a chosen range."""
    use_utc(spark)
    return backfill_range(read_posts(spark, folder), BACKFILL_FROM, BACKFILL_TO)


# Hashtag occurrences: tokens of the stripped text, '#' first, upper-cased.
_HASHTAGS_SQL = rf"""
WITH tokens AS (
  SELECT post_id, created_at, received_at,
         unnest(string_split_regex(
           regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           '[ \t\n\x0B\f\r]+')) AS token
  FROM posts WHERE text IS NOT NULL
), hashtags AS (
  SELECT post_id, created_at, received_at,
         {HASHTAG_KEY} AS hashtag
  FROM tokens WHERE starts_with(token, '#')
)"""

TRENDING_HASHTAGS_SQL = _HASHTAGS_SQL + r"""
, spread AS (
  SELECT h.m AS window_minutes, (epoch_us(created_at) // 60000000 + r.i) * 60 AS end_s, hashtag
  FROM hashtags, (VALUES (5), (10), (20)) h(m), generate_series(1, 20) r(i)
  WHERE r.i <= h.m
), windowed AS (
  SELECT window_minutes, end_s, hashtag, count(*) AS count FROM spread GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_minutes, end_s
                               ORDER BY count DESC, hashtag ASC) AS rank
  FROM windowed
)
SELECT window_minutes::INTEGER AS window_minutes, to_timestamp(end_s) AS window_end,
       rank::INTEGER AS rank, hashtag, count
FROM ranked WHERE rank <= 5
"""

TRENDING_HASHTAGS_BY_ARRIVAL_SQL = TRENDING_HASHTAGS_SQL.replace(
    "epoch_us(created_at)", "epoch_us(received_at)")

HASHTAG_SLOT_COUNTS_SQL = _HASHTAGS_SQL + """
SELECT to_timestamp(epoch_us(created_at) // 60000000 * 60) AS slot_start,
       to_timestamp(epoch_us(created_at) // 60000000 * 60 + 60) AS slot_end,
       hashtag, count(*) AS count
FROM hashtags GROUP BY ALL
"""

ROLLING_HASHTAG_COUNTS_SQL = _HASHTAGS_SQL + """
SELECT to_timestamp((epoch_us(created_at) // 60000000 + r.i) * 60) AS window_end,
       hashtag, count(*) AS count
FROM hashtags, generate_series(1, 5) r(i) GROUP BY ALL
"""

# A sixth, uncounted offset reaches the first window after a stretch of
# positive windows; it survives only as a zero row.
ROLLING_HASHTAG_COUNTS_WITH_EXPIRY_SQL = _HASHTAGS_SQL + """
SELECT to_timestamp((epoch_us(created_at) // 60000000 + r.i) * 60) AS window_end,
       hashtag, count(*) FILTER (WHERE r.i <= 5) AS count
FROM hashtags, generate_series(1, 6) r(i) GROUP BY ALL
"""

HASHTAG_COUNTS_ALL_HORIZONS_SQL = _HASHTAGS_SQL + """
SELECT h.m::INTEGER AS window_minutes,
       to_timestamp((epoch_us(created_at) // 60000000 + r.i) * 60) AS window_end,
       hashtag, count(*) AS count
FROM hashtags, (VALUES (5), (10), (20)) h(m), generate_series(1, 20) r(i)
WHERE r.i <= h.m GROUP BY ALL
"""

_TRENDING_RANKED_SQL = TRENDING_HASHTAGS_SQL.replace(
    "SELECT window_minutes::INTEGER AS window_minutes", ", trending AS (\nSELECT window_minutes::INTEGER AS window_minutes", 1
) + ")"

HASHTAG_RANKING_CSV_SQL = _TRENDING_RANKED_SQL + """
SELECT CASE window_minutes WHEN 5 THEN 'hashtags.csv' WHEN 10 THEN 'hashtags-10.csv'
            ELSE 'hashtags-20.csv' END AS file_name,
       window_end, rank,
       strftime(timezone('UTC', window_end), '%H:%M:%S') || ','
       || CASE WHEN hashtag = '' OR regexp_matches(hashtag, '[,"\r\n]')
               THEN '"' || replace(hashtag, '"', '""') || '"' ELSE hashtag END
       || ',' || count::VARCHAR || ',' || window_minutes::VARCHAR AS line
FROM trending
"""

HASHTAG_HISTORY_EVERY_2S_SQL = _TRENDING_RANKED_SQL + """
SELECT to_timestamp(t) AS emitted_at, strftime(timezone('UTC', to_timestamp(t)), '%H:%M:%S') AS clock_time,
       rank, hashtag, count, window_minutes
FROM trending, LATERAL (SELECT epoch(window_end)::BIGINT + k AS t FROM generate_series(0, 59) g(k))
WHERE window_minutes = 20 AND t % 2 = 0
"""

PEAK_SERIES_FROM_POSTS_SQL = _TRENDING_RANKED_SQL + """
, peaks AS (
  SELECT hashtag, max(count) AS peak FROM trending WHERE window_minutes = 20 GROUP BY hashtag
), top AS (SELECT hashtag FROM peaks ORDER BY peak DESC, hashtag ASC LIMIT 10)
SELECT window_end, hashtag, count, rank FROM trending
WHERE window_minutes = 20 AND hashtag IN (SELECT hashtag FROM top)
"""

WINDOW_COVERAGE_GRID_SQL = _HASHTAGS_SQL + """
, ends AS (
  SELECT DISTINCT (epoch_us(created_at) // 60000000 + r.i) * 60 AS end_s
  FROM hashtags, generate_series(1, 5) r(i)
)
SELECT to_timestamp(end_s) AS window_end,
       least(300, end_s - epoch(TIMESTAMPTZ '2024-03-09 22:30:00+00')::BIGINT)::INTEGER
         AS actual_window_s,
       least(300, end_s - epoch(TIMESTAMPTZ '2024-03-09 22:30:00+00')::BIGINT) <> 300 AS short
FROM ends
"""

WINDOW_COVERAGE_TICKS_SQL = """
WITH emits AS (
  SELECT DISTINCT component, task, window_s, slide_s, started_at, emitted_at FROM emit_ticks
), numbered AS (
  SELECT *, window_s // slide_s AS n,
         row_number() OVER (PARTITION BY component, task ORDER BY emitted_at) AS k
  FROM emits
), referenced AS (
  SELECT a.*, CASE WHEN a.k <= a.n THEN a.started_at ELSE b.emitted_at END AS ref
  FROM numbered a LEFT JOIN numbered b
    ON b.component = a.component AND b.task = a.task AND b.k = a.k - a.n
)
SELECT component, task, emitted_at,
       trunc(((epoch_us(emitted_at) // 1000) - (epoch_us(ref) // 1000)) / 1000)::INTEGER AS actual_window_s,
       trunc(((epoch_us(emitted_at) // 1000) - (epoch_us(ref) // 1000)) / 1000)::INTEGER <> window_s AS short
FROM referenced
"""

BACKFILL_TRENDING_HASHTAGS_SQL = TRENDING_HASHTAGS_SQL + """
  AND end_s >= epoch(TIMESTAMPTZ '2024-03-09 23:30:00+00')
  AND end_s < epoch(TIMESTAMPTZ '2024-03-10 00:30:00+00')
"""

# Each minute's occurrences belong to the windows that end up to m minutes later, and to the
# window before those that end m to 2m minutes later.
TRENDING_HASHTAGS_GROWTH_SQL = TOKENS_SQL + f""", slots AS (
  SELECT epoch_us(created_at) // 60000000 AS slot, {HASHTAG_KEY} AS hashtag, count(*) AS n
  FROM tokens WHERE starts_with(token, '#') GROUP BY 1, 2
), grown AS (
  SELECT m AS window_minutes, slot + i AS ending, hashtag,
         sum(CASE WHEN i <= m THEN n ELSE 0 END)::BIGINT AS count,
         sum(CASE WHEN i > m THEN n ELSE 0 END)::BIGINT AS previous_count
  FROM slots, (VALUES (5), (10), (20)) AS h(m), range(1, 41) AS r(i)
  WHERE i <= 2 * m GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, count - previous_count AS growth,
         row_number() OVER (PARTITION BY window_minutes, ending
                            ORDER BY count - previous_count DESC, hashtag) AS rank
  FROM grown WHERE count > previous_count
)
SELECT window_minutes, make_timestamptz(ending * 60000000) AS window_end, rank::INTEGER AS rank,
       hashtag, count, previous_count, growth
FROM ranked WHERE rank <= 5
"""

RELATED_HASHTAGS_SQL = TOKENS_SQL + f"""
, used AS (SELECT DISTINCT post_id, {HASHTAG_KEY} AS hashtag FROM tokens WHERE starts_with(token, '#')),
totals AS (SELECT hashtag, count(*) AS n FROM used GROUP BY hashtag),
pairs AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS common
  FROM used a JOIN used b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag GROUP BY ALL
), scored AS (
  SELECT p.hashtag, p.related, p.common, p.common::DOUBLE / (a.n + b.n - p.common) AS score
  FROM pairs p JOIN totals a ON a.hashtag = p.hashtag JOIN totals b ON b.hashtag = p.related
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY score DESC, common DESC, related) AS rank FROM scored
)
SELECT hashtag, rank::INTEGER AS rank, related, common, score FROM ranked WHERE rank <= 5
"""
