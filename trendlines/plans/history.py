"""Jobs over the ranking histories that earlier runs wrote as CSV files.

Each run rewrote its current top 5 every 2 seconds into ``hashtags.csv``,
``hashtags-10.csv`` and ``hashtags-20.csv`` (5, 10 and 20 minute windows). The
clock time has no date. These jobs find the hashtags that peaked highest and
turn their history into a time series, and round-trip the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.functions.timefmt import CLOCK_PATTERN, parse_clock_time as clock_to_ts
from trendlines.operators import history
from trendlines.session import run_dir, use_utc, write_table
from trendlines.sources import csvfiles
from trendlines.sources.tables import read_rank_history

DEFAULT_DATE = "2024-03-09"
SERIES_MINUTES = 20
TOP_KEYS = 10

# Unquoted ranking files by window length in minutes, and their header.
UNQUOTED_FILES = {"hashtags.csv": "5", "hashtags-10.csv": "10", "hashtags-20.csv": "20"}
HEADER_LINE = ",".join(csvfiles.HEADER)
# Lines are put in order in stretches of so many line ids, so that no task holds a whole file.
STRETCH = 100_000
DAY_S = 86_400


def peak_series(history_rows: DataFrame, on_date: str = DEFAULT_DATE, n: int = TOP_KEYS,
                minutes: int = SERIES_MINUTES) -> DataFrame:
    """Per run, the rows of the N keys with the highest peak, as a time series.

    Rows with a null count or a malformed clock time are ignored. Columns:
    line_id, run_id, time, obj, count.
    """
    rows = (history_rows.where((F.col("window_minutes") == minutes)
                               & F.col("count").isNotNull()
                               & F.col("clock_time").rlike(CLOCK_PATTERN))
            .withColumn("time", clock_to_ts("clock_time", on_date)))
    keys = history.top_keys_by_peak(history.peak_counts(rows, ("run_id",)), n)
    return (history.keep_keys(rows, keys)
            .select("line_id", "run_id", "time", "obj", "count"))


def peak_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Highest count of each hashtag per run and window length."""
    return history.peak_counts(read_rank_history(spark, folder))


def top_keys_by_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hashtags with the highest peak in each run's 20-minute history."""
    peaks = history.peak_counts(read_rank_history(spark, folder))
    return history.top_keys_by_peak(peaks.where(F.col("window_minutes") == SERIES_MINUTES),
                                    TOP_KEYS)


def keep_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 20-minute history rows of each run's top keys, with a positive count."""
    rows = read_rank_history(spark, folder).where(F.col("window_minutes") == SERIES_MINUTES)
    keys = history.top_keys_by_peak(history.peak_counts(rows), TOP_KEYS)
    return (history.keep_keys(rows, keys)
            .select("line_id", "run_id", "clock_time", "obj", "count"))


def peak_hashtag_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the 20-minute series of the ten hashtags that peaked highest."""
    use_utc(spark)
    return peak_series(read_rank_history(spark, folder))


def parse_clock_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each history row's clock time as a timestamp on 2024-03-09, null when malformed."""
    use_utc(spark)
    rows = read_rank_history(spark, folder)
    return rows.select("line_id", "clock_time",
                       clock_to_ts("clock_time", DEFAULT_DATE).alias("time"))


def write_history_csv(rows: DataFrame, path: str) -> None:
    """Write a history as one CSV file per (run_id, file_name), in line_id order."""
    out = rows.select("run_id", "file_name", F.col("line_id").alias("_order"),
                      F.col("clock_time").alias("Timestamp"), F.col("obj").alias("Object"),
                      F.col("count").alias("Count"),
                      F.col("window_minutes").alias("Window Length"))
    csvfiles.write_partitioned_ranking_csv(out, path, ["run_id", "file_name"])


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read history CSV files back: run_id, file_name, line_no, clock_time, obj, count,
    window_minutes. ``line_no`` is the 1-based line within its file.

    Files are read whole by one task each (multi-line CSV is not split), and
    monotonically increasing ids are consecutive within a task, so a line's
    number is its id minus the smallest id of its file: one row per file is
    aggregated and joined back, and no file is sorted or gathered again.
    """
    parts = [T.StructField("run_id", T.LongType()), T.StructField("file_name", T.StringType())]
    raw = (csvfiles.read_ranking_csv(spark, path, parts)
           .withColumn("_file", F.input_file_name())
           .withColumn("_pos", F.monotonically_increasing_id()))
    first = raw.groupBy("_file").agg(F.min("_pos").alias("_first"))
    return (raw.join(first, "_file")
            .select("run_id", "file_name",
                    (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    F.col("Timestamp").alias("clock_time"), F.col("Object").alias("obj"),
                    F.col("Count").alias("count"),
                    F.col("Window Length").alias("window_minutes")))


def ranking_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranking history as quoted CSV files and read it back."""
    path = run_dir(spark, "ranking-csv-roundtrip")
    write_history_csv(read_rank_history(spark, folder), path)
    return read_history_csv(spark, path)


def _parsed_ranking_lines(lines: DataFrame) -> DataFrame:
    """Unquoted lines with clock, obj, count, minutes and whether they are valid.

    A hashtag may hold commas, so the clock is what stands before the first one,
    and the count and the window length are the last two fields.
    """
    line = F.col("line")
    clock, minutes = F.substring_index(line, ",", 1), F.substring_index(line, ",", -1)
    count = F.substring_index(F.substring_index(line, ",", -2), ",", 1)
    around = F.length(clock) + F.length(count) + F.length(minutes) + 3
    expected: Column = F.lit(None).cast("string")
    for name, length in UNQUOTED_FILES.items():
        expected = F.when(F.col("file_name") == name, length).otherwise(expected)
    number = F.when(count.rlike(r"\A[0-9]+\z"), count.try_cast("bigint"))
    valid = clock.rlike(CLOCK_PATTERN) & (F.length(clock) == 8) & (around <= F.length(line)) & number.isNotNull() & (minutes == expected)
    return lines.select("*", clock.alias("clock"), F.substr(line, F.length(clock) + 2, F.length(line) - around).alias("obj"),
                        number.alias("count"), minutes.try_cast("int").alias("window_minutes"), F.coalesce(valid, F.lit(False)).alias("valid"))


def broken_ranking_lines(lines: DataFrame) -> DataFrame:
    """Lines of unquoted ranking files that are neither a ranking nor a header."""
    parsed = _parsed_ranking_lines(lines).where(~F.col("valid") & ~F.col("line").eqNullSafe(HEADER_LINE))
    return parsed.select(*lines.columns)


def dated_ranking_lines(lines: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The rankings of unquoted files with full times: line_id, run_id, file_name, time, obj, count, window_minutes.

    The clock has no date. A file starts at the second it was opened, and each
    time its clock falls back, another midnight has passed. Midnights are counted
    within stretches of a file first and then over its stretches.
    """
    file = ["run_id", "file_name"]
    opened = lines.groupBy(*file).agg(F.unix_seconds(F.min("opened_at")).alias("opened"))
    second = F.expr("int(substr(clock, 1, 2)) * 3600 + int(substr(clock, 4, 2)) * 60 + int(substr(clock, 7, 2))")
    ordered = Window.partitionBy(*file, "part").orderBy("line_id")
    rows = (_parsed_ranking_lines(lines).where("valid")
            .select("line_id", *file, "obj", "count", "window_minutes", second.alias("second"), F.floor(F.col("line_id") / stretch).alias("part"))
            .withColumn("fell", (F.col("second") < F.lag("second").over(ordered)).cast("bigint"))
            .withColumn("midnights", F.coalesce(F.sum("fell").over(ordered), F.lit(0))))
    rows = write_table(rows.drop("fell"), "ranking-lines")
    parts = (rows.groupBy(*file, "part").agg(F.min_by("second", "line_id").alias("first"), F.max_by("second", "line_id").alias("last"),
                                             F.max("midnights").alias("within")).join(opened, file))
    by_part = Window.partitionBy(*file).orderBy("part")
    earlier = F.coalesce(F.lag("last").over(by_part), F.pmod("opened", F.lit(DAY_S)))
    parts = parts.withColumn("fell", (F.col("first") < earlier).cast("bigint"))
    passed = F.sum(F.col("fell") + F.col("within")).over(by_part) - F.col("within")
    start = F.col("opened") - F.pmod("opened", F.lit(DAY_S)) + passed * DAY_S
    time = F.timestamp_seconds(F.col("start") + F.col("midnights") * DAY_S + F.col("second"))
    return (rows.join(parts.select(*file, "part", start.alias("start")), [*file, "part"])
            .select("line_id", *file, time.alias("time"), "obj", "count", "window_minutes"))


PEAK_COUNTS_SQL = """
SELECT run_id, window_minutes, obj, max(count) AS peak, count(*) AS rows
FROM rank_history WHERE count IS NOT NULL GROUP BY ALL
"""

_TOP_KEYS_SQL = """
WITH peaks AS (
  SELECT run_id, obj, max(count) AS peak FROM rank_history
  WHERE window_minutes = 20 AND count IS NOT NULL GROUP BY ALL
), top AS (
  SELECT run_id, obj, peak,
         row_number() OVER (PARTITION BY run_id ORDER BY peak DESC, obj ASC) AS rank
  FROM peaks
)"""

TOP_KEYS_BY_PEAK_SQL = _TOP_KEYS_SQL + """
SELECT run_id, rank::INTEGER AS rank, obj, peak FROM top WHERE rank <= 10
"""

KEEP_KEYS_SQL = _TOP_KEYS_SQL + """
SELECT h.line_id, h.run_id, h.clock_time, h.obj, h.count
FROM rank_history h JOIN top t ON t.run_id = h.run_id AND t.obj = h.obj AND t.rank <= 10
WHERE h.window_minutes = 20 AND h.count > 0
"""

_CLOCK_OK = r"regexp_full_match(clock_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"

PARSE_CLOCK_TIME_SQL = f"""
SELECT line_id, clock_time,
       CASE WHEN {_CLOCK_OK}
            THEN timezone('UTC', DATE '2024-03-09' + clock_time::TIME) END AS time
FROM rank_history
"""

PEAK_HASHTAG_SERIES_SQL = f"""
WITH rows AS (
  SELECT * FROM rank_history
  WHERE window_minutes = 20 AND count IS NOT NULL AND {_CLOCK_OK}
), peaks AS (
  SELECT run_id, obj, max(count) AS peak FROM rows GROUP BY ALL
), top AS (
  SELECT run_id, obj,
         row_number() OVER (PARTITION BY run_id ORDER BY peak DESC, obj ASC) AS rank
  FROM peaks
)
SELECT r.line_id, r.run_id, timezone('UTC', DATE '2024-03-09' + r.clock_time::TIME) AS time,
       r.obj, r.count
FROM rows r JOIN top t ON t.run_id = r.run_id AND t.obj = r.obj AND t.rank <= 10
WHERE r.count > 0
"""

RANKING_CSV_ROUNDTRIP_SQL = """
SELECT run_id, file_name,
       row_number() OVER (PARTITION BY run_id, file_name ORDER BY line_id) AS line_no,
       clock_time, obj, count, window_minutes
FROM rank_history
"""

# The fields around the hashtag have no commas; a clock that falls back has passed midnight.
IMPORT_RANKING_CSV_SQL = r"""
WITH lines AS (
  SELECT *, min(opened_at) OVER (PARTITION BY run_id, file_name) AS opened,
         regexp_extract(line, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]),(.*),([0-9]+),(5|10|20)$',
                        ['clock', 'obj', 'n', 'minutes'], 's') AS f
  FROM ranking_csv_lines
), valid AS (
  SELECT line_id, run_id, file_name, epoch_us(opened) // 1000000 AS opened, f.obj AS obj, TRY_CAST(f.n AS BIGINT) AS count,
         f.minutes::INTEGER AS window_minutes, date_part('epoch', f.clock::TIME)::BIGINT AS second
  FROM lines
  WHERE f.clock <> '' AND TRY_CAST(f.n AS BIGINT) IS NOT NULL
    AND file_name = CASE f.minutes WHEN '5' THEN 'hashtags.csv' WHEN '10' THEN 'hashtags-10.csv' ELSE 'hashtags-20.csv' END
), steps AS (
  SELECT *, (second < lag(second, 1, opened % 86400) OVER (PARTITION BY run_id, file_name ORDER BY line_id))::BIGINT AS fell FROM valid
)
SELECT line_id, run_id, file_name,
       to_timestamp(opened - opened % 86400 + second
                    + 86400 * sum(fell) OVER (PARTITION BY run_id, file_name ORDER BY line_id)) AS time,
       obj, count, window_minutes
FROM steps
"""
