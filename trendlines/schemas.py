"""Declared schemas of the tables the jobs read and write.

Every source is read with one of these schemas, never by inference, so a
malformed file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

# One delivery of a post, as landed from the feed.
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("retweet_count", T.LongType()),
])

# Raw lines of the status feed, one JSON document per line.
FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# The part of a status document the jobs use. Extra fields are ignored.
STATUS = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ])),
])

# Count updates sent from the rolling counters to the rankers.
RANK_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("chain", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("window_s", T.IntegerType()),
    T.StructField("obj", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("actual_window_s", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Rows of ranking CSV files from earlier runs.
RANK_HISTORY = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("clock_time", T.StringType()),
    T.StructField("obj", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("window_minutes", T.IntegerType()),
])

# Lines of ranking CSV files that were written without quotes and dates.
RANKING_CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Recorded emit times of the rolling counters.
EMIT_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("component", T.StringType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("slide_s", T.IntegerType()),
    T.StructField("window_s", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("emitted_at", T.TimestampType()),
])

# A ranking CSV file: header 'Timestamp,Object,Count,Window Length'.
RANKING_CSV = T.StructType([
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Object", T.StringType()),
    T.StructField("Count", T.LongType()),
    T.StructField("Window Length", T.IntegerType()),
])

TABLES = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "rank_updates": RANK_UPDATES,
    "rank_history": RANK_HISTORY,
    "ranking_csv_lines": RANKING_CSV_LINES,
    "emit_ticks": EMIT_TICKS,
}
