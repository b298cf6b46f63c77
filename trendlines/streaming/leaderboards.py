"""Continuously maintained sliding-window counts and top-N leaderboards.

Every micro-batch is counted like a batch: its posts give one count per (slot,
key), where a slot is one slide of time, and these partial counts are stored
under the micro-batch's id. A window's total is the sum of the partial counts of
its slots, so a post counts however late it arrives, a replayed micro-batch
replaces its own counts, and nothing is held in memory between micro-batches. All
window lengths of a board share the slide, so each post is read and split once.

After storing its counts, a micro-batch ranks the windows it touched again and
stores their rankings; the newest ranking of a window is the current one. The
tables are partitioned by hour, and only the hours near the touched windows are
read, so the work does not grow with the age of the stream.

A board can bound the lateness instead: posts created earlier than the newest
creation time of all earlier micro-batches less the bound are then left out.

The report and CSV files hold each window once. They are published by the hour,
when the bound has passed a window's end or when the stream is closed at the end
of its input, and an hour is replaced as a whole, so its earlier windows stay and
have their final counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.functions.timefmt import MICROS, clock_time
from trendlines.operators.counts import slot_counts, window_slots, windows_from_slots
from trendlines.operators.rankings import report_block, top_n
from trendlines.sources import csvfiles
from trendlines.streaming.batches import (BATCH, batch_path, read_hours, read_if_present, write_batch,
                                          write_hours)
from trendlines.streaming.clock import EVENT, assign_time

HOUR_US = 3600 * MICROS

# Window counts that one task sums up at a time; more counts are spread over more tasks.
TASK_WINDOWS = 1_000_000

# Slot counts that one task sorts and writes.
TASK_SLOTS = 1_000_000


@dataclass(frozen=True)
class Horizon:
    """A window length and slide, labelled in the output by ``label``."""
    label: int
    window_s: int
    slide_s: int

    @property
    def slots(self) -> int:
        return window_slots(self.window_s, self.slide_s)

    @property
    def length_s(self) -> int:
        return self.slots * self.slide_s


@dataclass(frozen=True)
class Board:
    """What a leaderboard counts and how it ranks.

    ``extract`` turns posts into rows of (ts, key); ``n`` is the ranking size.
    All horizons share one slide. ``horizon_col`` names the horizon label
    column in the output, or None when there is a single horizon.
    ``csv_files`` maps horizon labels to CSV folder names for the CSV sink;
    ``report`` enables the text report sink.
    """
    key: str
    extract: Callable[[DataFrame], DataFrame]
    horizons: tuple[Horizon, ...]
    n: int
    horizon_col: str | None = None
    report: bool = False
    csv_files: dict[int, str] = field(default_factory=dict)

    @property
    def slide_s(self) -> int:
        slides = {h.slide_s for h in self.horizons}
        if len(slides) != 1:
            raise ValueError(f"the horizons of a board must share one slide, got {sorted(slides)}")
        return slides.pop()

    @property
    def longest_s(self) -> int:
        return max(h.length_s for h in self.horizons)

    def offsets(self) -> list[tuple[int, int]]:
        return [(h.label, h.slots) for h in self.horizons]


def slot_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField("slot_us", T.LongType()),
                         T.StructField(key, T.StringType()),
                         T.StructField("count", T.LongType())])


def _ranking_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField("horizon", T.IntegerType()),
                         T.StructField("window_end", T.TimestampType()),
                         T.StructField("rank", T.IntegerType()),
                         T.StructField(key, T.StringType()),
                         T.StructField("count", T.LongType())])


_TIME_SCHEMA = T.StructType([T.StructField("newest_us", T.LongType())])
_REPORT_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()),
                               T.StructField("report", T.StringType())])
_LINE_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()),
                             T.StructField("rank", T.IntegerType()),
                             T.StructField("line", T.StringType())])


def hour_of(us: Column) -> Column:
    return F.floor(us / HOUR_US).cast("bigint")


def stream_rolling_counts(events: DataFrame, key: str, window_s: int = 300, slide_s: int = 60,
                          ts: str = "ts") -> DataFrame:
    """Each key's count per sliding window, kept up on a watermarked stream.

    Columns: window_end, key, count. In update mode every micro-batch emits
    the windows whose counts changed; state of windows behind the watermark is
    released, and so are posts that come later than it. ``run_leaderboard``
    counts every post and ranks several horizons.
    """
    length = window_slots(window_s, slide_s) * slide_s
    w = F.window(F.col(ts), f"{length} seconds", f"{slide_s} seconds")
    return (events.groupBy(w.alias("window"), F.col(key))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.end").alias("window_end"), key, "count"))


def window_counts(slots: DataFrame, board: Board) -> DataFrame:
    """Window totals from stored slot counts: horizon, window_end, key, count.

    All counts of a key go to one task, which copies them to their windows and
    sums them there. The number of tasks follows the number of copies.
    """
    copies = sum(n for _, n in board.offsets())
    spread = slots.repartition(slots.count() * copies // TASK_WINDOWS + 1, board.key)
    return windows_from_slots(spread, [board.key], board.offsets(), board.slide_s)


class LeaderboardSink:
    """The ``foreachBatch`` ranker of a leaderboard stream writing under ``out``.

    ``lateness_s`` bounds how late a post may come and still count; without it
    every post counts.
    """

    def __init__(self, out: str, board: Board, lateness_s: int | None = None,
                 ts: str = "created_at"):
        self.out = out.rstrip("/")
        self.board = board
        self.lateness_us = None if lateness_s is None else lateness_s * MICROS
        self.ts = ts

    @property
    def publishes(self) -> bool:
        return bool(self.board.report or self.board.csv_files)

    def __call__(self, posts: DataFrame, batch_id: int) -> None:
        spark = posts.sparkSession
        before = after = None
        if self.lateness_us is not None:
            before, after = self._advance(posts, batch_id)
            if before is not None:
                posts = posts.where(F.unix_micros(self.ts) >= before)
        key = self.board.key
        counted = (slot_counts(self.board.extract(posts), key, slot_s=self.board.slide_s)
                   .select(F.unix_micros("slot_start").alias("slot_us"), key, "count")
                   .persist())
        try:
            hour = hour_of(F.col("slot_us"))
            sizes = {r["hour"]: r["count"] for r in counted.groupBy(hour.alias("hour")).count().collect()}
            if sizes:
                write_hours(counted, hour, f"{self.out}/slots", batch_id, ["slot_us", key], sum(sizes.values()) // TASK_SLOTS + 1)
                self._rerank(spark, counted.select("slot_us").distinct(), sorted(sizes), batch_id)
        finally:
            counted.unpersist()
        if self.publishes and after is not None and (before is None or after > before):
            self._publish(spark, before, after)

    def _advance(self, posts: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
        # The marks before and after this micro-batch. Each one stores the newest creation time
        # so far, taken from all its posts, so only its predecessor is read.
        spark = posts.sparkSession
        table = f"{self.out}/progress"
        earlier = read_if_present(spark, batch_path(table, batch_id - 1), _TIME_SCHEMA).first() if batch_id else None
        own = posts.agg(F.max(F.unix_micros(self.ts))).first()[0]
        marks = [earlier and earlier[0], own]
        newest = max((m for m in marks if m is not None), default=None)
        write_batch(spark.createDataFrame([(newest,)], _TIME_SCHEMA), table, batch_id)
        return tuple(None if m is None else m - self.lateness_us for m in (marks[0], newest))

    def _rerank(self, spark: SparkSession, touched_slots: DataFrame, hours: list[int],
                batch_id: int) -> None:
        key, slide = self.board.key, self.board.slide_s
        reach = math.ceil(self.board.longest_s / 3600)
        needed = sorted({h + d for h in hours for d in range(-reach, reach + 1)})
        # Counts of later micro-batches are there when an earlier one is replayed.
        history = read_hours(spark, f"{self.out}/slots", needed, slot_schema(key)).where(F.col(BATCH) <= batch_id)
        touched = (windows_from_slots(touched_slots.select("slot_us", F.lit("").alias(key), F.lit(1).alias("count")),
                                      [key], self.board.offsets(), slide)
                   .select("horizon", "window_end"))
        windows = (window_counts(history, self.board)
                   .join(touched, ["horizon", "window_end"], "left_semi"))
        ranked = top_n(windows, self.board.n, ("horizon", "window_end"), key=key)
        rows = ranked.select("horizon", "window_end", F.col("rank").cast("int").alias("rank"), key, "count")
        write_hours(rows, hour_of(F.unix_micros("window_end")), f"{self.out}/rankings", batch_id)

    def close(self, spark: SparkSession) -> None:
        """At the end of input, publish every window; a later run may continue and close again."""
        if self.publishes:
            rows = current_rankings(spark, self.out, self.board.key).persist()
            try:
                newest = rows.agg(F.max(F.unix_micros("window_end"))).first()[0]
                if newest is not None:
                    write_batch(spark.createDataFrame([(newest,)], _TIME_SCHEMA), f"{self.out}/closed", 0)
                    self._write(rows)
            finally:
                rows.unpersist()

    def _publish(self, spark: SparkSession, before: int | None, after: int) -> None:
        # Windows that ended between the marks are final now. Their hours are written anew with all
        # windows that are final or were published when the stream was closed earlier.
        closed = read_if_present(spark, batch_path(f"{self.out}/closed", 0), _TIME_SCHEMA).first()
        end = F.unix_micros("window_end")
        rows = current_rankings(spark, self.out, self.board.key).where(end <= max(after, closed[0] if closed else after))
        if before is not None:
            rows = rows.where(hour_of(end) >= before // HOUR_US)
        final = rows.where(hour_of(end) <= after // HOUR_US).persist()
        try:
            self._write(final)
        finally:
            final.unpersist()

    def _write(self, final: DataFrame) -> None:
        if self.board.report:
            write_report_hours(final, f"{self.out}/report", self.board.key)
        for label, name in self.board.csv_files.items():
            write_csv_hours(final.where(F.col("horizon") == label), f"{self.out}/csv/{name}", self.board.key)


def write_report_hours(final: DataFrame, folder: str, key: str) -> None:
    """Text blocks of final rankings by hour, and a table of (window_end, report) beside them."""
    packed = final.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", key, "count"))).alias("_e"))
    hour = hour_of(F.unix_micros("window_end"))
    blocks = packed.select("window_end", report_block(F.col("window_end"), F.col("_e"), key,
                                                      "count").alias("report")).persist()
    try:
        write_hours(blocks, hour, f"{folder}/ledger")
        # Each block ends with a blank line; the writer adds the last newline.
        body = F.expr("substring(report, 1, length(report) - 1)")
        (blocks.withColumn("hour", hour).repartition("hour").sortWithinPartitions("hour", "window_end")
         .select(body.alias("value"), "hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour").text(f"{folder}/text"))
    finally:
        blocks.unpersist()


def write_csv_hours(final: DataFrame, folder: str, key: str) -> None:
    """CSV files of final rankings by hour (each with a header), and a table of their lines."""
    hour = hour_of(F.unix_micros("window_end"))
    line = csvfiles.csv_line(clock_time("window_end"), F.col(key), F.col("count"), F.col("horizon"))
    write_hours(final.select("window_end", "rank", line.alias("line")), hour, f"{folder}/ledger")
    rows = final.select(hour.alias("hour"), F.struct("window_end", "rank").alias("_order"),
                        clock_time("window_end").alias("Timestamp"), F.col(key).alias("Object"),
                        F.col("count").alias("Count"), F.col("horizon").alias("Window Length"))
    csvfiles.write_partitioned_ranking_csv(rows, f"{folder}/files", ["hour"], only_touched=True)


def current_rankings(spark: SparkSession, out: str, key: str, up_to: int | None = None) -> DataFrame:
    """The newest ranking of every window: horizon, window_end, rank, key, count.

    ``up_to`` leaves out what later micro-batches have stored.
    """
    r = read_hours(spark, f"{out.rstrip('/')}/rankings", None, _ranking_schema(key))
    if up_to is not None:
        r = r.where(F.col(BATCH) <= up_to)
    newest = F.max(BATCH).over(Window.partitionBy("horizon", "window_end"))
    return (r.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest"))
            .select("horizon", "window_end", "rank", key, "count"))


def current_counts(spark: SparkSession, out: str, board: Board,
                   with_expiry: bool = False) -> DataFrame:
    """Window counts of every horizon from all stored counts.

    Columns: horizon, window_end, key, count; with ``with_expiry`` a zero row
    marks the first window a key has left.
    """
    slots = read_hours(spark, f"{out.rstrip('/')}/slots", None, slot_schema(board.key))
    return windows_from_slots(slots, [board.key], board.offsets(), board.slide_s, with_expiry)


def run_leaderboard(posts: DataFrame, board: Board, out: str, checkpoint: str,
                    lateness_s: int | None = None, ts: str = "created_at",
                    trigger: dict | None = None, close_at_end: bool = True,
                    mode: str = EVENT):
    """Start the leaderboard stream over a streaming posts DataFrame.

    With the same ``out`` and ``checkpoint`` a stopped stream continues where it
    was. ``mode='arrival'`` counts posts when they are processed instead of at
    their creation time (see ``assign_time``). With the default ``availableNow``
    trigger the call returns when all input present at start is processed; with
    ``close_at_end`` all windows are then published to the report and CSV files.
    """
    sink = LeaderboardSink(out, board, lateness_s, ts)
    trig = trigger or {"availableNow": True}
    query = (assign_time(posts, mode, None, ts).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink)
             .trigger(**trig)
             .start())
    if trig.get("availableNow"):
        query.awaitTermination()
        if close_at_end:
            sink.close(posts.sparkSession)
    return query


def labelled(rankings: DataFrame, board: Board) -> DataFrame:
    """Rankings with the horizon column named as the board's output wants."""
    if board.horizon_col:
        return rankings.withColumnRenamed("horizon", board.horizon_col)
    return rankings.drop("horizon")


def report_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The report blocks published so far: window_end, report."""
    return read_if_present(spark, f"{out.rstrip('/')}/report/ledger", _REPORT_SCHEMA).select(*_REPORT_SCHEMA.names)


def csv_ledger(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The CSV lines published so far to one output: window_end, rank, line."""
    return read_if_present(spark, f"{out.rstrip('/')}/csv/{name}/ledger", _LINE_SCHEMA).select(*_LINE_SCHEMA.names)
